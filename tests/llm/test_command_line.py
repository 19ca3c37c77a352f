"""Test each corpus job through the CLI, with chained jobs reading the output of earlier ones."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradloom.llm.__main__ import main
from tests.llm.corpus import generate_text

# The email address and password are synthetic.
TEXTS = [
    generate_text(0, 30),
    generate_text(0, 30),
    "mail pat@example.com\npassword: qwerty",
]


@pytest.mark.parametrize(
    ("lines", "column", "expected"),
    [
        (
            "train-model @docs @model; score @docs @out --model @model",
            "n_tokens",
            [31, 31, 5],
        ),
        ("quality @docs @out", "kept", [True, True, False]),
        ("language @docs @out", "lang_pred", ["aa"] * 3),
        ("neighbours @vectors @out --queries @vectors --k 1", "score", [2.0, 2.0]),
        (
            "drop-lines @docs @out --min-documents 2 --keep-first",
            "n_dropped",
            [0, 1, 0],
        ),
        ("deduplicate @docs @out", "doc_id", [0, 2]),
        ("mix @docs @out --weights @weights --scale 2", "copies", [2, 2, 2]),
        (
            "secrets @docs @found; redact @found @out",
            "text",
            [*TEXTS[:2], "mail [EMAIL]\npassword: qwerty"],
        ),
        ("encode @docs @ids; decode @ids @out", "text", TEXTS),
    ],
)
def test_cli_job_writes_expected_output(spark, tmp_path, lines, column, expected):
    tables = {
        "docs": {
            "doc_id": [0, 1, 2],
            "text": TEXTS,
            "lang": ["aa"] * 3,
            "source": ["web"] * 3,
        },
        "vectors": {"vec_id": [0, 1], "embedding": [[1.0], [2.0]]},
        "weights": {"source": ["web"], "weight": [1.0]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    for command in lines.split(";"):
        main(command.replace("@", f"{tmp_path}/").split())
    assert sorted(pq.read_table(tmp_path / "out")[column].to_pylist()) == sorted(
        expected
    )
