"""Small test corpora. All texts, names, addresses and credentials are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradloom.llm.text import WORD_PATTERN
from gradloom.sources.tables import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = {
    "aa": "the an ing er ou st ly ed wh at".split(),
    "bb": "ü ein sch ung keit zu ä ver pf ie".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, unusual characters, and duplicate rows and IDs."""
    return [
        (9000, None, "aa", "web"),
        (9001, "", "aa", "web"),
        (9002, " \t\r\n\x0b\x0c ", None, None),
        (9003, "12 345 !!", "aa", None),
        (9004, "Ünï cöde İ 😀 \x00 ▁ 末尾\n\nThe THE the\r\n", None, "web"),
        (9005, generate_text("long", 120_000), "aa", "books"),
        (9006, generate_text("twice", 60), "aa", "web"),
        (9006, generate_text("twice", 60), "aa", "web"),
        (9006, generate_text("same id", 40, "bb"), "bb", "web"),
        (None, generate_text("no id", 50), "aa", "web"),
        (None, None, None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], conflicting_columns: str = ""
) -> DataFrame:
    """Create a two-partition DataFrame, adding a constant column for each name in ``conflicting_columns``."""
    df = create_local_dataframe(spark, rows, SCHEMA).coalesce(2)
    return df.withColumns(dict.fromkeys(conflicting_columns.split(), lit("mine")))


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None], conflicting_columns: str = ""
) -> DataFrame:
    return documents(
        spark,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
        conflicting_columns,
    )
