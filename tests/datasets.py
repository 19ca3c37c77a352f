"""Small synthetic test tables with edge-case rows, corrupt files and hot keys that hold a third of the rows."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gradloom.functions.validity import NUM_FEATURES
from gradloom.sources.tables import SCHEMAS
from tests import records

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}
_FEATURES = [*range(30), NUM_FEATURES - 1]
_INVALID_FEATURE_LISTS = [
    (None, [1.0]),
    ([1], None),
    ([1, 2], [1.0]),
    ([], [1.0]),
    ([-1], [1.0]),
    ([-5, 2], [1.0, math.nan]),
    ([NUM_FEATURES], [1.0]),
    ([1, None], [1.0, 1.0]),
    ([None], [1.0]),
    ([1, 2], [1.0, None]),
    ([1], [None]),
    ([1, 2], [math.nan, 1.0]),
    ([1], [math.inf]),
    ([1, 2], [0.5, -math.inf]),
]
# The feed spans New York's daylight saving time gap on 9 March 2025.
_FEED_START = datetime(2025, 3, 7, 21)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all standard tables to ``output_dir``. Any missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    tables = {
        "record_files": _make_record_files(rng),
        "example_payloads": [
            (k, k % 3, payload)
            for k, payload in enumerate([None, *_make_payloads(rng, 20)])
        ],
        "examples": _examples(rng),
        "example_feed": _make_feed(rng),
        "model_weights": [
            *_weights(rng),
            (-4, 1.0),
            (NUM_FEATURES, 1.0),
            (99_999, 2.0),
            (100_000, -0.0),
        ],
        "model_snapshots": _make_snapshots(rng),
        "gradient_pushes": _make_pushes(rng),
        "matrix_tiles": _make_tiles(rng),
        "matrix_cells": _make_cells(rng),
        "graph_vertices": _make_vertices(),
        "graph_edges": _edges(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_example(rng: random.Random) -> tuple[int, list[int], list[float]]:
    indices = [
        0 if rng.random() < 1 / 3 else rng.choice(_FEATURES)
        for _ in range(rng.choice([0, 1, 4, 6, 9]))
    ]
    values = [0.0 if rng.random() < 0.05 else rng.uniform(-0.3, 1) for _ in indices]
    signal = sum(
        value if index % 2 else -value for index, value in zip(indices, values) if index
    )
    return (1 if signal + rng.gauss(0, 0.2) > 0 else -1), indices, values


def _make_invalid_examples() -> list[tuple]:
    return [
        *((label, [1], [1.0]) for label in (0, 2, -2, None)),
        *((1, *lists) for lists in _INVALID_FEATURE_LISTS),
    ]


def _examples(rng: random.Random) -> list[tuple]:
    # Worker 2 has no examples and worker 4 has one.
    shards = [7] * 230 + [0, 3, 4, 5, 17] * 30 + [21] + [23] * 60 + [22, 24, -1]
    rows = [(shard, *_make_example(rng)) for shard in shards]
    rows += [
        (shard, *example) for shard in (3, 23) for example in _make_invalid_examples()
    ]
    rows += [
        (shard, label, [40, 40], [3.0, 2.0])
        for shard in (4, 23)
        for label in (-1, 1, 1)
    ]
    ids = rng.sample(range(-(2**40), 2**40), len(rows) - 1) + [2**63 - 1]
    return [(example_id, *row) for example_id, row in zip(ids, rows)]


def _make_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for message_id, example in enumerate(
        [*(_make_example(rng) for _ in range(200)), *_make_invalid_examples()]
    ):
        received_at = _FEED_START + timedelta(minutes=rng.randrange(40 * 60))
        delay = rng.choice([None, -30, 0, 60, 60 + 1e-6 / 60, 3000])
        rows.append(
            (
                message_id,
                delay and received_at - timedelta(minutes=delay),
                received_at,
                *example,
            )
        )
    return rows + rows[:1] * 100 + rows[-5:]


def _weights(rng: random.Random) -> list[tuple]:
    overrides = {3: None, 4: math.nan, 5: math.inf, 6: -math.inf, 7: 0.0, 40: 900.0}
    return [
        *(
            (f, rng.gauss(0, 1))
            for f in _FEATURES
            if f not in overrides and rng.random() < 0.8
        ),
        *overrides.items(),
    ]


def _make_snapshots(rng: random.Random) -> list[tuple]:
    shared = _weights(rng)
    models = {
        -5: _weights(rng),
        10: shared,
        20: shared,
        30: [(1, None)],
        40: [(777, 1.0)],
        2**40: _weights(rng),
    }
    return [(step, *row) for step, model in models.items() for row in model]


def _make_pushes(rng: random.Random) -> list[tuple]:
    gradients = [*(_make_example(rng)[1:] for _ in range(120)), *_INVALID_FEATURE_LISTS]
    rows = [
        (
            push_id * 7919 % 1009,
            rng.choice([0, 0, 1, 4, -2]),
            _FEED_START + timedelta(hours=rng.randrange(40)),
            rng.choice([-1, 0, 1, 1, 100, 500, 2000, 4500]),
            *gradient,
        )
        for push_id, gradient in enumerate(gradients)
    ]
    return rows + rows[:3] * 20 + rows[-3:]


def _make_tiles(rng: random.Random) -> list[tuple]:
    def make_tile(bi: int, bj: int, n_rows: int, n_cols: int) -> tuple:
        return bi, bj, n_rows, n_cols, [rng.random() for _ in range(n_rows * n_cols)]

    valid_tiles = [
        *(
            make_tile(bi, bj, 32, 32)
            for bi, bj in ((0, 0), (0, 3), (3, 0), (3, 3), (2, 0), (1, 2))
        ),
        *(
            make_tile(*spec)
            for spec in (
                (1, 1, 5, 9),
                (0, 1, 7, 20),
                (1, 0, 11, 32),
                (3, 4, 32, 1),
                (4, 3, 1, 32),
            )
        ),
        *(make_tile(*spec) for spec in ((2**33, 1, 2, 2), (1, 2**33, 3, 1))),
    ]
    invalid_tiles = [
        *(
            make_tile(*spec)
            for spec in (
                (-1, 0, 2, 2),
                (0, -1, 2, 2),
                (2, 1, 33, 1),
                (2, 2, 0, 0),
                (5, 5, -2, -2),
            )
        ),
        (2, 3, 2, 2, None),
        (3, 2, 2, 2, [1.0]),
        (4, 4, 1, 2, [1.0, None]),
        (4, 0, 1, 2, [math.nan, 1.0]),
        (0, 4, 2**31 - 1, 2**31 - 1, [math.inf]),
    ]
    return valid_tiles + invalid_tiles + valid_tiles[1:2] * 10 + invalid_tiles[:2]


def _make_cells(rng: random.Random) -> list[tuple]:
    rows = [
        (rng.randrange(70), 7 if k % 3 == 0 else rng.randrange(70), rng.uniform(-1, 1))
        for k in range(400)
    ]
    rows += [(7, j, rng.random()) for j in range(0, 1300, 2)] + [
        (2**40, 3, 1.5),
        (3, 2**40, 2.0),
        (9, 9, 0.0),
    ]
    invalid_rows = [
        (None, 1, 1.0),
        (1, None, 1.0),
        (1, 1, None),
        (-1, 1, 1.0),
        (1, 1, math.nan),
        (2**50, 1, math.inf),
    ]
    return (
        rows + rows[:20] + invalid_rows + [(80, 81, 2.0), (80, 81, -2.0), (81, 80, 1.0)]
    )


def _make_vertices() -> list[tuple]:
    names = [
        "ada",
        "Ada",
        "",
        None,
        " ada\t",
        "line\nbreak",
        "é",
        "é",
        "null",
        "John Doe",
        "x" * 3000,
    ]
    rows = [
        (k, name, [None, "", "prof", "Missing"][k % 4]) for k, name in enumerate(names)
    ]
    # Vertex 20's first name sorts before its second in UTF-8, but after it in UTF-16.
    conflicts = [
        (20, "￮", "b"),
        (20, "\U0001f600", "a"),
        (21, "a", None),
        (21, "a", ""),
        (22, None, "z"),
    ]
    return (
        rows
        + conflicts
        + [(22, "a", None), (99, "alone", "prof"), (-(2**63), "least", None)]
        + rows[:1] * 10
    )


def _edges(rng: random.Random) -> list[tuple]:
    ids = [*range(14), 20, 21, 22, -(2**63)]
    relations = ["friend", "Friend", "", None, "null"]
    rows = [
        (rng.choice([1, *ids[:9]]), rng.choice(ids), rng.choice(relations))
        for _ in range(200)
    ]
    hubs = [(rng.choice(ids[:12]), 0, "fan") for _ in range(300)] + [
        (13, rng.choice(ids), None) for _ in range(300)
    ]
    cycles = [
        (5, 30, "x"),
        (30, 30, "x"),
        (30, 30, "x"),
        (6, 31, "x"),
        (31, 32, "x"),
        (32, 31, "x"),
    ]
    return rows + hubs + cycles


def _make_payloads(rng: random.Random, n_valid: int) -> list[bytes]:
    valid = [
        records.payload(label=[y], index=i, value=x)
        for y, i, x in (_make_example(rng) for _ in range(n_valid))
    ]
    return [
        *valid,
        b"",
        valid[0][:-1],
        records.payload(label=[1], extra=[b"ignored"]),
        records.payload(label=[1, 1]),
        records.payload(label=[1.0]),
        records.payload(label=[0], index=[1], value=[1.0]),
        records.payload(label=[1], index=[-1, 2], value=[1.0]),
    ]


def _make_record_files(rng: random.Random) -> list[tuple]:
    def make_content(n_valid: int) -> bytes:
        return b"".join(map(records.frame, _make_payloads(rng, n_valid)))

    def flip_bit(data: bytes, offset: int) -> bytes:
        return data[:offset] + bytes([data[offset] ^ 4]) + data[offset + 1 :]

    duplicate_content = make_content(9)
    files = [
        (7, make_content(150)),
        (7, duplicate_content),
        (8, duplicate_content),
        (0, make_content(20)[:-3]),
        (0, make_content(5) + b"short"),
        (1, flip_bit(make_content(20), 14)),
        (2, flip_bit(make_content(5), 1)),
        (6, b""),
        (20, records.frame(records.payload(label=[-1], index=[2], value=[1.0]))),
        (22, make_content(3)),
        (23, make_content(30)),
        (23, make_content(11)),
    ]
    return [
        (100 - k, f"shard{shard:02d}-{100 - k}.rec", shard, data)
        for k, (shard, data) in enumerate(files)
    ]
