"""Pure-Python reference implementation of logistic regression for validating the distributed trainers."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

import pyarrow.parquet as pq

from gradloom.functions.validity import NUM_FEATURES
from tests import records

Weights = dict[int, float]


def verdict(row: dict, num_features: int = NUM_FEATURES) -> str:
    indices = row["feat_index"]
    values = row["feat_value"]
    if row["label"] not in (-1, 1):
        return "bad_label"
    if None in (indices, values):
        return "null_list"
    if len(indices) != len(values):
        return "length_mismatch"
    if not all(index is not None and 0 <= index < num_features for index in indices):
        return "bad_index"
    return (
        "valid"
        if all(value is not None and math.isfinite(value) for value in values)
        else "bad_value"
    )


def is_valid(row: dict) -> bool:
    return verdict(row) == "valid"


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def examples(data_dir: str) -> list[dict]:
    return sorted(
        filter(is_valid, table(data_dir, "examples")),
        key=lambda row: (row["shard"], row["example_id"]),
    )


def read_valid_record_examples(data_dir: str) -> list[dict]:
    return list(filter(is_valid, records.read_decoded_frames(data_dir)))


def messages(data_dir: str) -> list[dict]:
    return list(
        {
            row["message_id"]: row
            for row in filter(is_valid, table(data_dir, "example_feed"))
        }.values()
    )


def pushes(data_dir: str) -> list[dict]:
    """Return the valid, deduplicated pushes ordered by send time."""
    by_id = {
        row["push_id"]: row
        for row in table(data_dir, "gradient_pushes")
        if row["n_updates"] >= 1
    }
    valid_pushes = (
        row
        for row in by_id.values()
        if is_valid(row | {"label": 1, "feat_value": row["delta"]})
    )
    return sorted(valid_pushes, key=lambda row: (row["pushed_at"], row["push_id"]))


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def to_finite_weights(rows: Iterable[dict]) -> Weights:
    return {
        row["feature"]: row["weight"]
        for row in rows
        if row["weight"] is not None and math.isfinite(row["weight"])
    }


def read_written_weights(path: object) -> Weights:
    return to_finite_weights(pq.read_table(str(path)).to_pylist())


def group_by_worker(rows: Iterable[dict]) -> dict[int, list[dict]]:
    rows_by_worker = defaultdict(list)
    for row in rows:
        if 0 <= row["shard"] <= 21:
            rows_by_worker[row["shard"] // 5].append(row)
    return dict(rows_by_worker)


def training(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if 0 <= row["shard"] <= 21]


def holdout(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if row["shard"] == 23]


def sample_cyclic(rows: Sequence[dict], offset: int, count: int) -> list[dict]:
    return [rows[index % len(rows)] for index in range(offset, offset + count)]


def chunks(rows: Sequence, size: int) -> list[Sequence]:
    return [rows[offset : offset + size] for offset in range(0, len(rows), size)]


def margin(weights: Weights, row: dict) -> float:
    return sum(
        (weights.get(i, 0.0) * x for i, x in zip(row["feat_index"], row["feat_value"])),
        0.0,
    )


def sq_norm(weights: Weights, row: dict) -> float:
    return sum(weights.get(i, 0.0) ** 2 for i in row["feat_index"])


def softplus(z: float) -> float:
    return z if z > 40 else math.log1p(math.exp(z))


def mean(values: Iterable[float]) -> float | None:
    values = list(values)
    return sum(values) / len(values) if values else None


def loss(weights: Weights, rows: Iterable[dict]) -> float | None:
    return mean(softplus(-row["label"] * margin(weights, row)) for row in rows)


def errors(
    weights: Weights, rows: Iterable[dict], threshold: float = math.ulp(0.0)
) -> int:
    return sum(row["label"] * margin(weights, row) < threshold for row in rows)


def update(
    weights: Weights, batch: Sequence[dict], learning_rate: float | None = None
) -> Weights:
    """Apply one gradient step in place. The default learning rate is scaled by batch size."""
    residuals = [
        row["label"] * math.exp(-softplus(row["label"] * margin(weights, row)))
        for row in batch
    ]
    for row, residual in zip(batch, residuals):
        for i, x in zip(row["feat_index"], row["feat_value"]):
            weights[i] = (
                weights.get(i, 0.0)
                + (learning_rate or min(0.1, 50 / len(batch))) * residual * x
            )
    return weights


def train(
    batches: Iterable[Sequence[dict]],
    learning_rate: float | None = None,
    start: Weights | None = None,
) -> Weights:
    weights = dict(start or {})
    for batch in batches:
        update(weights, batch, learning_rate)
    return weights


def minority_class_fraction(rows: Sequence) -> float:
    positive_fraction = mean(row["label"] == 1 for row in rows)
    return min(positive_fraction, 1 - positive_fraction)
