"""Tests for the SGD jobs that train, snapshot and evaluate models."""

import math
from dataclasses import replace

import pytest
from gradloom.queries import training
from gradloom.sources.tables import read_table


def read_error_log(output_dir):
    return "".join(
        file.read_text() for file in sorted((output_dir / "errors").glob("*.csv"))
    )


def expected_keys(mode, worker_sizes):
    scale_factor = math.ceil(
        max(worker_sizes.values()) / (20_000 if mode.startswith("sync") else 4000)
    )
    return {
        "sync": [(2000 * scale_factor * k,) for k in range(1, 11)],
        "sync_batch": [(200 * scale_factor,)],
        "async": [
            (2000 * scale_factor * k,) for k in range(1, 2 * len(worker_sizes) + 1)
        ],
        "async_batch": [
            (worker, 20 * scale_factor * k)
            for worker in sorted(worker_sizes)
            for k in (1, 2)
        ],
    }[mode]


@pytest.mark.parametrize(
    "query",
    [
        training.sync_sgd_job,
        training.sync_batch_sgd_job,
        training.async_sgd_job,
        training.async_batch_sgd_job,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
