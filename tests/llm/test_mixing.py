"""Test cube sampling flight phase invariants, and source mixing against iteratively redistributed targets."""

from collections import Counter

import numpy as np
import pytest

from gradloom.llm import queries
from gradloom.llm.cube_sampling import LANDING_ROWS, run_flight_phase
from gradloom.llm.mixing import mix_sources
from gradloom.sources.tables import create_local_dataframe
from tests import brute_force as brute
from tests.llm.corpus import make_edge_case_rows, generate_text, split_words


def expected_source_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)), [3, 1, 2] * len(sizes)
        )
    )
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.append(rng.integers(0, 500, 54), [7] * 6)
    initial_probs = rng.uniform(0.1, 0.9, 60)
    trials = np.array([run_flight_phase(initial_probs, sizes, rng) for _ in range(600)])
    assert trials.sum(axis=1) == pytest.approx(initial_probs.sum())
    assert trials @ sizes == pytest.approx(initial_probs @ sizes)
    assert np.count_nonzero(trials % 1, axis=1).max() <= LANDING_ROWS
    assert trials.mean(axis=0) == pytest.approx(initial_probs, abs=0.08)


def test_default_mix_meets_targets_with_edge_case_rows(spark, folder_of):
    sources = ["Zed", "web", "é", "books", None, "web"]
    rows = [
        (i, generate_text(i, 50 + 7 * (i % 90)), "aa", sources[i % 6])
        for i in range(600)
    ] + make_edge_case_rows()
    rows.append((700, "", "aa", "wordless"))
    mixed_rows = queries.source_mix(spark, folder_of(rows, "size target key")).collect()
    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        for row in mixed_rows
    )
    rows_by_source = brute.group_rows(mixed_rows, lambda row: row.source)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_large_source_sample_is_balanced_across_cells_and_deterministic(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "IF(id < 1950, 'a', 'b') AS source", "id * id % 997 AS size"
    )
    docs = docs.selectExpr(
        "*",
        "'mine' AS row",
        "'mine' AS key",
        "'mine' AS probability",
        "'mine' AS copies",
    )
    weights = create_local_dataframe(
        spark, [("a", 1.0)], "source string, weight double"
    )
    rows, rerun_rows = (
        sorted(mix_sources(df, weights, 0.3, cell_rows=100).collect())
        for df in (docs, docs.repartition(3))
    )
    assert rows == rerun_rows
    assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, abs=60)
    assert sum(row.copies for row in rows) == pytest.approx(
        1950 * rows[0].target / rows[0].source_size, abs=2
    )
    assert {(row.copies, row.row, row.key, row.probability) for row in rows[1950:]} == {
        (0, "mine", "mine", "mine")
    }


def test_empty_input_returns_no_rows(spark, folder_of):
    assert queries.source_mix(spark, folder_of([])).collect() == []
