"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gradloom.llm import queries
from gradloom.llm.jaccard_join import JaccardJoin
from gradloom.llm.minhash import Banding, shingles
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words


def brute_force_jaccard_clusters(rows):
    """Return the document ID, cluster ID and similarity graph degree of each row."""
    tokens = [split_words(row[1]) for row in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokens
    ]
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (overlap := len(left & right)) and 5 * overlap >= 4 * (
                len(left) + len(right) - overlap
            ):
                degrees.update([i, j])
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    cluster_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [(row[0], cluster_ids[i], degrees[i]) for i, row in enumerate(rows)]


def corpus():
    """Return near and exact duplicates, a chain of overlapping texts, a pair at the threshold and unique texts."""
    rng = random.Random(0)
    base_words = split_words(generate_text("family", 150))
    chain_words = split_words(generate_text("chain", 400))
    texts = [
        " ".join(word if rng.random() > 0.012 else f"x{i}" for word in base_words)
        for i in range(90)
    ]
    texts += [generate_text("copied", 30)] * 80 + [
        " ".join(chain_words[i : i + 100]) for i in range(0, 300, 9)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "too short",
        "too  short\n",
        "too short too",
    ]
    texts += [generate_text(i, 40) for i in range(30)]
    rng.shuffle(texts)
    return [
        (i, text, "aa", "web") for i, text in enumerate(texts)
    ] + make_edge_case_rows()


def test_banding_meets_target_recall_and_expected_collision_rate():
    banding = Banding.for_recall(0.8, 0.9999, 256)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    token_lists = [
        [f"{pair}-{i}" for i in range(start, start + 30)]
        for pair in range(300)
        for start in (0, 10)
    ]
    hashes = Banding(40, 2).band_hashes(
        shingles(pa.array(map(" ".join, token_lists)), 1)
    )
    assert np.mean(hashes[::2] == hashes[1::2]) == pytest.approx(0.5**2, abs=0.02)


def test_clusters_and_degrees_match_brute_force(spark, folder_of):
    assert_rows_equal(
        queries.similar_document_classes(spark, folder_of(corpus(), "member n_links")),
        brute_force_jaccard_clusters(corpus()),
    )


def test_small_blocks_preserve_edges_and_keep_one_row_per_cluster(spark, cluster_plans):
    join = JaccardJoin(documents(spark, corpus(), "document bands"), block_rows=16)
    expected = brute_force_jaccard_clusters(corpus())
    assert_rows_equal(join.classes(), expected)
    expected_ids = [doc_id for doc_id, _, degree in expected if not degree] + list(
        {row[1] for row in expected if row[2]}
    )
    assert_rows_equal(
        join.representatives().select("doc_id", "document", "bands"),
        [(doc_id, "mine", "mine") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert queries.similar_document_classes(spark, folder_of([])).collect() == []
