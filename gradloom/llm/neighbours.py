"""Approximate maximum inner product search (MIPS) over a table of vectors.

Only the tree, which is fitted to a bounded sample, is broadcast. Vectors are partitioned into bounded-size blocks, each
holding adjacent leaves or part of one oversized leaf. Queries are shuffled to the blocks of the leaves they probe.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, mode, pmod, xxhash64

from gradloom.execution import repartition_by_keys
from gradloom.llm.frames import (
    list_column_to_matrix,
    broadcast,
    to_list_column,
    map_batches,
    map_slices,
    materialize,
)
from gradloom.llm.kmeans_tree import KMeansTree
from gradloom.llm.text import run_starts
from gradloom.operators.lookup import Lookup
from gradloom.sources.tables import create_local_dataframe

NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

# Loss is the negated score, so an ascending sort puts a query's best hits first and breaks ties by id.
_HIT_SCHEMA = (
    "query_id bigint, loss array<double>, vec_id array<bigint>, leaf array<int>"
)
_QUERY_BATCH_SIZE = 128
_MERGE_FAN_IN = 256

_logger = logging.getLogger(__name__)


class TreeIndex:
    """An index over the valid rows of a DataFrame with ``vec_id`` and ``embedding``; other columns are ignored.

    A row is skipped if its id is null, if its vector is null, empty or zero or has a null or non-finite component, or
    if its dimension is not the most common one. Rows are deduplicated by id, keeping the smallest vector. The tree is
    fitted to a hash sample of at most ``sample_values`` components in total.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        branching: int = 16,
        leaf_size: int = 32,
        sample_values: int = 1 << 22,
        block_rows: int = 4096,
        seed: int = 0,
    ) -> None:
        self._spark = embeddings.sparkSession
        vectors = materialize(_get_valid_vectors(embeddings))
        [(self.dimension,)] = vectors.select(
            mode(F.size("vector"), deterministic=True)
        ).collect()
        if self.dimension is None:
            return
        vectors = vectors.where(F.size("vector") == self.dimension)
        sample = _hash_sample(vectors, max(1, sample_values // self.dimension), seed)
        self._tree = KMeansTree(
            list_column_to_matrix(sample["vector"]), branching, leaf_size, seed
        )
        tree_bc = broadcast(self._spark, self._tree)

        def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return (
                [
                    *batch.columns,
                    tree_bc.value.leaves_of(list_column_to_matrix(batch["vector"])),
                ]
                for batch in batches
            )

        assigned = materialize(
            map_batches(
                vectors, assign_leaves, "vec_id bigint, vector array<double>, leaf int"
            )
        )
        sizes = dict(assigned.groupBy("leaf").count().collect())
        self._leaf_sizes = [sizes.get(leaf, 0) for leaf in range(self._tree.n_leaves)]
        self._blocks = _assign_leaf_blocks(self._leaf_sizes, block_rows)
        layout = (
            (leaf, blocks.start, len(blocks))
            for leaf, blocks in enumerate(self._blocks)
        )
        self._vectors = assigned.join(
            F.broadcast(
                create_local_dataframe(
                    self._spark, layout, "leaf int, first int, n int"
                )
            ),
            "leaf",
        ).selectExpr(
            "vec_id",
            "vector",
            "leaf",
            "int(first + pmod(xxhash64(vec_id), n)) AS block",
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        calibration_queries: int = 256,
        lane_queries: int = 2048,
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours as ``NEIGHBOUR_SCHEMA`` rows, or all candidates if there are fewer.

        ``queries`` has the same schema and validation rules as the indexed table, and a query never matches the row
        with its own id. ``score`` is the inner product in double precision, and ties go to the smaller ``vec_id``.
        Every query probes as many leaves as a hash sample of ``calibration_queries`` needs to reach ``recall`` against
        an exact search. A task processes about ``lane_queries`` queries at a time. The result is empty if either side
        is empty.
        """
        valid_queries = materialize(
            _get_valid_vectors(queries).where(F.size("vector") == lit(self.dimension))
        )
        if valid_queries.isEmpty():
            return create_local_dataframe(self._spark, [], NEIGHBOUR_SCHEMA)
        n_probes = self._calibrate(
            _hash_sample(valid_queries, calibration_queries, seed=1), k, recall
        )
        requests, vectors = self._deal_to_lanes(
            materialize(self._route(valid_queries, k, n_probes)), lane_queries
        )
        hits = (
            repartition_by_keys(requests, "for_block", "for_lane")
            .groupBy("for_block", "for_lane")
            .cogroup(
                repartition_by_keys(vectors, "block", "lane").groupBy("block", "lane")
            )
            .applyInArrow(
                lambda block_queries, block: _find_top_k_hits(block_queries, block, k),
                _HIT_SCHEMA,
            )
        )
        ranked = self._merge(hits, k).selectExpr(
            "query_id", "posexplode(hits) AS (position, hit)"
        )
        return ranked.selectExpr(
            "query_id", "position + 1 AS rank", "hit.vec_id", "0D - hit.loss AS score"
        )

    def _calibrate(self, query_sample: pa.Table, k: int, recall: float) -> int:
        """Increase the number of probed leaves until sample recall, minus two standard errors, reaches the target."""
        sample_bc = broadcast(self._spark, query_sample)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k_hits(
                    sample_bc.value, pa.table(batch), k
                ).to_batches()

        exact_hits = self._merge(
            self._vectors.mapInArrow(brute_force_search, _HIT_SCHEMA), k
        )
        vector_by_id = dict(
            zip(
                query_sample["vec_id"].to_pylist(),
                list_column_to_matrix(query_sample["vector"]),
            )
        )
        probe_ranks = [
            np.argsort(list(self._tree.best_bins(vector_by_id[query_id])))[leaves]
            for query_id, leaves in exact_hits.select("query_id", "hits.leaf").collect()
        ]
        n_probes = 1
        while probe_ranks and n_probes < self._tree.n_leaves:
            recalls = np.array([np.mean(ranks < n_probes) for ranks in probe_ranks])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                break
            n_probes = math.ceil(n_probes * 1.1)
        _logger.info(
            "queries visit %d of %d leaves for a recall of %g",
            n_probes,
            self._tree.n_leaves,
            recall,
        )
        return n_probes

    def _route(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return one row per query and block, with the leaves to probe there.

        A query probes more than ``n_probes`` leaves if necessary to get more than ``k`` candidates.
        """
        index_bc = broadcast(self._spark, (self._tree, self._leaf_sizes, self._blocks))

        def route_batch(batch: pa.RecordBatch) -> list:
            tree, leaf_sizes, leaf_blocks = index_bc.value
            leaves_to_probe = defaultdict(list)
            for row, query in enumerate(list_column_to_matrix(batch["vector"])):
                n_candidates = 0
                for rank, leaf in enumerate(tree.best_bins(query)):
                    if rank >= n_probes and n_candidates > k:
                        break
                    n_candidates += leaf_sizes[leaf]
                    for block in leaf_blocks[leaf]:
                        leaves_to_probe[row, block].append(leaf)
            rows, blocks = zip(*leaves_to_probe)
            return [
                *batch.take(list(rows)).columns,
                blocks,
                list(leaves_to_probe.values()),
            ]

        schema = "vec_id bigint, vector array<double>, for_block int, leaves array<int>"
        # A query is replicated for each block it probes, so use smaller batches when there are more blocks.
        batch_size = (1 << 18) // self._blocks[-1].stop + 1
        return map_slices(
            repartition_by_keys(queries, "vec_id"),
            route_batch,
            schema,
            "vector",
            batch_size,
        )

    def _deal_to_lanes(
        self, requests: DataFrame, lane_queries: int
    ) -> tuple[DataFrame, DataFrame]:
        """Salt each block's queries into lanes and replicate the block per lane. Unqueried blocks are not shuffled."""
        lane_counts = requests.groupBy("for_block").agg(
            expr(f"int(ceil(count(*) / {lane_queries})) AS lanes")
        )
        lanes = Lookup(materialize(lane_counts), "for_block")
        salted = lanes.attach(requests).withColumn(
            "for_lane", expr("int(pmod(xxhash64(vec_id), lanes))")
        )
        replicated = lanes.attach(self._vectors, on="block").withColumn(
            "lane", expr("explode(sequence(0, lanes - 1))")
        )
        return salted.drop("lanes"), replicated.drop("lanes")

    def _merge(self, hits: DataFrame, k: int) -> DataFrame:
        """Merge each query's hits into a sorted top-``k`` list, aggregating in two stages to keep groups small."""
        n_buckets = math.ceil(self._blocks[-1].stop / _MERGE_FAN_IN)
        top_k = expr(f"slice(sort_array(flatten(collect_list(hits))), 1, {k}) AS hits")
        hit_lists = hits.selectExpr(
            "query_id", "arrays_zip(loss, vec_id, leaf) AS hits"
        )
        if n_buckets > 1:
            hit_lists = hit_lists.groupBy(
                "query_id", expr(f"pmod(xxhash64(hits[0].vec_id), {n_buckets})")
            ).agg(top_k)
        return hit_lists.groupBy("query_id").agg(top_k)


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_df = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _hash_sample(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    """Return the ``size`` rows with the smallest hashes. Large tables are prefiltered to keep the sort small."""
    draw = pmod(xxhash64(lit(seed), "vec_id"), lit(1 << 53)) / float(1 << 53)
    return (
        vectors.where(draw < (2 * size + 100) / vectors.count())
        .orderBy(draw, "vec_id")
        .limit(size)
        .toArrow()
    )


def _assign_leaf_blocks(leaf_sizes: list[int], block_rows: int) -> list[range]:
    """Return each leaf's block range: one block shared with adjacent leaves, or several for an oversized leaf."""
    blocks, current_block, current_rows = [], 0, 0
    for size in leaf_sizes:
        if current_rows and current_rows + size > block_rows:
            current_block, current_rows = blocks[-1].stop, 0
        blocks.append(
            range(current_block, current_block + max(1, math.ceil(size / block_rows)))
        )
        current_rows += size
    return blocks


def _find_top_k_hits(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` hits in ``vectors``, restricted to its ``leaves`` if that column is present."""
    vectors = vectors.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    query_ids = queries["vec_id"].to_numpy()
    ids = vectors["vec_id"].to_numpy()
    leaves = vectors["leaf"].to_numpy()
    hits = [(query_ids[:0], np.zeros(0), np.zeros(0, np.int64))]
    matrix = list_column_to_matrix(vectors["vector"]) if len(vectors) else None
    for start in range(0, len(queries) if len(vectors) else 0, _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
        query_matrix = list_column_to_matrix(batch["vector"])
        if "leaves" in batch.column_names:
            scores = _score_probed_leaves(
                query_matrix, batch["leaves"].combine_chunks(), matrix, leaves
            )
        else:
            scores = query_matrix @ matrix.T
        scores[batch_ids[:, None] == ids] = -np.inf
        rows, columns, exact_scores = _rescore_top_candidates(
            query_matrix, matrix, scores, k
        )
        order = np.lexsort((ids[columns], -exact_scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        hits.append((batch_ids[rows[top_k]], -exact_scores[top_k], columns[top_k]))
    hit_query_ids, losses, columns = map(np.concatenate, zip(*hits))
    starts = run_starts(hit_query_ids)
    lists = (
        to_list_column(values, np.append(starts, len(hit_query_ids)))
        for values in (losses, ids[columns], leaves[columns])
    )
    return pa.table(
        [hit_query_ids[starts], *lists], ["query_id", "loss", "vec_id", "leaf"]
    )


def _score_probed_leaves(
    queries: np.ndarray, probes: pa.Array, matrix: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Score each leaf against the queries that probe it, with one matrix product. All other scores are ``-inf``."""
    scores = np.full((len(queries), len(matrix)), -np.inf)
    query_rows = pc.list_parent_indices(probes).to_numpy()
    probed_leaves = pc.list_flatten(probes).to_numpy()
    starts = run_starts(leaves)
    for start, end in zip(starts, [*starts[1:], len(leaves)]):
        rows = query_rows[probed_leaves == leaves[start]]
        scores[rows, start:end] = queries[rows] @ matrix[start:end].T
    return scores


def _rescore_top_candidates(
    queries: np.ndarray, matrix: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Recompute the inner products that may be in a query's top ``k``, summing in a fixed left-to-right order.

    Rounding in a matrix product varies by position, which would give identical vectors different scores.
    """
    kth_score = np.partition(scores, -min(k, len(matrix)), axis=1)[
        :, -min(k, len(matrix))
    ]
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(matrix, axis=1).max()
    )
    rows, columns = np.nonzero(
        (scores >= (kth_score - tolerance)[:, None]) & (scores > -np.inf)
    )
    exact_scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T, matrix.T):
        exact_scores += query_component[rows] * vector_component[columns]
    return rows, columns, exact_scores
