"""PageRank by iterative join and aggregation (Page et al., 1999).

The edges are partitioned and cached once, so each iteration shuffles only scores. To limit skew, high in-degree
targets are aggregated map-side, and the edges of high out-degree sources are salted across several keys.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from gradloom.execution import cached, get_shuffle_partitions, repartition_by_keys
from gradloom.sources.scratch import checkpoint_dataframe

DAMPING = 0.85

_EDGES_PER_KEY = 100_000

# Iterations between checkpoints.
_ITERATIONS_PER_JOB = 6

# Ridge regularisation keeps the extrapolation solvable when successive score deltas are collinear.
_RIDGE = 1e-10

_logger = logging.getLogger(__name__)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    iterations: int = 10,
    damping: float = DAMPING,
    edges_per_key: int = _EDGES_PER_KEY,
) -> DataFrame:
    """Compute unnormalised PageRank over a fixed number of iterations, with all scores initialised to 1.

    The scores of dangling vertices (those without outgoing edges) are not redistributed.
    """
    with _build_links(vertices, edges, damping, edges_per_key) as links:
        scores = links.start
        for n_completed in range(0, iterations, _ITERATIONS_PER_JOB):
            scores = links.iterate(
                scores, min(_ITERATIONS_PER_JOB, iterations - n_completed)
            )
    return scores.select("vertex_id", "score")


def converged_pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-3,
    damping: float = DAMPING,
    max_iterations: int = 600,
    edges_per_key: int = _EDGES_PER_KEY,
) -> DataFrame:
    """Compute PageRank scores that sum to 1, each with a relative error of at most ``tolerance``.

    Iterates on unnormalised scores, since uniformly redistributing the scores of dangling vertices only rescales
    the solution. Every few iterations, the scores are extrapolated to the combination of recent iterates with the
    smallest residual, which removes the slowly decaying errors of closed cycles (Sidi, "Vector extrapolation methods
    with applications to solution of large systems of equations and to PageRank computations", 2008).
    """
    history_columns = [*(f"score_{k}" for k in range(_ITERATIONS_PER_JOB)), "score"]
    delta_exprs = [
        f"({after} - {before})" for before, after in pairwise(history_columns)
    ]
    # Divide by the score so that a few hubs do not dominate the extrapolation weights.
    dot_products = ", ".join(
        f"sum({a} * {b} / ({1 - damping!r}D + abs(score)))"
        for a in delta_exprs
        for b in delta_exprs
    )
    with _build_links(vertices, edges, damping, edges_per_key) as links:
        scores, error_expr = links.start, _error_bound_sql(
            delta_exprs[-1], links.n_vertices, damping
        )
        for _ in range(0, max_iterations, _ITERATIONS_PER_JOB):
            scores = links.iterate(scores, _ITERATIONS_PER_JOB, keep_history=True)
            [stats] = scores.selectExpr(
                "coalesce(sum(score), 1D) AS total",
                f"greatest(max({error_expr}), 0D) - least(min({error_expr}), 0D) AS error",
                f"array({dot_products}) AS overlaps",
            ).collect()
            _logger.info(
                "the relative error of the scores is at most %.2g", stats.error
            )
            # The bound is relative to the current scores, not the exact ones, hence the slightly stricter test.
            if stats.error <= tolerance * (1 - 2 * stats.error):
                return scores.selectExpr(
                    "vertex_id", f"score / {stats.total!r}D AS score"
                )
            weighted_terms = (
                f"{weight!r}D * {name}"
                for weight, name in zip(
                    _solve_extrapolation_weights(stats.overlaps), history_columns[1:]
                )
            )
            scores = scores.withColumn("score", expr(" + ".join(weighted_terms)))
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_iterations} iterations"
    )


def _solve_extrapolation_weights(dot_products: list[float]) -> list[float]:
    """Return weights that sum to 1 and minimise the norm of a weighted vector sum, given the flattened Gram matrix."""
    gram = np.reshape(dot_products, (_ITERATIONS_PER_JOB, _ITERATIONS_PER_JOB))
    weights = np.linalg.solve(
        gram + _RIDGE * np.diag(gram.diagonal()), np.ones(len(gram))
    )
    return (weights / weights.sum()).tolist()


def _error_bound_sql(delta_expr: str, n_vertices: int, damping: float) -> str:
    """Build SQL that scales a vertex's latest score delta so its extremes over the graph bound every relative error.

    If no score changed by more than c times the base score, no relative error exceeds c. If none changed
    by more than c times itself, none exceeds c times ``max_hops``: the path length beyond which the whole
    graph contributes less than one base score. The tolerance is split evenly between the two bounds. With
    only the first, a hub, whose score grows with the graph, would need more than double precision.
    """
    base_score = 1 - damping
    max_hops = 1 + math.ceil(
        math.log(max(n_vertices, 1) / base_score**2) / -math.log(damping)
    )
    return f"2 * {delta_expr} / ({base_score!r}D + abs(score) / {max_hops})"


@dataclass(frozen=True)
class _LinkTable:
    """The cached links of a graph, each with the ``share`` of its source's score that it contributes.

    Every vertex also has a self-link with share 0. It carries the vertex's own columns into the next
    iteration and retains vertices without incoming edges, which avoids a second join per iteration.
    """

    rows: DataFrame
    keys: list[str]
    start: DataFrame
    n_vertices: int
    damping: float

    def iterate(
        self, scores: DataFrame, iterations: int, keep_history: bool = False
    ) -> DataFrame:
        """Run the iterations and checkpoint the scores. ``keep_history`` adds ``score_k``, the score after k iterations."""
        next_score = expr(
            f"{1 - self.damping!r}D + {self.damping!r}D * sum(score * share) AS score"
        )
        passthrough_aggs = (
            [_self_link_value("n_parts", "n_parts")] if "part" in self.keys else []
        )
        for k in range(iterations):
            contributions = _join_by_source(self.rows, scores, self.keys).groupBy(
                expr("dst AS vertex_id")
            )
            if keep_history:
                scores = contributions.agg(
                    next_score,
                    *passthrough_aggs,
                    _self_link_value("score", f"score_{k}"),
                )
                passthrough_aggs.append(_self_link_value(f"score_{k}", f"score_{k}"))
            else:
                scores = contributions.agg(next_score, *passthrough_aggs)
        return checkpoint_dataframe(scores)


def _self_link_value(value_col: str, output_col: str) -> Column:
    """Build an aggregate that selects ``value_col`` from the self-link among a vertex's incoming rows."""
    return expr(f"max(IF(share = 0, {value_col}, NULL)) AS {output_col}")


@contextmanager
def _build_links(
    vertices: DataFrame, edges: DataFrame, damping: float, edges_per_key: int
) -> Iterator[_LinkTable]:
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    vertex_occurrences = vertices.selectExpr("vertex_id", "0 AS sent").union(
        edges.selectExpr("stack(2, src, 1, dst, 0)")
    )
    degrees = checkpoint_dataframe(
        vertex_occurrences.groupBy("vertex_id").agg(expr("sum(sent) AS out_degree"))
    )
    [(n_vertices, n_edges, max_out_degree)] = degrees.selectExpr(
        "count(*)", "sum(out_degree)", "max(out_degree)"
    ).collect()
    skew_threshold = max(
        edges_per_key,
        (n_edges or 0) // (4 * get_shuffle_partitions(edges.sparkSession)),
    )
    sources = degrees.selectExpr(
        "*", f"greatest(ceil(out_degree / {skew_threshold}), 1L) AS n_parts"
    )

    edge_counts = edges.groupBy(expr("src AS vertex_id"), "dst").agg(
        expr("count(*) AS n_edges")
    )
    keys, salt_expr = ["vertex_id"], "0L"
    if (max_out_degree or 0) > skew_threshold:
        # Only sources with over a quarter of an average partition's edges are salted, so at most four per partition.
        skewed_sources = broadcast(
            sources.where("n_parts > 1").select("vertex_id", "n_parts")
        )
        edge_counts = edge_counts.join(skewed_sources, "vertex_id", "left")
        keys = ["vertex_id", "part"]
        salt_expr = "pmod(xxhash64(dst), coalesce(n_parts, 1L))"
    self_links = degrees.selectExpr(
        "vertex_id", "vertex_id AS dst", "0L AS n_edges", "0L AS part"
    )
    partitioned = repartition_by_keys(
        self_links.union(
            edge_counts.selectExpr("vertex_id", "dst", "n_edges", salt_expr)
        ),
        *keys,
    )
    with_degrees = _join_by_source(partitioned, sources, keys)
    with cached(
        with_degrees.selectExpr(
            *keys, "dst", "n_edges / greatest(out_degree, 1) AS share"
        )
    ) as links:
        yield _LinkTable(
            links,
            keys,
            sources.selectExpr("vertex_id", "n_parts", "1D AS score"),
            n_vertices,
            damping,
        )


def _join_by_source(
    links: DataFrame, vertex_values: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each vertex's row to its outgoing links, replicating it per salt value. The links are not reshuffled."""
    if "part" in keys:
        vertex_values = vertex_values.selectExpr(
            "*", "explode(sequence(0L, n_parts - 1)) AS part"
        )
    return links.join(vertex_values.hint("shuffle_hash"), keys)
