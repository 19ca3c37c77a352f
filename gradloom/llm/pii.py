"""Detect and redact PII using only built-in SQL functions, in a single pass with no shuffle.

Strict rules match values verified by a checksum or an unambiguous format. Looser generators add candidate spans,
which may overlap. Boosted trees score these by format and context, and a calibrated threshold per kind filters them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from gradloom.llm.boosting import BoostedTrees
from gradloom.llm.pii_candidates import (
    FEATURE_VECTOR,
    FEATURES,
    GENERATORS,
    KINDS,
    RULES,
    candidate_spans_sql,
)
from gradloom.llm.span_sql import group_overlapping_spans, let, redact_spans

_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PersonalDataDetector:
    """A boosted-tree classifier for candidate spans, with the minimum probability for redacting each kind of PII."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        max_candidates: int = 50_000,
        target_precision: float = 0.98,
        n_trees: int = 40,
        max_depth: int = 4,
    ) -> PersonalDataDetector:
        """Train on rows of ``text`` and ground-truth ``spans`` (structs of ``start``, ``end`` and ``kind``).

        Collects a hash-based sample of at most ``max_candidates`` candidates and fits the trees on 75% of it. The
        holdout set is used to calibrate probabilities and to select, per kind, the lowest threshold of at least 0.5
        that reaches ``target_precision``. Kinds with no such threshold are detected by the strict rules only.
        """
        candidates_df = labelled_df.selectExpr(
            "text", "spans", f"explode_outer({candidate_spans_sql(GENERATORS)}) AS span"
        )
        label_sql = "exists(spans, truth -> truth.kind = span.kind AND truth.start = span.start AND truth.end = span.end)"
        sample = (
            candidates_df.where("span IS NOT NULL")
            .withColumn("draw", xxhash64("text"))
            .selectExpr(
                "draw",
                "span.start",
                "span.kind",
                f"{FEATURE_VECTOR} AS x",
                f"{label_sql} IS TRUE AS y",
            )
            .orderBy("draw", "start", "kind", "x")
            .take(max_candidates)
        )
        features = np.array([row.x for row in sample], np.int64).reshape(
            -1, len(FEATURES)
        )
        labels = np.array([row.y for row in sample], float)
        kinds = np.array([row.kind for row in sample], str)
        is_holdout = np.array([row.draw % 4 == 0 for row in sample], bool)
        trees = BoostedTrees.fit(
            features[~is_holdout], labels[~is_holdout], n_trees, max_depth
        )
        trees = trees.calibrated(features[is_holdout], labels[is_holdout])
        scores = trees.probabilities(features)
        holdout_masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
        return cls(
            trees,
            {
                kind: _select_threshold(scores[mask], labels[mask], target_precision)
                for kind, mask in holdout_masks.items()
            },
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``spans``: structs of ``start``, ``end``, ``kind``, ``proven`` and ``score``, sorted by start.

        Offsets are in code points. Proven spans score 1 and are always kept. A candidate that meets its threshold is
        kept unless a proven span contains it or a higher-scoring candidate overlaps it. Ties go to the longer span,
        then the earlier one, then the kind that sorts last. Texts of any length are searched in full, and null or
        empty text has no spans. Rows are processed independently, an existing ``spans`` column is replaced, and empty
        input returns no rows.
        """
        score_sql = (
            f"IF(span.proven, 1D, {let('x', FEATURE_VECTOR, self.trees.sql('x'))})"
        )
        fields_sql = ", ".join(
            f"span.{name} AS {name}" for name in ("start", "end", "kind", "proven")
        )
        scored_sql = f"transform({candidate_spans_sql(RULES + GENERATORS)}, span -> struct({fields_sql}, {score_sql} AS score))"
        thresholds_sql = ", ".join(
            f"'{kind}', {threshold}D" for kind, threshold in self.thresholds.items()
        )
        selected_sql = f"filter({scored_sql}, span -> span.proven OR span.score >= map({thresholds_sql})[span.kind])"
        contains_sql = "rival.start <= span.start AND span.end <= rival.end"
        outranks_sql = f"rival.start < span.end AND span.start < rival.end AND {_span_priority_sql('rival')} > {_span_priority_sql('span')}"
        keep_sql = f"span.proven OR NOT exists(members, rival -> IF(rival.proven, {contains_sql}, {outranks_sql}))"
        spans_sql = f"flatten(transform({group_overlapping_spans(selected_sql)}, members -> filter(members, span -> {keep_sql})))"
        return docs.withColumn("spans", expr(spans_sql))


def redact(annotated_df: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with a placeholder for their kind, e.g. ``[EMAIL]``. Nulls stay null."""
    return annotated_df.withColumn("text", expr(redact_spans("text", "spans")))


def _span_priority_sql(span: str) -> str:
    return f"struct({span}.score AS a, {span}.end - {span}.start AS b, -{span}.start AS c, {span}.kind AS d)"


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.unique(np.append(scores[scores > 0.5], 0.5)).tolist():
        if (
            len(selected_labels := labels[scores >= threshold])
            and selected_labels.mean() >= target_precision
        ):
            return threshold
    return _UNREACHABLE_THRESHOLD
