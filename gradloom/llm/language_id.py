"""Identify the language of a text by lowest character n-gram cross-entropy, and reject texts that fit no model."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    length,
    row_number,
    xxhash64,
)

from gradloom.functions.seeded import uniform
from gradloom.llm.frames import (
    with_computed_columns,
    broadcast,
    map_slices,
    materialize,
)
from gradloom.llm.kneser_ney import (
    CharacterModel,
    NgramLevel,
    PrunedCharacterModel,
    character_ngrams,
)
from gradloom.sources.tables import create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_scored bigint, rejected boolean"
_CALIBRATION_FRACTION = 0.2

# Text length at which sampling noise and topic contribute about equally to the variance of the cross-entropy.
_SHRINKAGE_CHARACTERS = 400


@dataclass(frozen=True)
class LanguageIdentifier:
    """One model per language, with a baseline cross-entropy (``usual``) and maximum allowed excess (``tolerated``)."""

    order: int
    languages: list[str]
    models: list[CharacterModel]
    usual: np.ndarray
    tolerated: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 4,
        sample_documents: int = 5000,
        most_ngrams: int = 100_000,
        false_rejection_rate: float = 0.005,
        min_tolerance: float = 0.4,
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` columns only, ignoring rows in which either is null.

        Each language is hash-sampled to at most about ``sample_documents`` distinct, untruncated texts. Its model is
        estimated from all n-grams in the sample, then pruned to bound the broadcast size: it keeps every character and
        the ``most_ngrams`` most frequent n-grams of each higher order, and backs off for the rest. The rejection
        threshold is calibrated on a held-out fifth of the sample, using models fitted to the remainder. It accepts all
        but ``false_rejection_rate`` of a language's texts, and any text within ``min_tolerance`` bits per character of
        their median.
        """
        sample = materialize(
            _sample(docs.select("lang", "text").dropna(), sample_documents)
        )
        counts = _prune_ngrams(_count_ngrams(sample, order), most_ngrams).toArrow()
        languages = sorted(set(counts["lang"].to_pylist()))
        baselines = np.zeros(len(languages))
        tolerances = np.full(len(languages), np.inf)
        trial = cls(
            order,
            languages,
            [_model(counts, lang, "n_trial", order) for lang in languages],
            baselines,
            tolerances,
        )

        correct_df = trial.predict(sample.where("calibrates")).where(
            "lang = lang_pred AND n_scored > 0"
        )
        for lang, group in (
            correct_df.select("lang", "cross_entropy", "n_scored")
            .toArrow()
            .to_pandas()
            .groupby("lang")
        ):
            index = languages.index(lang)
            baselines[index] = group.cross_entropy.median()
            excess = _excess_cross_entropy(
                group.cross_entropy, baselines[index], group.n_scored
            )
            tolerances[index] = max(
                np.quantile(excess, 1 - false_rejection_rate, method="higher"),
                min_tolerance,
            )
        return replace(
            trial, models=[_model(counts, lang, "n", order) for lang in languages]
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy``, ``n_scored`` and ``rejected``, based on the full ``text``.

        ``cross_entropy`` is in bits per character over the ``n_scored`` characters; ties between languages are broken
        alphabetically. ``score`` ranges from 0 to 1 and is high when the predicted language both outscores the others
        and fits the text well. A rejected text still reports its most likely language. A text that is null or has no
        letters is labelled ``und``, scores 0 and is rejected. If no language was trained, all other texts are also
        ``und`` but are not rejected. Identical texts get identical results, existing columns with the output names are
        replaced, and empty input gives empty output.
        """
        identifier_bc = broadcast(docs.sparkSession, self)
        return with_computed_columns(
            docs, lambda texts: identifier_bc.value.identify(texts), _PREDICTION_SCHEMA
        )

    def identify(self, texts: pa.Array) -> list:
        """Compute the output columns of ``predict`` for one batch."""
        ngrams, sequences = character_ngrams(texts, self.order)
        sizes = sequences.sizes
        has_no_letters = sizes == 0
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
                sizes,
                has_no_letters,
            ]
        bits = np.stack(
            [
                sequences.totals(model.bits(ngrams)[sequences.values])
                for model in self.models
            ]
        )
        best = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        cross_entropy = min_bits / np.maximum(sizes, 1)
        excess_ratio = (
            _excess_cross_entropy(cross_entropy, self.usual[best], sizes)
            / self.tolerated[best]
        )
        # Adjacent n-grams overlap, so the likelihoods are tempered. The fit is 0.5 at the rejection threshold.
        posterior = 1 / np.exp2((min_bits - bits) / self.order).sum(axis=0)
        fit = 1 / (1 + np.maximum(excess_ratio, 0) ** 4)
        return [
            np.where(
                has_no_letters, UNDETERMINED, np.array(self.languages, object)[best]
            ),
            np.where(has_no_letters, 0.0, posterior * fit),
            pa.array(cross_entropy, mask=has_no_letters),
            sizes,
            has_no_letters | (excess_ratio > 1),
        ]


def _excess_cross_entropy(
    cross_entropy: np.ndarray, baseline: np.ndarray | float, sizes: np.ndarray
) -> np.ndarray:
    """Return the bits per character above the baseline, shrunk for short texts to allow for sampling noise."""
    return (cross_entropy - baseline) * np.sqrt(sizes / (sizes + _SHRINKAGE_CHARACTERS))


def _sample(labelled_df: DataFrame, docs_per_language: int) -> DataFrame:
    """Hash-sample each language. Duplicate texts share a hash, so the rate is based on distinct texts, not rows."""
    counts = (
        labelled_df.select("lang", xxhash64("text"))
        .distinct()
        .groupBy("lang")
        .count()
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    joined_df = labelled_df.join(
        F.broadcast(
            create_local_dataframe(
                labelled_df.sparkSession, counts, "lang string, n bigint"
            )
        ),
        "lang",
    )
    sampled_df = joined_df.where(
        uniform(0, xxhash64("text")) < docs_per_language / col("n")
    )
    distinct_df = sampled_df.select("lang", "text").distinct()
    return distinct_df.withColumn(
        "calibrates", uniform(1, xxhash64("text")) < _CALIBRATION_FRACTION
    )


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Count n-grams up to ``order`` per language, with (``n``) and without (``n_trial``) the calibration texts.

    Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        ngrams, sequences = character_ngrams(batch["text"], order)
        languages = batch["lang"].dictionary_encode()
        n_languages = len(languages.dictionary)
        keys = sequences.values * n_languages + np.repeat(
            languages.indices.to_numpy(), sequences.sizes
        )
        in_trial = np.repeat(
            ~batch["calibrates"].to_numpy(zero_copy_only=False), sequences.sizes
        )
        counts = np.bincount(keys)
        seen = np.flatnonzero(counts)
        ngram_strings = (
            np.ascontiguousarray(ngrams[seen // n_languages]).view(f"U{order}").ravel()
        )
        trial_counts = np.bincount(keys[in_trial], minlength=len(counts))
        return [
            languages.dictionary.take(seen % n_languages),
            ngram_strings,
            counts[seen],
            trial_counts[seen],
        ]

    partial = map_slices(
        sample, count_batch, "lang string, ngram string, n bigint, n_trial bigint"
    )
    level = materialize(
        partial.groupBy("lang", "ngram").agg(
            F.sum("n").alias("n"), F.sum("n_trial").alias("n_trial")
        )
    )
    counts = level
    for _ in range(order - 1):
        by_suffix = level.groupBy("lang", expr("substring(ngram, 2) AS ngram"))
        level = by_suffix.agg(
            expr("count(*) AS n"), expr("count_if(n_trial > 0) AS n_trial")
        )
        counts = counts.union(level)
    return counts


def _prune_ngrams(counts: DataFrame, most_ngrams: int) -> DataFrame:
    """Keep all unigrams and each order's most frequent n-grams, with unpruned context totals and counts of counts."""
    order_window = Window.partitionBy("lang", "size")
    context_window = Window.partitionBy("lang", "size", expr("left(ngram, size - 1)"))
    statistics = {"rank": row_number().over(order_window.orderBy(desc("n"), "ngram"))}
    for column in ("n", "n_trial"):
        statistics[f"{column}_total"] = F.sum(column).over(context_window)
        statistics[f"{column}_once"] = count_if(col(column) == 1).over(order_window)
        statistics[f"{column}_twice"] = count_if(col(column) == 2).over(order_window)
    ranked_df = counts.withColumn("size", length("ngram")).withColumns(statistics)
    return ranked_df.where(f"size = 1 OR rank <= {most_ngrams}").drop("rank")


def _model(counts: pa.Table, language: str, column: str, order: int) -> CharacterModel:
    language_counts = counts.filter(
        (pc.field("lang") == language) & (pc.field(column) > 0)
    )

    def build_level(size: int) -> NgramLevel:
        rows = language_counts.filter(pc.field("size") == size)
        ngrams = (
            np.array(rows["ngram"].to_pylist(), f"U{size}")
            .view(np.int32)
            .reshape(-1, size)
        )
        n_once, n_twice = (
            pc.max(rows[f"{column}_{suffix}"]).as_py() or 0
            for suffix in ("once", "twice")
        )
        return NgramLevel(
            ngrams,
            rows[column].to_numpy(),
            rows[f"{column}_total"].to_numpy(),
            n_once,
            n_twice,
        )

    return PrunedCharacterModel(map(build_level, range(1, order + 1)))
