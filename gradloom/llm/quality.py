"""Flag documents whose text statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, xxhash64

from gradloom.llm.frames import materialize, temp_column_name, join_lookup
from gradloom.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
    squared_mahalanobis_sql,
)
from gradloom.llm.text_statistics import with_statistics

# Maps each variance-stabilized statistic to its scale: a difference small enough to always be insignificant.
_FEATURE_SCALES = {
    "ln(word_chars / n_words)": 0.08,
    "ln(n_distinct_words) / ln(n_words)": 0.03,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_upper / word_chars))": 0.04,
    "asin(sqrt(n_digits / word_chars))": 0.08,
    "asin(sqrt(n_punctuation / word_chars))": 0.04,
}
_FEATURES = [
    f"({statistic} / {scale}D)" for statistic, scale in _FEATURE_SCALES.items()
]
_BASE_RULES_FAILED_SQL = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def score_quality(
    docs: DataFrame,
    false_positive_rate: float = 0.001,
    shrinkage_words: int = 40,
    estimator: MinimumCovarianceDeterminant = MinimumCovarianceDeterminant(),
) -> DataFrame:
    """Add the text statistics, ``base_failed``, the robust Mahalanobis ``distance`` and the ``kept`` flag.

    This scans the texts twice. For a single scan, persist ``with_statistics(docs)`` and call ``flag_outliers``,
    which documents the parameters and edge cases.
    """
    return flag_outliers(
        with_statistics(docs), false_positive_rate, shrinkage_words, estimator
    )


def flag_outliers(
    stats_df: DataFrame,
    false_positive_rate: float = 0.001,
    shrinkage_words: int = 40,
    estimator: MinimumCovarianceDeterminant = MinimumCovarianceDeterminant(),
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows with ``lang``, ``source`` and the text statistics.

    A text fails the base rules if it has fewer than 10 words (including null and empty text) or if more than 20% of
    its words are repeats; it gets a null distance and is not kept. All other rows, including duplicates, are used to
    fit the estimate for their language and source, with null treated as a regular group value. They are kept unless
    the tail probability of their distance under a normal distribution is below ``false_positive_rate``. Ratios are
    noisier for short texts, so the squared distance is scaled by ``n_words / (n_words + shrinkage_words)``. Identical
    rows get identical results, existing columns with the output names are replaced, and empty input returns no rows.
    """
    feature_names = [f"x_{i}" for i in range(len(_FEATURES))]
    features_df = stats_df.where(f"NOT ({_BASE_RULES_FAILED_SQL})").select(
        _group_key(), *map(expr, _FEATURES)
    )
    estimates_df = estimator.fit(
        materialize(features_df.toDF("group", *feature_names)), feature_names
    )

    prefix = temp_column_name()
    estimates_df = estimates_df.toDF(*(prefix + name for name in estimates_df.columns))
    feature_cols = {
        prefix + name: expr(f"IF({_BASE_RULES_FAILED_SQL}, NULL, {feature_sql})")
        for name, feature_sql in zip(feature_names, _FEATURES)
    }
    squared_distance_sql = f"{squared_mahalanobis_sql(list(feature_cols), prefix)} * n_words / (n_words + {shrinkage_words})"
    max_distance = (
        chi_square_quantile(len(feature_names), 1 - false_positive_rate) ** 0.5
    )
    return (
        join_lookup(stats_df, _group_key(), estimates_df, prefix + "group")
        .withColumns(feature_cols | {"base_failed": expr(_BASE_RULES_FAILED_SQL)})
        .withColumn(
            "distance", expr(f"IF(base_failed, NULL, sqrt({squared_distance_sql}))")
        )
        .withColumn("kept", expr(f"NOT base_failed AND distance <= {max_distance}D"))
        .drop(*estimates_df.columns, *feature_cols)
    )


def _group_key() -> Column:
    return xxhash64("lang", isnull("lang"), "source", isnull("source"))
