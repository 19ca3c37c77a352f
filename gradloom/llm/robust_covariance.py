"""Minimum covariance determinant (MCD) estimation for any number of groups of any size, using aggregations.

A concentration step (Rousseeuw and Van Driessen, 1999) refits the mean and covariance to the rows closest to the
current fit. To avoid sorting each group, moments are summed in narrow distance bins (``shell``) with map-side
aggregation, and the closest bins are then combined. Ridge regularisation keeps the covariance matrix invertible for
small groups and groups with many duplicates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gradloom.llm.frames import materialize
from gradloom.operators.lookup import Lookup

# Each bin covers about 2% of the squared distance. Medians use a grid _MEDIAN_GRID times finer than the ridge.
_DISTANCE_BINS_PER_UNIT = 50
_MEDIAN_GRID = 4


def chi_square_quantile(dof: int, probability: float) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty cube-root approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def squared_mahalanobis_sql(features: Sequence[str], prefix: str = "") -> str:
    """Build SQL for the squared Mahalanobis distance of ``features``. Rows must include their group's estimate."""
    deviations = [
        f"({feature} - {prefix}mean_{i})" for i, feature in enumerate(features)
    ]
    terms = (
        f"{1 if i == j else 2} * {prefix}precision_{i}_{j} * {deviations[i]} * {deviations[j]}"
        for i, j in _pairs(len(features))
    )
    return f"greatest({' + '.join(terms)}, 0D)"


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """Reweighted MCD estimator: fits the most concentrated ``support`` fraction of each group, then refits to inliers.

    Scale features so that a difference of 1 is never significant: every variance is increased by 1, plus
    ``prior_rows / n`` for a group of n rows. Iteration stops when no log determinant decreases by more than
    ``tolerance``.
    """

    support: float = 0.75
    prior_rows: float = 10.0
    tolerance: float = 0.02
    most_steps: int = 20

    def fit(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Fit each ``group`` of a materialized ``df``: ``n_rows``, ``mean_i``, ``precision_i_j`` (i <= j), ``log_det``."""
        if not 0.5 <= self.support < 1:
            raise ValueError("support must be at least 0.5 and below 1")
        preceding_count = "sum(n) OVER (PARTITION BY group ORDER BY shell) - n"
        support_weight = f"greatest(least((ceil({self.support} * n_rows) - ({preceding_count})) / double(n), 1D), 0D)"
        estimates = materialize(_initial_median_estimate(df, features))
        for step in range(self.most_steps):
            previous = estimates.select("group", col("log_det").alias("before"))
            estimates = self._refit(
                df, features, estimates, support_weight, self.support
            )
            if (
                step
                and estimates.join(previous, "group")
                .where(f"before - log_det > {self.tolerance}")
                .isEmpty()
            ):
                break
        max_inlier_bin = math.floor(
            math.log1p(chi_square_quantile(len(features), 0.975))
            * _DISTANCE_BINS_PER_UNIT
        )
        return self._refit(
            df,
            features,
            estimates,
            f"IF(shell <= {max_inlier_bin}, 1D, {support_weight})",
            0.975,
        )

    def _refit(
        self,
        df: DataFrame,
        features: Sequence[str],
        estimates: DataFrame,
        weight_sql: str,
        coverage: float,
    ) -> DataFrame:
        """Re-estimate from weighted distance bins, assumed to hold the ``coverage`` fraction of a normal sample."""
        dim = len(features)
        moments = {f"mean_{i}": feature for i, feature in enumerate(features)}
        moments |= {
            f"product_{i}_{j}": f"{features[i]} * {features[j]}" for i, j in _pairs(dim)
        }
        binned_df = (
            Lookup(estimates, "group")
            .attach(df)
            .selectExpr(
                "*",
                f"floor(log1p({squared_mahalanobis_sql(features)}) * {_DISTANCE_BINS_PER_UNIT}) AS shell",
            )
            .groupBy("group", "n_rows", "shell")
            .agg(
                expr("count(*) AS n"),
                *(expr(f"sum({term}) AS {name}") for name, term in moments.items()),
            )
        )
        moments_df = (
            binned_df.selectExpr("*", f"{weight_sql} AS weight")
            .groupBy("group", "n_rows")
            .agg(
                *(
                    expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                    for name in moments
                )
            )
        )
        # Truncating a normal sample underestimates its covariance; the consistency factor corrects for that.
        consistency = coverage / _wilson_hilferty_distribution(dim + 2).cdf(
            (chi_square_quantile(dim, coverage) / (dim + 2)) ** (1 / 3)
        )
        ridge = f" + 1 + {self.prior_rows}D / n_rows"
        covariance_exprs = (
            f"{consistency}D * (product_{i}_{j} - mean_{i} * mean_{j}){ridge if i == j else ''} AS {_cell_column_name(i, j)}"
            for i, j in _pairs(dim)
        )
        passthrough_cols = ["group", "n_rows", *(f"mean_{i}" for i in range(dim))]
        return materialize(
            _invert_matrices(
                moments_df.selectExpr(*passthrough_cols, *covariance_exprs),
                dim,
                passthrough_cols,
            )
        )


def _pairs(dim: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dim), 2))


def _cell_column_name(i: int, j: int) -> str:
    return f"cell_{min(i, j)}_{max(i, j)}"


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))


def _initial_median_estimate(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return medians with identity precision. Rounding to a grid limits the exact median to one counter per point."""
    medians = (
        f"median(rint({name} * {_MEDIAN_GRID})) / {_MEDIAN_GRID} AS mean_{i}"
        for i, name in enumerate(features)
    )
    identity = (
        f"{int(i == j)}D AS precision_{i}_{j}" for i, j in _pairs(len(features))
    )
    centres = df.groupBy("group").agg(expr("count(*) AS n_rows"), *map(expr, medians))
    return centres.selectExpr("*", *identity, "0D AS log_det")


def _invert_matrices(
    matrices: DataFrame, dim: int, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Invert each row's symmetric matrix with the sweep operator. The determinant is the product of the pivots."""

    def sweep_sql(i: int, j: int, k: int) -> str:
        if k not in (i, j):
            return f"{_cell_column_name(i, j)} - {_cell_column_name(i, k)} * {_cell_column_name(k, j)} / {_cell_column_name(k, k)}"
        return (
            f"{-1 if i == j else _cell_column_name(i, j)} / {_cell_column_name(k, k)}"
        )

    for k in range(dim):
        cells = (
            f"{sweep_sql(i, j, k)} AS {_cell_column_name(i, j)}" for i, j in _pairs(dim)
        )
        matrices = matrices.selectExpr(
            *passthrough_cols,
            f"{'log_det' if k else 0} + ln({_cell_column_name(k, k)}) AS log_det",
            *cells,
        )
    return matrices.selectExpr(
        *passthrough_cols,
        *(f"-{_cell_column_name(i, j)} AS precision_{i}_{j}" for i, j in _pairs(dim)),
        "log_det",
    )
