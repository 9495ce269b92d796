"""Column statistics for a numeric feature matrix, used for correlation pruning, feature ranking and scaling.

Spark aggregates the rows into moments and a correlation matrix. Their size depends only on the number of features,
so the remaining computation runs on the driver with NumPy.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrisk.functions.sql import literal, quoted
from crawlrisk.operators.cleaning import replace_columns
from crawlrisk.session import WIDE_TABLE_SETTINGS, default_settings

MAX_CORRELATION = 0.8
N_SELECTED = 20
# Scores equal to this many significant digits are tied; smaller differences come from floating-point summation order.
_SCORE_DIGITS = 11
# Values with a base-2 exponent up to this magnitude can be squared and summed without overflow or underflow.
_MAX_SAFE_EXPONENT = 400

# Maps each feature to its (mean, standard deviation), or to None if there were no rows to fit on.
Scaling = Mapping[str, tuple[float, float] | None]


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a group of rows, with one array entry per feature.

    `squares` is the sum of squared deviations from the mean. Values are divided by the scale factor `unit`, which
    is 1 unless squaring the feature would overflow or underflow a double.
    """

    n_rows: int
    unit: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @property
    def constant(self) -> np.ndarray:
        """Boolean mask of constant features. Compares min and max, since variance is subject to rounding error."""
        return self.lowest == self.highest

    @staticmethod
    def pooled(groups: Collection["Moments"]) -> "Moments":
        """Combine the moments of one or more groups."""
        n_rows = sum(group.n_rows for group in groups)
        mean = sum(group.mean * (group.n_rows / n_rows) for group in groups)
        sum_squares = sum(
            group.squares + group.n_rows * (group.mean - mean) ** 2 for group in groups
        )
        minimum = np.min([group.lowest for group in groups], axis=0)
        maximum = np.max([group.highest for group in groups], axis=0)
        unit = next(iter(groups)).unit
        return Moments(
            n_rows,
            unit,
            np.where(minimum == maximum, minimum, mean),
            sum_squares,
            minimum,
            maximum,
        )


def compute_grouped_moments(
    matrix: DataFrame, features: Sequence[str], group_by: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute feature moments grouped by low-cardinality columns, such as split and label.

    Takes one pass over the data, plus a second if any feature needs rescaling to avoid overflow or underflow.
    """
    moments = _aggregate_moments(matrix, features, group_by, np.ones(len(features)))
    abs_bounds = [
        np.abs(bound)
        for group in moments.values()
        for bound in (group.lowest, group.highest)
    ]
    exponents = np.frexp(np.max([np.zeros(len(features)), *abs_bounds], axis=0))[1] - 1
    unit = np.ldexp(1.0, np.where(np.abs(exponents) > _MAX_SAFE_EXPONENT, exponents, 0))
    if (unit == 1).all():
        return moments
    rescaled = {
        name: f"{quoted(name)} / {literal(scale)}"
        for name, scale in zip(features, unit.tolist(), strict=True)
    }
    return _aggregate_moments(
        replace_columns(matrix, rescaled), features, group_by, unit
    )


def fit_scaling(features: Sequence[str], group_moments: Collection[Moments]) -> Scaling:
    """Compute each feature's pooled mean and population standard deviation, using 1 as the latter if it is constant."""
    if not group_moments:
        return dict.fromkeys(features)
    moments = Moments.pooled(group_moments)
    mean = moments.mean * moments.unit
    stddev = np.sqrt(moments.squares / moments.n_rows) * moments.unit
    stddev[moments.constant | (stddev == 0)] = 1.0
    return dict(
        zip(features, zip(mean.tolist(), stddev.tolist(), strict=True), strict=True)
    )


def standardize_expr(feature: str, scaling: Scaling) -> str:
    """Build the SQL expression for a feature's z-score."""
    if scaling[feature] is None:
        return "double(NULL)"
    mean, stddev = scaling[feature]
    return f"({quoted(feature)} - {literal(mean)}) / {literal(stddev)}"


def standardize(matrix: DataFrame, scaling: Scaling) -> DataFrame:
    """Replace each feature in `scaling` with its z-score."""
    return replace_columns(
        matrix, {feature: standardize_expr(feature, scaling) for feature in scaling}
    )


def anova_f(
    features: Sequence[str], class_moments: Collection[Moments]
) -> dict[str, float | None]:
    """Compute each feature's one-way ANOVA F-statistic: between-class variance divided by within-class variance.

    The score is None for a constant feature or too few rows or classes, and infinite if the feature varies only
    between classes.
    """
    n_rows = sum(group.n_rows for group in class_moments)
    n_classes = len(class_moments)
    if n_classes < 2 or n_rows == n_classes:
        return dict.fromkeys(features)
    overall = Moments.pooled(class_moments)
    between = sum(
        group.n_rows * (group.mean - overall.mean) ** 2 for group in class_moments
    ) / (n_classes - 1)
    within = sum(
        np.where(group.constant, 0.0, group.squares) for group in class_moments
    ) / (n_rows - n_classes)
    scores = np.divide(
        between, within, out=np.full(len(features), np.inf), where=within > 0
    )
    return {
        name: None if overall.constant[index] else float(scores[index])
        for index, name in enumerate(features)
    }


def rank_by_score(scores: Mapping[str, float | None]) -> list[str]:
    """Sort features by descending score, with None last. Ties are broken in favour of the later column."""

    def sort_key(name: str) -> float:
        return (
            -1.0 if scores[name] is None else float(f"{scores[name]:.{_SCORE_DIGITS}g}")
        )

    return sorted(reversed(list(scores)), key=sort_key, reverse=True)


def select_k_best(scores: Mapping[str, float | None], k: int = N_SELECTED) -> list[str]:
    """Return the k highest-scoring features, or all if there are fewer, in their original order."""
    top_k = set(rank_by_score(scores)[:k])
    return [name for name in scores if name in top_k]


def correlation_matrix(
    matrix: DataFrame, features: Sequence[str], group_moments: Collection[Moments]
) -> dict[tuple[str, str], float]:
    """Compute the absolute Pearson correlation of each (earlier, later) pair of non-constant features.

    `group_moments` must cover all rows of `matrix`.
    """
    constant_mask = (
        Moments.pooled(group_moments).constant
        if group_moments
        else [True] * len(features)
    )
    non_constant = [
        name
        for name, is_constant in zip(features, constant_mask, strict=True)
        if not is_constant
    ]
    if len(non_constant) < 2:
        return {}
    # Standardize first, because MLlib treats a very small variance as zero.
    vectors = standardize(matrix, fit_scaling(features, group_moments)).select(
        _assemble_vector(non_constant).alias("vector")
    )
    with default_settings(matrix.sparkSession, WIDE_TABLE_SETTINGS):
        abs_corr = np.minimum(
            np.abs(Correlation.corr(vectors, "vector").collect()[0][0].toArray()), 1.0
        )
    row_idx, col_idx = np.triu_indices(len(non_constant), 1)
    return {
        (non_constant[i], non_constant[j]): float(abs_corr[i, j])
        for i, j in zip(row_idx, col_idx, strict=True)
    }


def max_earlier_correlation(
    features: Sequence[str], correlations: Mapping[tuple[str, str], float]
) -> dict[str, float | None]:
    """Return each feature's maximum correlation with any earlier feature, or None if there is no such pair."""
    return {
        name: max(
            (
                correlations[pair]
                for other in features
                if (pair := (other, name)) in correlations
            ),
            default=None,
        )
        for name in features
    }


def prune_correlated(
    features: Sequence[str],
    correlations: Mapping[tuple[str, str], float],
    threshold: float = MAX_CORRELATION,
) -> list[str]:
    """Drop features correlated above `threshold` with any earlier feature, including one that is itself dropped."""
    max_corr = max_earlier_correlation(features, correlations)
    return [
        name
        for name in features
        if max_corr[name] is None or max_corr[name] <= threshold
    ]


def _aggregate_moments(
    matrix: DataFrame,
    features: Sequence[str],
    group_by: Sequence[str],
    unit: np.ndarray,
) -> dict:
    metrics = ("mean", "variance", "min", "max")
    summary = (
        Summarizer.metrics("count", *metrics)
        .summary(_assemble_vector(features))
        .alias("_summary")
    )
    arrays = F.array(
        *(vector_to_array(F.col(f"_summary.{metric}")) for metric in metrics)
    )
    summaries = (
        matrix.groupBy(*group_by)
        .agg(summary)
        .select(F.struct(*group_by), "_summary.count", arrays)
    )
    with default_settings(matrix.sparkSession, WIDE_TABLE_SETTINGS):
        summary_rows = sorted(summaries.collect())
    moments = {}
    for group_key, n_rows, values in summary_rows:
        mean, variance, minimum, maximum = np.array(values)
        moments[tuple(group_key)] = Moments(
            n_rows, unit, mean, variance * (n_rows - 1), minimum, maximum
        )
    return moments


def _assemble_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")
    )
