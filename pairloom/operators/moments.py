"""Means and covariances of a small set of columns."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A column whose range is within this relative tolerance varies only by floating-point noise and counts as constant.
_VARIANCE_TOLERANCE = 1e-13


class Moments(NamedTuple):
    rows: int
    means: np.ndarray
    covariance: np.ndarray

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of the columns at indices ``i`` and ``j``, or None if either is constant."""
        stddev_product = np.sqrt(self.covariance[i, i] * self.covariance[j, j])
        return (
            float(np.clip(self.covariance[i, j] / stddev_product, -1, 1))
            if stddev_product
            else None
        )


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> Moments:
    """Compute the sample moments of non-null ``columns``. A constant column has covariances of exactly 0.

    ``weight_col`` holds frequency weights (the number of rows each row represents) and requires a second pass.
    """
    upper_idx = np.triu_indices(len(columns))
    extrema = [F.array(*map(F.min, columns)), F.array(*map(F.max, columns))]
    if weight_col is None:
        cov_aggs = F.array(
            *(F.covar_samp(columns[i], columns[j]) for i, j in zip(*upper_idx))
        )
        mean_aggs = F.array(*map(F.avg, columns))
        count, means, minima, maxima, cov_values = df.agg(
            F.count("*"), mean_aggs, *extrema, cov_aggs
        ).first()
    else:
        mean_aggs = F.array(
            *(
                F.try_divide(F.sum(F.col(c) * F.col(weight_col)), F.sum(weight_col))
                for c in columns
            )
        )
        count, means, minima, maxima = df.agg(
            F.coalesce(F.sum(weight_col), F.lit(0)), mean_aggs, *extrema
        ).first()
        cov_values = (
            _weighted_covariances(df, columns, weight_col, means, count)
            if count > 1
            else None
        )
    covariance = np.zeros((len(columns), len(columns)))
    if count > 1:
        covariance[upper_idx] = covariance.T[upper_idx] = cov_values
        is_varying = np.subtract(maxima, minima) > _VARIANCE_TOLERANCE * np.abs(maxima)
        covariance *= np.outer(is_varying, is_varying)
    return Moments(
        count, np.array(means) if count else np.zeros(len(columns)), covariance
    )


def _weighted_covariances(
    df: DataFrame,
    columns: Sequence[str],
    weight_col: str,
    means: list[float],
    count: int,
) -> list[float]:
    centered = [F.col(name) - mean for name, mean in zip(columns, means)]
    sums = df.agg(
        *(
            F.sum(centered[i] * centered[j] * F.col(weight_col))
            for i, j in zip(*np.triu_indices(len(columns)))
        )
    )
    return [total / (count - 1) for total in sums.first()]
