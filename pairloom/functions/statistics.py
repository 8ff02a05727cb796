"""Combinatorial and distribution functions that Spark lacks, implemented as native column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRAPEZOID_STEP = 0.5
_TRAPEZOID_TERMS = 12
_SERIES_THRESHOLD = 1e-3


def choose_two(size: Column) -> Column:
    """Return the binomial coefficient C(size, 2) as an exact bigint."""
    return F.shiftright(size.cast("long") * (size - 1), 1)


def chi_squared_tail(statistic: Column) -> Column:
    """Return the upper tail probability of the chi-squared distribution with one degree of freedom.

    Computes ``erfc(sqrt(statistic / 2))`` using the trapezoidal rule with a pole correction (Matta and Reichel, 1971).
    The relative error is about 1e-13, even far into the tail.
    """
    x_squared = statistic / 2
    x = F.sqrt(x_squared)
    nodes = [(k * _TRAPEZOID_STEP) ** 2 for k in range(1, _TRAPEZOID_TERMS + 1)]
    total = sum(
        (math.exp(-node) / (x_squared + node) for node in nodes), 0.5 / x_squared
    )
    pole = F.when(
        x < math.pi / _TRAPEZOID_STEP, 2 / F.expm1(x * (2 * math.pi / _TRAPEZOID_STEP))
    ).otherwise(0.0)
    series = 1 - x * (1 - x_squared / 3) * (2 / math.sqrt(math.pi))
    return F.when(x < _SERIES_THRESHOLD, series).otherwise(
        x * F.exp(-x_squared) * total * (2 * _TRAPEZOID_STEP / math.pi) - pole
    )
