"""Association scores, defined as named Spark expressions over a pair's four counts."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairloom.columns import COUNTS, X, Y


@dataclass(frozen=True)
class Score:
    """An association measure, where higher values mean stronger association.

    ``formula`` takes ``fx``, ``fy``, ``fxy`` and the cohort size as double columns. It can return any Spark
    expression, including a pandas UDF call. Use ``try_divide`` where a divisor can be 0.

    Pruning evaluates a score for every pair of frequencies unless it is marked ``regular``. A regular score must never
    increase and then decrease as ``fy`` alone grows. For nodes that never co-occur, it must be either always null, or
    non-negative, symmetric and non-decreasing. Pruning validates this against the observed frequencies.
    """

    name: str
    formula: Callable[[Column, Column, Column, Column], Column]
    regular: bool = False

    @property
    def raw_name(self) -> str:
        """Name of the column that holds the unscaled score."""
        return f"{self.name}_raw"

    def of(self, *counts: Column | str) -> Column:
        """Compute the unscaled score from four count columns, defaulting to those of a pair-count table."""
        if not counts and is_built_in(self):
            return _pair_count_expression(self.formula)
        return _apply_formula(self.formula, counts or COUNTS)


def _apply_formula(
    formula: Callable[..., Column], counts: Sequence[Column | str]
) -> Column:
    columns = (F.col(count) if isinstance(count, str) else count for count in counts)
    return formula(*(column.cast("double") for column in columns)).cast("double")


@cache
def _pair_count_expression(formula: Callable[..., Column]) -> Column:
    """Build and cache the expression, which takes hundreds of JVM calls and is reusable across DataFrames."""
    return _apply_formula(formula, COUNTS)


def validate_score_names(
    scores: Sequence[Score], beside: Sequence[str] = ()
) -> list[str]:
    """Return the score names, checking for collisions with each other, the pair id columns and ``beside``."""
    names = [score.name for score in scores]
    if not names or not all(names):
        raise ValueError("give at least one score, and a name for each")
    name_counts = Counter(name.lower() for name in (*names, *{X, Y, *beside}))
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"the result would have more than one column named {', '.join(duplicates)}"
        )
    return names


def with_positional_names(scores: Sequence[Score]) -> list[Score]:
    """Rename the scores by position so they cannot collide with intermediate columns."""
    return [
        replace(score, name=f"score{position}") for position, score in enumerate(scores)
    ]


def is_built_in(score: Score) -> bool:
    return any(score.formula is built_in.formula for built_in in DEFAULT_SCORES)


class _ContingencyCell(NamedTuple):
    """A cell of a pair's 2x2 contingency table. Its observed count minus its expected count is ``excess / N``."""

    count: Column
    row_total: Column
    column_total: Column
    excess: Column


def _bits(
    fx: Column,
    fy: Column,
    fxy: Column,
    n: Column,
    log_term: Callable[[_ContingencyCell], Column],
) -> Column:
    """Return the count-weighted mean of ``log_term`` over the non-empty cells, converted from nats to bits."""
    not_x = n - fx
    not_y = n - fy
    excess = n * fxy - fx * fy
    cells = [
        _ContingencyCell(fxy, fx, fy, excess),
        _ContingencyCell(fx - fxy, fx, not_y, -excess),
        _ContingencyCell(fy - fxy, not_x, fy, -excess),
        _ContingencyCell(not_x - fy + fxy, not_x, not_y, excess),
    ]
    terms = [
        F.when(cell.count > 0, cell.count * log_term(cell)).otherwise(0.0)
        for cell in cells
    ]
    return F.try_divide(sum(terms[1:], terms[0]), n * math.log(2))


def _chi_squared(fx: Column, fy: Column, fxy: Column, n: Column) -> Column:
    excess = n * fxy - fx * fy
    marginal_product = (fx * (n - fx)) * (fy * (n - fy))
    return F.when(
        marginal_product > 0, n * (excess * excess / marginal_product)
    ).otherwise(0.0)


def _mutual_information(fx: Column, fy: Column, fxy: Column, n: Column) -> Column:
    # In a large cohort the observed/expected ratio is very close to 1, so use log1p to preserve precision.
    bits = _bits(
        fx,
        fy,
        fxy,
        n,
        lambda cell: F.log1p(
            F.try_divide(cell.excess, cell.row_total * cell.column_total)
        ),
    )
    return F.greatest(bits, F.lit(0.0))


def normalized_distance(fx: Column, fy: Column, fxy: Column, n: Column) -> Column:
    """Return the normalized co-occurrence distance (Cilibrasi and Vitányi, 2007), or null where undefined."""
    min_freq = F.least(fx, fy)
    return F.when(
        (fxy > 0) & (min_freq < n),
        F.log(F.greatest(fx, fy) / fxy) / F.log(n / min_freq),
    )


def _ngd(fx: Column, fy: Column, fxy: Column, n: Column) -> Column:
    return F.coalesce(1 / (1 + normalized_distance(fx, fy, fxy, n)), F.lit(0.0))


def _jlh(fx: Column, fy: Column, fxy: Column, n: Column) -> Column:
    p_x_given_y, p_x = fxy / fy, fx / n
    return F.when(fxy * n > fx * fy, (p_x_given_y - p_x) * p_x_given_y / p_x).otherwise(
        0.0
    )


def _mutual_information_literal(
    fx: Column, fy: Column, fxy: Column, n: Column
) -> Column:
    return _bits(
        fx,
        fy,
        fxy,
        n,
        lambda cell: F.log(
            F.try_divide(cell.count, cell.row_total + cell.column_total)
        ),
    )


def _jlh_literal(fx: Column, fy: Column, fxy: Column, n: Column) -> Column:
    # Adding 0.0 normalizes the -0.0 produced by pairs that never co-occur.
    return F.try_divide((fxy - fx) * fxy, n * fx) + 0.0


# Pearson's statistic for the 2x2 contingency table. Unsigned: negatively associated nodes also score highly.
CHI_SQUARED = Score("chi_squared", _chi_squared, regular=True)
# Mutual information between the two nodes' presence indicators, in bits. Also unsigned.
MUTUAL_INFORMATION = Score("mutual_information", _mutual_information, regular=True)
# 1 / (1 + normalized distance): 1 for nodes that always co-occur, 0 for nodes that never do.
NGD = Score("ngd", _ngd, regular=True)
# Absolute times relative increase from P(x) to P(x | y), or 0 if there is no increase. Not symmetric.
JLH = Score("jlh", _jlh, regular=True)

DEFAULT_SCORES = (CHI_SQUARED, MUTUAL_INFORMATION, NGD, JLH)

# Variants for comparison with tables built under other conventions. They are never positive, so use them unscaled.
# The first adds the marginal totals where the standard formula multiplies them; the second uses the joint
# probability P(x, y) in place of P(x | y).
MUTUAL_INFORMATION_LITERAL = Score(
    "mutual_information_literal", _mutual_information_literal
)
JLH_LITERAL = Score("jlh_literal", _jlh_literal)


def excess_over_chance(lift: int = 1) -> Column:
    """Compute ``fxy * N - lift * fx * fy`` for a pair-count table, using exact decimals to avoid bigint overflow."""
    fx, fy, fxy, n = (F.col(name).cast("decimal(15,0)") for name in COUNTS)
    return fxy * n - fx * fy * lift
