"""Validate scores marked ``regular`` before pruning relies on that property."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.columns import COHORT, FREQUENCY
from pairloom.functions.hashing import every_bucket
from pairloom.functions.scaling import null_if_unscalable
from pairloom.functions.scores import Score, is_built_in
from pairloom.operators.baskets import PAIRS_PER_TASK
from pairloom.operators.cooccurrence import Cooccurrence
from pairloom.workspace import task_count

_TOLERANCE = 1e-12


class IrregularScoreError(ValueError):
    """Raised when a score marked ``regular`` fails validation, so pruning with it could drop valid edges."""


def validate_score_regularity(counts: Cooccurrence, scores: Sequence[Score]) -> None:
    """Check custom scores on all counts an unlisted pair could have. Built-in scores are known to be regular."""
    scores = [score for score in scores if not is_built_in(score)]
    if not scores:
        return
    flags = _enumerate_possible_counts(counts).select(
        F.array(*map(_violates_regularity, scores)).alias("broken")
    )
    violations = flags.agg(
        *(F.bool_or(F.col("broken")[position]) for position in range(len(scores)))
    ).first()
    if irregular_names := [
        score.name for score, is_irregular in zip(scores, violations) if is_irregular
    ]:
        raise IrregularScoreError(
            f"not regular on these counts: {', '.join(irregular_names)}; leave regular=False"
        )


def _enumerate_possible_counts(counts: Cooccurrence) -> DataFrame:
    """Return every feasible combination of two frequencies and a number of shared giant baskets.

    This is tractable because n incidence rows have fewer than sqrt(2n) distinct frequencies.
    """
    level_count = F.max(counts.giant_sets.size(counts.giant_bits())) + 1
    classes = counts.nodes.groupBy(F.col(FREQUENCY).alias("fx"), COHORT).agg(
        level_count.alias("levels")
    )
    estimated_rows = classes.agg(F.count("*") * F.sum("levels")).first()[0]
    rows = classes.repartition(
        task_count(classes.sparkSession, estimated_rows or 0, PAIRS_PER_TASK), "fx"
    )
    rows = rows.withColumns(
        {
            "fxy": every_bucket(F.col("levels")),
            "fy": classes.agg(F.collect_set("fx")).scalar(),
        }
    )
    rows = rows.withColumn("fy", F.explode("fy"))
    return rows.filter(f"fxy <= least(fx, fy) AND fx + fy - fxy <= {COHORT}")


def _violates_regularity(score: Score) -> Column:
    value, swapped_value = (
        F.coalesce(null_if_unscalable(score.of(*columns, "fxy", COHORT)), F.lit(-1.0))
        for columns in (("fx", "fy"), ("fy", "fx"))
    )
    fy_window = Window.partitionBy("fx", "fxy", COHORT).orderBy("fy")
    tolerance = _TOLERANCE * F.greatest(F.abs(value), F.lit(1.0))
    previous = F.lag(value).over(fy_window)
    decreases = value < previous - tolerance
    has_increased = (
        previous
        > F.min(value).over(fy_window.rowsBetween(Window.unboundedPreceding, -1))
        + tolerance
    )
    zero_count_violation = (
        decreases
        | (F.abs(value - swapped_value) > tolerance)
        | ((previous < 0) & (value >= 0))
    )
    return F.when(F.col("fxy") == 0, zero_count_violation).otherwise(
        decreases & has_increased
    )
