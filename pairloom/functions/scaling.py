"""Column expressions that normalize scores to comparable scales."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LOGIT_CLIP = 1e-6
RANK_PRECISION = 1e9


def null_if_unscalable(raw_score: Column) -> Column:
    """Replace negative, infinite and NaN scores with null."""
    return F.when((raw_score >= 0) & (raw_score < math.inf), raw_score)


def log_scaled(raw_score: Column, log_max: Column) -> Column:
    """Scale ``ln(1 + raw_score)`` to [0, 1] by its maximum, dampening outliers. An all-zero column stays 0."""
    return F.log1p(raw_score) / F.when(log_max > 0, log_max).otherwise(1.0)


def clipped_logit(score: Column) -> Column:
    """Return the log-odds of a scaled score, clipped to stay finite. Null and NaN scores are treated as 0."""
    filled = F.coalesce(F.nanvl(score, F.lit(0.0)), F.lit(0.0))
    clipped = F.least(F.greatest(filled, F.lit(LOGIT_CLIP)), F.lit(1 - LOGIT_CLIP))
    return F.log(clipped / (1 - clipped))


def rank_key(score: Column) -> Column:
    """Quantize a score to units of 1e-9 so floating-point noise does not affect ranking. NaN becomes null."""
    return F.rint(F.nanvl(score, F.lit(None).cast("double")) * RANK_PRECISION)


def round_for_ranking(score: Column) -> Column:
    """Round a score to the ranking precision, so reported scores are non-increasing in rank order."""
    return rank_key(score) / RANK_PRECISION
