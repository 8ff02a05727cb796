"""Temporal associations, computed from incidence rows with a date column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.columns import NODE, OCCURRENCE, X, Y
from pairloom.functions.scores import NGD, Score
from pairloom.operators.baskets import MEMBERS, pack_baskets
from pairloom.operators.cooccurrence import count_cooccurrence
from pairloom.operators.scoring import add_scores

YEAR = "fact_year"

_GAP_SENTINEL = -(2**31)


def pairs_within_days(incidence: DataFrame, date_col: str, days: int) -> DataFrame:
    """Count the occurrences that contain each pair at most ``days`` apart (``near``) and at any time (``ever``).

    Pairs with a ``near`` count of 0 are dropped. A node's dates within an occurrence are first merged into a few spans,
    so a node recorded daily for years costs no more than one recorded once.
    """
    history = incidence.groupBy(OCCURRENCE, NODE).agg(
        F.sort_array(F.collect_set(F.unix_date(date_col))).alias("days")
    )
    pairs = _pairs_within_occurrences(
        history.withColumn(
            "spans", _merge_days_into_spans(F.col("days"), 2 * days + 1)
        ),
        "spans",
    )

    def has_nearby_span(x_span: Column) -> Column:
        window_start = x_span.first - days
        window_end = x_span.last + days
        return F.exists(
            "y.spans",
            lambda y_span: (y_span.last >= window_start) & (y_span.first <= window_end),
        )

    is_near = F.exists("x.spans", has_nearby_span)
    counts = pairs.groupBy(X, Y).agg(
        F.count_if(is_near).alias("near"), F.count("*").alias("ever")
    )
    return counts.filter(F.col("near") > 0)


def _merge_days_into_spans(days: Column, max_gap: int) -> Column:
    """Merge sorted days into ``(first, last)`` spans, starting a new span at each gap larger than ``max_gap``.

    The window around another date is too wide to fit between two consecutive days of a span.
    """
    starts = F.filter(
        days,
        lambda day, index: F.coalesce(
            day - F.get(days, index - 1) > max_gap, F.lit(True)
        ),
    )
    ends = F.filter(
        days,
        lambda day, index: F.coalesce(
            F.get(days, index + 1) - day > max_gap, F.lit(True)
        ),
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("first"), end.alias("last")),
    )


def onset_order(incidence: DataFrame, date_col: str) -> DataFrame:
    """For each pair, count how often each node is recorded first and compute the exact median onset gap.

    The gap is ``y``'s onset minus ``x``'s, in days. Spark's median aggregates into a histogram of gaps, so each task
    shuffles one row per pair, whose size is bounded by the date range rather than the pair's frequency. A gap that is
    null because of a missing date sorts first and is treated as the smallest known gap.
    """
    onsets = incidence.groupBy(OCCURRENCE, NODE).agg(
        F.min(F.unix_date(date_col)).alias("onset")
    )
    pairs = _pairs_within_occurrences(onsets, "onset", will_be_sorted=True)
    gap, min_gap = F.col("gap"), F.min("gap")
    median = F.median(F.coalesce(gap, F.lit(_GAP_SENTINEL)))
    directions = {"x_first": gap > 0, "y_first": gap < 0, "same_day": gap == 0}
    gaps = pairs.select(X, Y, (F.col("y.onset") - F.col("x.onset")).alias("gap"))
    return gaps.groupBy(X, Y).agg(
        *(F.count_if(condition).alias(name) for name, condition in directions.items()),
        F.when(median >= min_gap, median).otherwise(min_gap).alias("median_gap_days"),
    )


def yearly_drift(incidence: DataFrame, date_col: str, score: Score = NGD) -> DataFrame:
    """Score the pairs that co-occur in each calendar year, with the year-over-year change in ``<name>_change``."""
    counts = count_cooccurrence(incidence.withColumn(YEAR, F.year(date_col)), by=[YEAR])
    window = Window.partitionBy(X, Y).orderBy(YEAR)
    raw = F.col(score.raw_name)
    change = F.when(
        F.lag(YEAR).over(window) == F.col(YEAR) - 1, raw - F.lag(raw).over(window)
    )
    return add_scores(counts.observed(), [score]).select(
        YEAR, X, Y, "fxy", raw, change.alias(f"{score.name}_change")
    )


def _pairs_within_occurrences(
    members: DataFrame, value_col: str, will_be_sorted: bool = False
) -> DataFrame:
    """Generate the node pairs within each occurrence, as structs ``x`` and ``y`` plus their ids.

    ``members`` has one row per occurrence and node. Set ``will_be_sorted`` if the pairs are sorted downstream, as Spark
    does to compute a median. Sorting keeps all pairs in memory, so they are generated in smaller partitions.
    """
    baskets = pack_baskets(
        members, [OCCURRENCE], NODE, {MEMBERS: F.struct(NODE, value_col)}
    )
    if will_be_sorted:
        baskets = baskets.stored().sized_for_sorting()
    return baskets.pairs().withColumns({X: F.col("x")[NODE], Y: F.col("y")[NODE]})
