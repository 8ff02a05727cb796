"""Approximate nearest neighbours by sorting on locality-sensitive hashes (Carey et al., "Stars", 2022).

A *trial* sorts all points by a random hash that tends to keep similar points together, splits the sorted points into
equal-sized buckets (the ``cell`` column), and compares the points within each bucket. Bucket size is bounded regardless
of data skew. Trials are added until they mostly return known matches, so the search stops early on easy data and needs
no trained model or sample.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.functions.scaling import RANK_PRECISION, rank_key
from pairloom.operators.lookup import lookup
from pairloom.operators.neighbors import ITEM, QUERY, SCORE, match_schema
from pairloom.operators.ordering import add_row_numbers
from pairloom.operators.ranking import PLACE, top_per_group
from pairloom.workspace import materialize, materialize_step, release, sort_task_count

TRIAL = "trial"
CELL = ["family", TRIAL, "cell"]
CELL_SIZE = 512
FIRST_TRIALS = 4

TrialRunner = Callable[[range, DataFrame | None], DataFrame]


def assign_buckets(
    hashes: DataFrame, rows: int, size: Column | int = CELL_SIZE
) -> DataFrame:
    """Assign each item to one bucket (``cell``) per trial.

    ``hashes`` has the columns ``item``, ``family``, ``trial`` and ``hash``, and ``rows`` is its row count. Different
    families never share a bucket, and the bucket ``size`` may depend on the ``family`` and its number of ``items``.
    The result is repartitioned by item into partitions of bounded size for the downstream joins.
    """
    tasks = sort_task_count(hashes.sparkSession, rows)
    ordered = add_row_numbers(
        hashes,
        ["family", TRIAL, "hash", F.xxhash64(TRIAL, ITEM), ITEM],
        "position",
        tasks=tasks,
    )
    ranges = ordered.groupBy("family", TRIAL).agg(
        F.min("position").alias("first"), F.count("*").alias("items")
    )
    bucket_id = F.floor(
        (F.col("position") - F.col("first"))
        / F.col("items")
        * F.ceil(F.col("items") / size)
    )
    with_ranges = lookup(
        ordered, materialize(ranges), ["family", TRIAL], spread_by=[ITEM]
    )
    return with_ranges.select(
        ITEM, "family", TRIAL, bucket_id.alias("cell")
    ).repartition(tasks, ITEM)


def match_in_buckets(
    buckets: DataFrame,
    points: DataFrame,
    cutoffs: DataFrame | None,
    match: Callable[[pa.Table], pa.Table],
    tasks: int,
) -> DataFrame:
    """Apply ``match`` to the ``points`` in each bucket, dropping matches that rank below their query's cutoff."""

    def find_candidates(bucket: pa.Table) -> pa.Table:
        matches = match(bucket)
        if "bar" not in bucket.column_names:
            return matches
        cutoff, last_item = (
            bucket.select(["bar", "last"])
            .take(pc.index_in(matches[QUERY], bucket[ITEM]))
            .columns
        )
        key = np.rint(matches[SCORE].to_numpy() * RANK_PRECISION)
        qualifies = pc.if_else(
            pc.equal(key, cutoff),
            pc.less_equal(matches[ITEM], last_item),
            pc.greater(key, cutoff),
        )
        return matches.filter(qualifies.fill_null(True))

    bucketed_points = buckets.join(points, ITEM)
    if cutoffs is not None:
        bucketed_points = bucketed_points.join(
            cutoffs.hint("shuffle_hash"), ITEM, "left"
        )
    schema = match_schema(*[points.schema[ITEM].dataType] * 2)
    return (
        bucketed_points.repartition(tasks, *CELL)
        .groupBy(*CELL)
        .applyInArrow(find_candidates, schema)
    )


def search_until_recall(
    recall: float, n: int, count: int, run_trials: TrialRunner, min_growth: float = 1
) -> DataFrame:
    """Run trials until the estimated recall reaches ``recall``, and return the top ``n`` distinct items per query.

    The result has the columns ``query``, ``item``, ``score`` and ``place``.

    ``run_trials`` returns the matches for a range of trial numbers. Each pass measures the fraction of its matches that
    earlier trials missed, which decays roughly exponentially with the number of trials. The next pass runs the number
    of trials expected to reach ``recall``, clamped to between ``min_growth`` and 1 times the number run so far.

    ``run_trials`` also receives the cutoffs for ``match_in_buckets``: the last entry of every full top-``n`` list so
    far. A pass at most doubles the number of trials, so only about ``n`` new matches per point beat the cutoff. The
    memory needed to merge them is therefore proportional to the ``count`` of points, not to the number of trials.
    """
    if not 0 < recall < 1:
        raise ValueError(f"the recall must lie between 0 and 1: {recall}")
    trials, growth = range(FIRST_TRIALS), min_growth
    matches = run_trials(trials, None)
    # A merge buffers each match three times: in one aggregation and two sorts.
    tasks = sort_task_count(matches.sparkSession, 3 * count * n * FIRST_TRIALS)
    best = materialize(_merged(matches, None, n, tasks))
    while True:
        earlier, trials = best, range(
            trials.stop, math.ceil(trials.stop * (1 + growth))
        )
        cutoffs = (
            earlier.filter(F.col(PLACE) == n)
            .select(QUERY, rank_key(F.col(SCORE)), ITEM)
            .toDF(ITEM, "bar", "last")
        )
        best = materialize_step(
            earlier.sparkSession,
            lambda: _merged(run_trials(trials, cutoffs), earlier, n, tasks),
        )
        release(earlier)
        found_count, missed_count = best.agg(
            F.count_if("found"), F.count_if("missed")
        ).first()
        miss_rate = (missed_count / (found_count + 1)) ** (trials.stop / trials.start)
        if miss_rate <= 1 - recall:
            return best.select(QUERY, ITEM, SCORE, PLACE)
        growth = max(min_growth, min(math.log(1 - recall, miss_rate) - 1, 1))


def _merged(
    matches: DataFrame, earlier: DataFrame | None, n: int, tasks: int
) -> DataFrame:
    """Merge new ``matches`` with the ``earlier`` results, deduplicate them, and keep the top ``n`` per query.

    ``missed`` flags new matches, except those that only tie with the last entry of a full earlier list.
    """
    combined = matches.select(QUERY, ITEM, SCORE, F.lit(None).cast("long").alias("was"))
    if earlier is not None:
        combined = combined.union(earlier.select(QUERY, ITEM, SCORE, PLACE))
    aggregates = (
        F.max(SCORE).alias(SCORE),
        F.max("was").alias("was"),
        F.max(F.col("was").isNull()).alias("found"),
    )
    deduplicated = (
        combined.repartition(tasks, QUERY).groupBy(QUERY, ITEM).agg(*aggregates)
    )
    cutoff = F.max(F.when(F.col("was") == n, rank_key(F.col(SCORE)))).over(
        Window.partitionBy(QUERY)
    )
    is_missed = F.col("was").isNull() & F.coalesce(
        rank_key(F.col(SCORE)) > cutoff, F.lit(True)
    )
    return top_per_group(
        deduplicated.withColumn("missed", is_missed), [QUERY], SCORE, [ITEM], n
    )
