"""Measure the size of a run in advance, without generating any pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import OCCURRENCE
from pairloom.functions.statistics import choose_two
from pairloom.operators.incidence import deduplicate, vocabulary
from pairloom.operators.ordering import running_sum


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """Return one row with the exact count of distinct non-null values in ``column``, aliased as ``name``."""
    return df.agg(F.count_distinct(column).alias(name))


def run_size_summary(incidence: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row comparing a one-column ``roster`` with observed occurrences, plus fact, node and pair counts."""
    observed = deduplicate(incidence).select(
        OCCURRENCE, F.lit(1).alias("facts"), F.lit(False).alias("listed")
    )
    listed = roster.dropna().select("*", F.lit(0), F.lit(True))
    cohort = (
        observed.union(listed)
        .groupBy(OCCURRENCE)
        .agg(F.sum("facts").alias("facts"), F.max("listed").alias("listed"))
    )
    sizes = cohort.agg(
        F.count_if("listed").alias("roster_size"),
        F.count_if(F.col("facts") > 0).alias("inferred_size"),
        F.count_if(~F.col("listed")).alias("off_roster"),
        F.count_if(F.col("facts") == 0).alias("without_facts"),
        F.coalesce(F.sum("facts"), F.lit(0)).alias("facts"),
    )
    node_count = vocabulary(incidence).agg(F.count("*")).scalar()
    return sizes.withColumn("nodes", node_count).withColumn(
        "candidate_pairs", choose_two(F.col("nodes"))
    )


def occurrence_size_distribution(incidence: DataFrame) -> DataFrame:
    """Return the occurrence count, pair count and an example for each occurrence size (distinct ``nodes``).

    ``share_from_here`` is the fraction of all generated pairs that comes from occurrences of this size or larger.
    """
    sizes = deduplicate(incidence).groupBy(OCCURRENCE).agg(F.count("*").alias("nodes"))
    histogram = sizes.groupBy("nodes").agg(
        F.count("*").alias("occurrences"),
        F.sum(choose_two(F.col("nodes"))).alias("pairs"),
        F.min(OCCURRENCE).alias("example_occurrence"),
    )
    histogram = running_sum(histogram, [F.desc("nodes")], "pairs", "from_here")
    total_pairs = histogram.agg(F.sum("pairs")).scalar()
    return histogram.withColumn(
        "share_from_here", F.try_divide("from_here", total_pairs)
    ).drop("from_here")
