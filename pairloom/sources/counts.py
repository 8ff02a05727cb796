"""Persist co-occurrence counts so they can be scored, pruned or looked up repeatedly without shuffling the pairs."""

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pairloom.columns import X, Y
from pairloom.operators.cooccurrence import SHARED, Cooccurrence
from pairloom.sources.buckets import read_bucketed, write_bucketed
from pairloom.sources.files import SharedPath, published_folder
from pairloom.workspace import run_concurrently, task_count

PAIRS_PER_BUCKET = 5_000_000
_LAYOUT_FILE = "counts.json"


def save_counts(counts: Cooccurrence, folder: str) -> None:
    """Write ``counts`` to a new directory, which becomes visible only once the write completes.

    Each pair in ``counts.listed`` is denormalized with both node frequencies to avoid later joins. Bucketing by both
    nodes spreads the pairs of a high-degree node across all buckets.
    """
    spark = counts.nodes.sparkSession
    num_buckets = task_count(spark, counts.listed.count(), PAIRS_PER_BUCKET)
    with published_folder(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            lambda: counts.nodes.write.parquet(f"{staging_dir}/nodes"),
            lambda: write_bucketed(
                counts.listed_counts,
                f"{staging_dir}/pairs",
                [*counts.by, X, Y],
                num_buckets,
            ),
        )
        layout = {"by": counts.by, "giants": counts.giant_count}
        (SharedPath(spark, staging_dir) / _LAYOUT_FILE).publish_text(json.dumps(layout))


def load_counts(spark: SparkSession, folder: str) -> Cooccurrence:
    layout = json.loads((SharedPath(spark, folder) / _LAYOUT_FILE).read_text())
    pairs = read_bucketed(spark, f"{folder}/pairs")
    listed_pairs = pairs.select(
        *layout["by"], X, Y, (F.col("fxy") - F.col(SHARED)).alias("fxy")
    )
    return Cooccurrence(
        spark.read.parquet(f"{folder}/nodes"),
        listed_pairs,
        tuple(layout["by"]),
        layout["giants"],
        pairs,
    )
