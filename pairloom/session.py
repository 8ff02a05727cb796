"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins on node or occurrence are skewed by hot keys; splitting those partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults and ``overrides``. Other settings come from the cluster."""
    return (
        SparkSession.builder.appName("pairloom")
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )
