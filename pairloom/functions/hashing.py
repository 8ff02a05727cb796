"""Deterministic, hash-based alternatives to random functions, so a retried task produces the same rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a bucket id from 0 to ``buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def every_bucket(buckets: Column | int) -> Column:
    """Explode each row into one row per bucket id from 0 to ``buckets - 1``."""
    return F.explode(F.sequence(F.lit(0), (F.lit(buckets) - 1).cast("int")))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
