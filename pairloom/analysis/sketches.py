"""Approximate counts from sketches or samples, for when exact counts are too expensive."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairloom.columns import FREQUENCY, NODE, OCCURRENCE, X, Y
from pairloom.functions.hashing import hash_bucket
from pairloom.operators.baskets import pack_baskets
from pairloom.operators.cooccurrence import count_pairs, pack_occurrences
from pairloom.operators.incidence import deduplicate
from pairloom.workspace import materialize

SKETCH = "sketch"


def occurrence_sketches(
    incidence: DataFrame, by: Sequence[str], log2_registers: int = 13
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of occurrences per node and ``by`` (under 9 KB with 1.2% error by default)."""
    return incidence.groupBy(NODE, *by).agg(
        F.hll_sketch_agg(OCCURRENCE, log2_registers).alias(SKETCH)
    )


def estimate_frequency(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge stored sketches per node and ``by``, and return the ``estimate`` of distinct occurrences."""
    return sketches.groupBy(NODE, *by).agg(
        F.hll_sketch_estimate(F.hll_union_agg(SKETCH)).alias("estimate")
    )


class PairSample(NamedTuple):
    """The sampled ``occurrences``, and their ``pairs`` with ``sample_fxy`` and ``fxy_estimate``."""

    occurrences: DataFrame
    pairs: DataFrame


def sample_pairs(incidence: DataFrame, one_in: int, seed: int = 0) -> PairSample:
    """Estimate pair counts from a 1 / ``one_in`` sample of whole occurrences, selected by hashing their ids."""
    baskets = pack_occurrences(
        incidence.filter(hash_bucket(one_in, F.lit(seed), OCCURRENCE) == 0)
    ).stored()
    pairs = count_pairs(baskets.pairs()).withColumnRenamed("fxy", "sample_fxy")
    return PairSample(
        baskets.groups(), pairs.withColumn("fxy_estimate", F.col("sample_fxy") * one_in)
    )


def overlapping_nodes(
    incidence: DataFrame,
    min_overlap: float,
    min_frequency: int = 1,
    sketch_size: int = 512,
) -> DataFrame:
    """Return pairs whose estimated Jaccard similarity is at least ``min_overlap``, with exact ``fx`` and ``fy``.

    Each node gets a bottom-k sketch of its occurrence hashes (Broder, 1997), so the cost after sketching depends on
    vocabulary size rather than data volume. Prefix filtering limits comparisons to nodes that share some of their
    smallest hashes. The estimate is exact when both nodes' occurrences fit in their sketches, and otherwise has a
    standard error of about ``0.5 / sqrt(sketch_size)``.
    """
    hashed = materialize(
        deduplicate(incidence).select(NODE, F.xxhash64(OCCURRENCE).alias("hash"))
    )
    position = F.row_number().over(Window.partitionBy(NODE).orderBy("hash"))
    bottom_k = hashed.withColumn("position", position).filter(
        F.col("position") <= sketch_size
    )
    frequencies = (
        hashed.groupBy(NODE)
        .agg(F.count("*").alias(FREQUENCY))
        .filter(F.col(FREQUENCY) >= min_frequency)
    )
    sketches = bottom_k.groupBy(NODE).agg(
        F.sort_array(F.collect_list("hash")).alias(SKETCH)
    )
    sketches = materialize(
        sketches.join(frequencies, NODE).select(NODE, FREQUENCY, SKETCH)
    )

    # A pair at the threshold is expected to share ten prefix hashes, so requiring two causes very few false negatives.
    prefixes = sketches.select(
        NODE, F.explode(F.slice(SKETCH, 1, math.ceil(10 / min_overlap))).alias("hash")
    )
    min_shared = min(2, math.ceil(min_overlap * min_frequency))
    candidates = count_pairs(pack_baskets(prefixes, ["hash"], NODE).pairs()).filter(
        F.col("fxy") >= min_shared
    )
    with_sketches = (
        candidates.join(sketches.toDF(X, "fx", "xs"), X, "left")
        .join(sketches.toDF(Y, "fy", "ys"), Y, "left")
        .filter(F.least("fx", "fy") >= min_overlap * F.greatest("fx", "fy"))
    )
    estimated = with_sketches.select(
        X, Y, "fx", "fy", _estimate_jaccard(sketch_size).alias("jaccard_estimate")
    )
    return estimated.filter(F.col("jaccard_estimate") >= min_overlap)


def _estimate_jaccard(sketch_size: int) -> Column:
    """Estimate the Jaccard similarity of two nodes from their sketches ``xs`` and ``ys`` and their exact frequencies.

    The sketch truncated at the lower hash is a uniform sample of its node's occurrences. The other sketch covers that
    hash range, so it gives an exact membership test for every sampled hash.
    """
    fx, fy = F.col("fx"), F.col("fy")
    x_lower_cutoff = (fx > sketch_size) & (
        (fy <= sketch_size) | (F.element_at("xs", -1) < F.element_at("ys", -1))
    )
    scale = F.when(x_lower_cutoff, fx / F.size("xs")).otherwise(fy / F.size("ys"))
    fxy = F.least(F.size(F.array_intersect("xs", "ys")) * scale, fx, fy)
    return 1 / (F.try_divide(fx + fy, fxy) - 1)
