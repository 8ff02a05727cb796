"""Latent factor model of occurrences and nodes, used to recommend new nodes for each occurrence."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE, OCCURRENCE
from pairloom.functions.scaling import round_for_ranking
from pairloom.operators.dictionary import build_dictionary, decode, encode
from pairloom.operators.incidence import deduplicate
from pairloom.operators.neighbors import ITEM, QUERY, SCORE, VECTOR, find_top_matches
from pairloom.operators.ranking import PLACE
from pairloom.workspace import run_concurrently, materialize, materialize_all

FACTS_PER_BLOCK = 2_000_000
MIN_BLOCKS = 4


def recommend_with_als(
    incidence: DataFrame,
    n: int,
    rank: int = 16,
    confidence: float = 5.0,
    regularization: float = 0.05,
    iterations: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return each occurrence's top ``n`` nodes by implicit-feedback ALS ``score``, excluding those it contains."""
    facts = materialize(deduplicate(incidence))
    fact_count, occurrences, nodes = run_concurrently(
        facts.sparkSession,
        facts.count,
        lambda: build_dictionary(facts, OCCURRENCE),
        lambda: build_dictionary(facts, NODE),
    )
    if not fact_count:
        return facts.select(
            OCCURRENCE,
            F.lit(0).cast("long").alias(PLACE),
            NODE,
            F.lit(0.0).alias(SCORE),
        )
    encoded = encode(encode(facts, occurrences, OCCURRENCE), nodes, NODE)
    encoded = materialize(encoded.select(OCCURRENCE, NODE).toDF(QUERY, ITEM))

    # ALS seeds each block, so derive the block count from the data to keep results independent of cluster size.
    blocks = MIN_BLOCKS + fact_count // FACTS_PER_BLOCK
    als = ALS(
        userCol=QUERY,
        itemCol=ITEM,
        implicitPrefs=True,
        rank=rank,
        alpha=confidence,
        regParam=regularization,
    )
    model = (
        als.setMaxIter(iterations)
        .setSeed(seed)
        .setNumBlocks(blocks)
        .fit(encoded.withColumn("rating", F.lit(1.0)))
    )
    queries, items = materialize_all(
        model.userFactors.toDF(QUERY, VECTOR), model.itemFactors.toDF(ITEM, VECTOR)
    )

    top_matches = find_top_matches(queries, items, n, excluded=encoded)
    decoded = decode(decode(top_matches, occurrences, QUERY), nodes, ITEM)
    return decoded.select(QUERY, PLACE, ITEM, round_for_ranking(F.col(SCORE))).toDF(
        OCCURRENCE, PLACE, NODE, SCORE
    )
