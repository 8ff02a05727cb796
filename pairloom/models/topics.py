"""Topic modelling with latent Dirichlet allocation (LDA), treating occurrences as documents and nodes as terms.

The model is fitted by batch variational inference (Blei et al., 2003), so every update uses all occurrences. It is a
DataFrame with one row per node and is never collected to the driver: each task receives a bounded shard of the
occurrences, and only the model rows for the nodes in that shard.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE, OCCURRENCE
from pairloom.functions.arrays import (
    array_literal,
    from_matrix,
    to_matrix,
    weighted_sum,
)
from pairloom.functions.hashing import hash_bucket
from pairloom.operators.baskets import MEMBERS
from pairloom.operators.cooccurrence import pack_occurrences
from pairloom.operators.lookup import lookup
from pairloom.operators.skew import BLOCK, BLOCKS
from pairloom.workspace import LoopState, materialize, release, task_count

TOPIC = "topic"
WEIGHT = "weight"
FACTS_PER_SHARD = 200_000

# Dirichlet priors on each topic's node weights and on each occurrence's topic weights.
NODE_PRIOR = 0.02
TOPIC_PRIOR = 0.1

_INNER_STEPS = 12
_SHARDS_PER_TASK = 4
_COUNTS = "counts"
_MIX = "mix"


class TopicModel(NamedTuple):
    """Each topic's distribution over nodes (``themes``), and each occurrence's over topics (``mixes``)."""

    themes: DataFrame
    mixes: DataFrame


def fit_topics(
    incidence: DataFrame, k: int, tolerance: float = 0.005, seed: int = 0
) -> TopicModel:
    """Fit ``k`` topics to the distinct nodes of each occurrence. Weights sum to 1 per topic and per occurrence.

    Iterates until the mean log-likelihood per fact improves by at most ``tolerance``. An occurrence with thousands
    of nodes is split into blocks (passages) that are distributed across tasks. They share one topic mixture, inferred
    by the same steps as for an unsplit occurrence, so the result does not depend on how occurrences are split.
    """
    if k < 1 or tolerance <= 0:
        raise ValueError("the number of topics and the tolerance must be positive")
    baskets = pack_occurrences(incidence).stored()
    passages = baskets.blocks
    fact_count = passages.agg(F.sum(F.size(MEMBERS))).first()[0] or 0
    num_tasks = task_count(incidence.sparkSession, fact_count, FACTS_PER_SHARD)
    num_shards = max(
        math.ceil(fact_count / FACTS_PER_SHARD), _SHARDS_PER_TASK * num_tasks
    )
    is_split = F.col(BLOCKS) > 1
    empty_mix = F.array().cast("array<double>").alias(_MIX)
    passages = passages.select(
        hash_bucket(num_shards, OCCURRENCE, BLOCK).alias("shard"),
        OCCURRENCE,
        BLOCKS,
        MEMBERS,
    )
    shard_nodes = passages.select(
        "shard", is_split.alias("split"), F.explode(MEMBERS).alias(NODE)
    ).groupBy("shard", NODE)
    shard_nodes = materialize(shard_nodes.agg(F.max("split").alias("split")))

    def run_steps(
        docs: DataFrame, terms: DataFrame, totals: np.ndarray, steps: int, per: str
    ) -> DataFrame:
        schema = f"{per} {incidence.schema[per].dataType.simpleString()}, {_COUNTS} array<double>, fit double"
        docs, terms = (
            df.toDF(*df.columns).repartition(num_tasks, "shard").groupBy("shard")
            for df in (docs, terms)
        )
        e_step = partial(_expected_counts, totals + NODE_PRIOR * vocab_size, steps, per)
        shard_counts = docs.cogroup(terms).applyInArrow(
            lambda left, right: e_step(left, right), schema
        )
        return shard_counts.groupBy(per).agg(
            weighted_sum(_COUNTS, "1", k).alias(_COUNTS), F.sum("fit").alias("fit")
        )

    def infer(model: DataFrame, totals: np.ndarray, per: str) -> DataFrame:
        """Return the expected topic ``counts`` and the log-likelihood (``fit``), grouped by node or occurrence."""
        terms = lookup(shard_nodes, model, NODE)
        docs = passages.filter(~is_split).select("*", empty_mix)
        if baskets.any_split:
            # For split occurrences, run all but the last step one at a time, summing over passages after each.
            split = passages.filter(is_split)
            mix_state = LoopState()
            split_terms = materialize(terms.filter("split"))
            split_docs = split.withColumn(_MIX, F.array_repeat(F.lit(1.0), k))
            for _ in range(_INNER_STEPS - 1):
                summed = mix_state.replace(
                    run_steps(split_docs, split_terms, totals, 1, OCCURRENCE).select(
                        OCCURRENCE, _COUNTS
                    )
                )
                split_docs = lookup(
                    split,
                    summed.toDF(OCCURRENCE, _MIX),
                    OCCURRENCE,
                    spread_by=["shard"],
                )
            docs = docs.unionByName(split_docs)
            release(split_terms)
        return run_steps(docs, terms, totals, _INNER_STEPS, per)

    model_state = LoopState()
    previous_log_likelihood = -math.inf
    model = model_state.replace(_initialize_counts(passages, k, seed))
    totals, vocab_size = model.agg(weighted_sum(_COUNTS, "1", k), F.count("*")).first()
    totals = np.array(totals if vocab_size else np.ones(k))
    while vocab_size:
        model = model_state.replace(infer(model, totals, NODE))
        totals, log_likelihood = map(
            np.array,
            model.agg(weighted_sum(_COUNTS, "1", k), F.sum("fit") / fact_count).first(),
        )
        if log_likelihood - previous_log_likelihood <= tolerance:
            break
        previous_log_likelihood = log_likelihood

    topic_total = array_literal(totals + NODE_PRIOR * vocab_size)[F.col(TOPIC)]
    topics = model.select(NODE, _explode_topic_counts()).select(
        TOPIC, NODE, (F.col("count") + NODE_PRIOR) / topic_total
    )
    mix_total = F.aggregate(
        _COUNTS, F.lit(k * TOPIC_PRIOR), lambda total, count: total + count
    ).alias("total")
    mixes = (
        infer(model, totals, OCCURRENCE)
        .select(OCCURRENCE, _COUNTS, mix_total)
        .select("*", _explode_topic_counts())
    )
    mixes = mixes.select(
        OCCURRENCE, TOPIC, (F.col("count") + TOPIC_PRIOR) / F.col("total")
    )
    return TopicModel(
        topics.toDF(TOPIC, NODE, WEIGHT), mixes.toDF(OCCURRENCE, TOPIC, WEIGHT)
    )


def _explode_topic_counts() -> Column:
    return F.posexplode(_COUNTS).alias(TOPIC, "count")


def _initialize_counts(passages: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign each occurrence to one topic by MinHash, so that similar occurrences tend to start in the same topic."""
    min_hash = F.array_min(
        F.transform(MEMBERS, lambda node: F.xxhash64(F.lit(seed), node))
    )
    unsplit = passages.filter(F.col(BLOCKS) == 1)
    split = passages.filter(F.col(BLOCKS) > 1)
    split_hashed = lookup(
        split,
        split.groupBy(OCCURRENCE).agg(F.min(min_hash).alias("least")),
        OCCURRENCE,
        spread_by=["shard"],
    )
    hashed = unsplit.withColumn("least", min_hash).unionByName(split_hashed)
    facts = hashed.withColumn(TOPIC, hash_bucket(k, "least")).select(
        TOPIC, F.explode(MEMBERS).alias(NODE)
    )
    counts = F.array(*(F.count_if(F.col(TOPIC) == index) for index in range(k))).cast(
        "array<double>"
    )
    return facts.groupBy(NODE).agg(counts.alias(_COUNTS))


def _expected_counts(
    totals: np.ndarray, steps: int, per: str, passages: pa.Table, model: pa.Table
) -> pa.Table:
    members = passages[MEMBERS].combine_chunks()
    sizes = np.asarray(members.value_lengths())
    offsets = np.cumsum(sizes) - sizes
    node_idx = np.asarray(pc.index_in(members.flatten(), model[NODE]))
    node_weights = np.exp(
        _digamma(to_matrix(model[_COUNTS]) + NODE_PRIOR) - _digamma(totals)
    )[node_idx]

    mixes = np.ones((len(sizes), len(totals)))
    has_mix = pc.list_value_length(passages[_MIX]).to_numpy() > 0
    for _ in range(steps):
        mixes[has_mix] = (
            pc.list_flatten(passages[_MIX]).to_numpy().reshape(-1, len(totals))
        )
        topic_weights = np.exp(_digamma(mixes + TOPIC_PRIOR))
        posteriors = (
            np.repeat(
                topic_weights / topic_weights.sum(axis=1, keepdims=True), sizes, axis=0
            )
            * node_weights
        )
        likelihood = posteriors.sum(axis=1)
        posteriors /= likelihood[:, None]
        mixes = np.add.reduceat(posteriors, offsets)

    if per == OCCURRENCE:
        return pa.table(
            {
                per: passages[per],
                _COUNTS: from_matrix(mixes),
                "fit": np.zeros(len(mixes)),
            }
        )
    counts = np.column_stack([np.bincount(node_idx, topic) for topic in posteriors.T])
    return pa.table(
        {
            per: model[per],
            _COUNTS: from_matrix(counts),
            "fit": np.bincount(node_idx, np.log(likelihood)),
        }
    )


def _digamma(values: np.ndarray) -> np.ndarray:
    """Approximate the digamma function to about six digits, using three recurrence steps and the asymptotic series."""
    shifted = values + 3
    inv_square = 1 / (shifted * shifted)
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    )
    return series - 1 / values - 1 / (values + 1) - 1 / (values + 2)
