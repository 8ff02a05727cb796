"""Node embeddings from weighted random walks.

Skip-gram training on walks implicitly factorizes the positive pointwise mutual information (PPMI) matrix of nodes that
co-occur within a window (Levy and Goldberg, 2014). Factorizing that matrix directly is deterministic, and does not
require the whole model to fit on a single machine.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.columns import EMBEDDING, NODE, X, Y
from pairloom.functions.arrays import array_literal, l2_normalize
from pairloom.functions.hashing import every_bucket, uniform
from pairloom.models.matrices import leading_subspace
from pairloom.operators.association import COLUMN, ROW, VALUE
from pairloom.operators.cooccurrence import symmetrize_pairs
from pairloom.operators.dictionary import build_dictionary, decode, encode
from pairloom.operators.lookup import HotKeys, lookup
from pairloom.operators.neighbors import VECTOR
from pairloom.workspace import materialize, task_count

PATH = "path"

_STEPS_PER_TASK = 2_000_000


def random_walks(
    edges: DataFrame, weight_col: str, walks_per_node: int, steps: int, seed: int = 0
) -> DataFrame:
    """Return one ``path`` per walk from each ``x`` node, sampling directed edges in proportion to their weight.

    Only edges with a positive weight are followed, and a walk ends early at a node with no outgoing edges. Prune the
    edges first, because each node's adjacency list is collected into a single row.
    """
    adjacency = edges.filter(F.col(weight_col) > 0).groupBy(F.col(X).alias("at"))
    adjacency = materialize(
        adjacency.agg(
            F.collect_list(F.struct(Y, F.col(weight_col).alias("weight"))).alias(
                "exits"
            )
        )
    )
    num_tasks = task_count(
        edges.sparkSession, adjacency.count() * walks_per_node * steps, _STEPS_PER_TASK
    )
    start_nodes = adjacency.select("at").repartition(num_tasks, "at")
    walks = start_nodes.select(
        "at", every_bucket(walks_per_node).alias("walk"), F.array("at").alias(PATH)
    )

    def draw_sampling_key(edge: Column) -> Column:
        """Draw an exponential variate with the edge's weight as its rate. The edge with the smallest key is chosen."""
        return F.struct(
            -F.log1p(-uniform(seed, "lot", edge[Y])) / edge.weight, edge[Y].alias(Y)
        )

    # Walks concentrate on nodes with a high in-degree, which skews the join.
    hot_keys = HotKeys.before_joining(
        adjacency, edges.select(F.col(Y).alias("at")), ["at"]
    )
    next_node = F.array_min(F.transform("exits", draw_sampling_key))[Y]
    for _ in range(steps):
        joined = hot_keys.join(
            walks.withColumn("lot", F.xxhash64("walk", PATH)),
            adjacency,
            "left",
            spread_by=["lot"],
        )
        advanced = joined.withColumn("at", next_node)
        walks = advanced.select(
            "at", "walk", F.array_append(PATH, F.col("at")).alias(PATH)
        )
    return walks.select(F.array_compact(PATH).alias(PATH))


def walk_embeddings(
    edges: DataFrame,
    weight_col: str,
    dimension: int = 32,
    walks_per_node: int = 10,
    steps: int = 12,
    window: int = 4,
) -> DataFrame:
    """Return an L2-normalized ``embedding`` for each node. Nodes that co-occur in walks get similar embeddings."""
    dictionary = build_dictionary(
        edges.select(F.explode(F.array(X, Y)).alias(NODE)), NODE
    )
    walks = random_walks(
        encode(edges, dictionary, X, Y), weight_col, walks_per_node, steps
    )
    visits = walks.select(PATH, F.posexplode(PATH).alias("step", X))
    context_pairs = visits.select(
        X, F.explode(F.slice(PATH, F.col("step") + 2, window)).alias(Y)
    )
    pair_counts = materialize(
        symmetrize_pairs(context_pairs)
        .groupBy(X, Y)
        .agg(F.count("*").cast("double").alias("fxy"))
    )

    totals = materialize(pair_counts.groupBy(X).agg(F.sum("fxy").alias("fx")))
    pmi = F.log(
        F.col("fxy") * totals.agg(F.sum("fx")).scalar() / (F.col("fx") * F.col("fy"))
    )
    with_totals = lookup(
        lookup(pair_counts, totals, X), totals.toDF(Y, "fy"), Y, count_in=pair_counts
    )
    entries = with_totals.select(X, Y, pmi).toDF(ROW, COLUMN, VALUE)
    basis, singular_values = leading_subspace(
        materialize(entries.filter(F.col(VALUE) > 0)), dictionary.count(), dimension
    )

    scales = array_literal(np.sqrt(singular_values))
    weighted = basis.withColumn(
        VECTOR, F.zip_with(VECTOR, scales, lambda entry, scale: entry * scale)
    )
    embedded = weighted.select(
        F.col(ROW).alias(NODE),
        F.coalesce(l2_normalize(F.col(VECTOR)), VECTOR).alias(EMBEDDING),
    )
    return decode(embedded, dictionary, NODE)
