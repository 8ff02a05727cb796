"""Generate all node pairs within each group as the last step of a plan, so that the pairs are never shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE, X, Y
from pairloom.functions.hashing import hash_bucket, every_bucket


def generate_pairs(
    members: DataFrame,
    node: Column,
    listed_pairs: DataFrame,
    group: Sequence[str],
    num_blocks: Column | int,
    tasks: int,
) -> DataFrame:
    """Return every pair of ``members`` per ``group`` as ``x`` and ``y``, with ``fxy`` from ``listed_pairs`` or 0.

    ``node`` is the struct that describes each endpoint, with ``node_id`` as its first field; ``x`` has the smaller id.
    Each group is split into ``num_blocks`` blocks. There is one intermediate row per node and block, holding the
    block's members and the node's listed partners among them. Those rows are exploded into pairs within whole-stage
    codegen.
    """
    tile_keys = [*group, "band", "block"]
    tile_cols = (
        hash_bucket(num_blocks, NODE).alias("block"),
        every_bucket(num_blocks).alias("band"),
    )
    block_members = (
        members.select(*group, node.alias("y"), *tile_cols)
        .repartition(tasks, *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.sort_array(F.collect_list("y")).alias("members"))
        .withColumn("ids", F.col("members")[NODE])
    )
    partners = listed_pairs.select(
        *group,
        X,
        hash_bucket(num_blocks, Y).alias("block"),
        F.struct(Y, "fxy").alias("partner"),
    )
    rows = (
        members.select(
            *group,
            F.col(NODE).alias(X),
            node.alias("x"),
            every_bucket(num_blocks).alias("block"),
        )
        .unionByName(partners, allowMissingColumns=True)
        .withColumn("band", hash_bucket(num_blocks, X))
        .repartition(tasks, *tile_keys)
        .groupBy(*tile_keys, X)
        .agg(
            F.any_value("x", True).alias("x"),
            F.collect_list("partner").alias("partners"),
        )
        .join(block_members.hint("shuffle_hash"), tile_keys)
    )
    # Inside the generator, this lambda would disable whole-stage codegen, and every pair would copy its block.
    rows = rows.withColumn(
        "slots",
        F.expr(f"transform(partners.{Y}, id -> int(array_position(ids, id)) - 1)"),
    )
    partners_first = F.array_union("slots", F.sequence(F.lit(0), F.size("members") - 1))
    pairs = rows.select(
        *group,
        "x",
        "members",
        "partners",
        F.posexplode(partners_first).alias("turn", "slot"),
    )
    y = F.col("members")[F.col("slot")]
    fxy = F.coalesce(F.get("partners", F.col("turn"))["fxy"], F.lit(0))
    return pairs.filter(F.col("x")[NODE] < y[NODE]).select(
        *group, "x", y.alias("y"), fxy.alias("fxy")
    )
