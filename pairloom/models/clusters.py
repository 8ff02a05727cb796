"""K-means clustering of L2-normalized node profiles.

Each centroid has one dimension per vocabulary entry, so the centroids stay in a DataFrame, and each iteration of
Lloyd's algorithm is two sparse matrix products.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NODE
from pairloom.functions.arrays import array_literal
from pairloom.functions.hashing import uniform
from pairloom.functions.scaling import rank_key
from pairloom.operators.association import ROW, AssociationMatrix
from pairloom.operators.dictionary import decode
from pairloom.operators.neighbors import VECTOR
from pairloom.workspace import LoopState, materialize, create_small_table

CLUSTER = "cluster_id"


def cluster_profiles(
    profiles: AssociationMatrix, k: int, tolerance: float = 0.03
) -> DataFrame:
    """Return each node that has ``partners``, with its ``cluster_id`` and ``distance`` to that cluster's centroid.

    Converges once the fraction of nodes closer to another centroid is at most ``tolerance``. The clustering is
    deterministic, and uses all ``k`` clusters if there are at least that many distinct profiles.
    """
    rows = materialize(_compute_row_stats(profiles))
    seeds = _select_seed_rows(rows, k)
    labels = create_small_table(
        rows.sparkSession, list(zip(seeds, range(k))), f"{ROW} bigint, {CLUSTER} int"
    )
    sizes = dict.fromkeys(range(len(seeds)), 1)
    distance_state = LoopState()
    centroid_state = LoopState()
    while True:
        centroids = centroid_state.replace(
            _compute_centroids(profiles, rows.join(labels, ROW), sizes, k)
        )
        distances = distance_state.replace(
            _compute_centroid_distances(
                profiles, rows.join(labels, ROW, "left"), centroids, sizes, k
            )
        )
        reassigned = F.count_if(~F.col("nearest").eqNullSafe(F.col(CLUSTER)))
        stats = (
            distances.groupBy("nearest")
            .agg(F.count("*").alias("size"), reassigned.alias("restless"))
            .collect()
        )
        node_count = sum(row.size for row in stats)
        new_sizes = {row.nearest: row.size for row in stats}
        if (
            sum(sizes.values()) == node_count
            and sum(row.restless for row in stats) <= tolerance * node_count
        ):
            result = distances.select(
                F.col(ROW).alias(NODE), "partners", CLUSTER, "distance"
            )
            return decode(result, profiles.dictionary, NODE)
        labels, sizes = _fill_empty_clusters(distances, new_sizes, len(seeds))


def _fill_empty_clusters(
    distances: DataFrame, sizes: dict[int, int], k: int
) -> tuple[DataFrame, dict[int, int]]:
    """Assign rows to their nearest cluster, reseeding empty clusters with the rows farthest from any centroid."""
    empty_ids = [index for index in range(k) if index not in sizes]
    cluster = F.col("nearest")
    farthest = (
        distances.orderBy(rank_key(F.col("nearest_squared")).desc(), ROW).take(k)
        if empty_ids
        else []
    )
    for row in farthest:
        if empty_ids and sizes[row.nearest] > 1:
            sizes = sizes | {row.nearest: sizes[row.nearest] - 1, empty_ids[0]: 1}
            cluster = F.when(F.col(ROW) == row[ROW], empty_ids.pop(0)).otherwise(
                cluster
            )
    return distances.select(ROW, cluster.alias(CLUSTER)), sizes


def _compute_row_stats(profiles: AssociationMatrix) -> DataFrame:
    """Return the nonzero count (``partners``), L2 norm (``length``) and fingerprint (``print``) of each nonzero row.

    The fingerprint is a random projection of the normalized row, used to deduplicate unit vectors.
    """
    sums = (
        profiles.row_sums("partners", lambda value: (value != 0).cast("double"))
        .join(profiles.row_sums("squares", lambda value: value * value), ROW)
        .join(profiles.row_sums("projection", F.positive, uniform(0, ROW)), ROW)
    )
    norm = F.sqrt("squares")
    stat_cols = (
        F.col("partners").cast("long"),
        norm,
        rank_key(F.try_divide("projection", norm)),
    )
    return (
        sums.filter("partners > 0")
        .select(ROW, *stat_cols)
        .toDF(ROW, "partners", "length", "print")
    )


def _select_seed_rows(rows: DataFrame, k: int) -> list[int]:
    """Sample up to ``k`` rows with distinct vectors, deterministically by hash."""
    distinct_rows = rows.groupBy("print").agg(F.min(ROW).alias(ROW))
    return [row[ROW] for row in distinct_rows.orderBy(uniform(0, ROW), ROW).take(k)]


def _compute_centroids(
    profiles: AssociationMatrix, members: DataFrame, sizes: dict[int, int], k: int
) -> DataFrame:
    """Return one row per profile dimension, holding that dimension's value in each of the ``k`` centroids."""
    cluster_ids = F.sequence(F.lit(0), F.lit(k - 1))
    inverse_sizes = array_literal(
        np.array([1 / sizes.get(cluster, np.inf) for cluster in range(k)])
    )
    weight = inverse_sizes[F.col(CLUSTER)] / F.col("length")
    membership = F.transform(
        cluster_ids,
        lambda cluster: F.when(cluster == F.col(CLUSTER), weight).otherwise(0.0),
    )
    return profiles.times(members.withColumn(VECTOR, membership), k)


def _compute_centroid_distances(
    profiles: AssociationMatrix,
    rows: DataFrame,
    centroids: DataFrame,
    sizes: dict[int, int],
    k: int,
) -> DataFrame:
    """Return each row's ``distance`` to its assigned centroid, and the cluster with the ``nearest`` centroid."""
    sq_norms = dict(
        centroids.select(F.posexplode(VECTOR))
        .groupBy("pos")
        .agg(F.sum(F.col("col") ** 2))
        .collect()
    )

    # Unit vectors are at most 2 apart, so a sentinel squared distance of 5 keeps rows out of empty clusters.
    offsets = array_literal(
        np.array(
            [1 + sq_norms[cluster] if cluster in sizes else 5.0 for cluster in range(k)]
        )
    )
    sq_distances = F.zip_with(
        offsets, VECTOR, lambda offset, product: offset - 2 * product / F.col("length")
    )
    sort_keys = F.transform("squared", rank_key)
    dot_products = profiles.times(centroids, k).hint("shuffle_hash")
    distances = rows.join(dot_products, ROW, "left").withColumn(
        "squared", F.coalesce(sq_distances, offsets)
    )
    return distances.select(
        ROW,
        "partners",
        CLUSTER,
        F.sqrt(F.greatest(F.col("squared")[F.col(CLUSTER)], F.lit(0.0))).alias(
            "distance"
        ),
        (F.array_position(sort_keys, F.array_min(sort_keys)) - 1)
        .cast("int")
        .alias("nearest"),
        F.array_min("squared").alias("nearest_squared"),
    )
