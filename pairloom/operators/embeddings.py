"""Embed node descriptions with a caller-supplied encoder, and pool the embeddings per occurrence."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from pairloom.columns import DESCRIPTION, EMBEDDING, NODE, OCCURRENCE, X, Y, quoted
from pairloom.functions.arrays import from_matrix
from pairloom.functions.encoders import Encoder, encode_and_validate
from pairloom.operators.cooccurrence import symmetrize_pairs, pack_occurrences
from pairloom.operators.lookup import (
    HotKeys,
    lookup,
    unique_column_name,
    will_be_broadcast,
)
from pairloom.sources.replies import RecordedEncoder, text_hash
from pairloom.workspace import materialize, shuffle_partitions

BATCH_SIZE = 1024
NEIGHBOR_EMBEDDING = "neighbor_embedding"


def embed_descriptions(
    nodes: DataFrame,
    encoder: Encoder,
    batch_size: int = BATCH_SIZE,
    tasks: int | None = None,
    reply_folder: str | None = None,
) -> DataFrame:
    """Add the ``embedding`` of each row's full ``node_description``, dropping rows where the description is null.

    The encoder receives at most ``batch_size`` texts per call, and its responses are matched by position. A response
    with the wrong number or dimension of vectors fails the job. Rows with identical text go to the same partition and
    are encoded once, unless the text is a hot key that has to be salted.

    With a ``reply_folder``, every response is cached there before it is used. A retried task then re-encodes at most
    one batch, and later runs encode only uncached texts. Without one, materialize the result if it is read more than
    once.

    Encoding costs far more than the data size suggests, so the texts are repartitioned into a fixed number of
    ``tasks``: by default one per core or shuffle partition. Use fewer to stay within a service's rate limit.
    """
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive: {batch_size}")
    spark = nodes.sparkSession
    described_nodes = nodes.filter(F.col(DESCRIPTION).isNotNull())
    tasks = tasks or max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    if reply_folder is None:
        return _embed(described_nodes, encoder, batch_size, tasks)

    caching_encoder = RecordedEncoder.in_folder(spark, encoder, reply_folder)
    key = unique_column_name("text_hash", nodes)
    keyed = materialize(described_nodes.withColumn(key, text_hash(DESCRIPTION)))
    cache = caching_encoder.replies(spark)
    cache_hits = materialize(
        cache.toDF(key, EMBEDDING)
        .join(keyed.select(key).distinct(), key)
        .dropDuplicates([key])
    )
    cache_misses = lookup(keyed, cache_hits.select(key), key, "left_anti").select(
        *map(quoted, nodes.columns)
    )
    return _embed(cache_misses, caching_encoder, batch_size, tasks).unionByName(
        lookup(keyed, cache_hits, key).drop(key)
    )


def _embed(df: DataFrame, encoder: Encoder, batch_size: int, tasks: int) -> DataFrame:
    salt = unique_column_name("salt", df)
    schema = StructType(list(df.schema)).add(EMBEDDING, ArrayType(DoubleType()))
    if not will_be_broadcast(df):
        df = materialize(df)
    salted_df = (
        HotKeys.before_joining(df, df, [DESCRIPTION])
        .spread(df, salt)
        .repartition(tasks, DESCRIPTION, salt)
    )
    sorted_df = salted_df.drop(salt).sortWithinPartitions(DESCRIPTION, NODE)
    return sorted_df.mapInArrow(partial(_embed_sorted, encoder, batch_size), schema)


def _embed_sorted(
    encoder: Encoder, batch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Embed sorted rows, one chunk of distinct texts at a time.

    A chunk's first rows may repeat the previous chunk's last text, so that vector is carried over.
    """
    last_text = None
    vectors = np.zeros((1, encoder.dimension))
    for batch in batches:
        texts = batch[DESCRIPTION].to_numpy(zero_copy_only=False)
        is_new = np.append(texts[0] != last_text, texts[1:] != texts[:-1])
        for start, end in pairwise(
            [0, *np.flatnonzero(is_new)[batch_size::batch_size], len(batch)]
        ):
            new_texts = texts[start:end][is_new[start:end]].tolist()
            vectors = (
                np.vstack([vectors[-1], encode_and_validate(encoder, new_texts)])
                if new_texts
                else vectors[-1:]
            )
            vector_indices = np.cumsum(is_new[start:end])
            for offset in range(0, end - start, batch_size):
                row_vectors = vectors[vector_indices[offset : offset + batch_size]]
                yield batch.slice(start + offset, len(row_vectors)).append_column(
                    EMBEDDING, from_matrix(row_vectors)
                )
        last_text = texts[-1]


def as_vector(embedding_col: str) -> Column:
    """Convert an array column to a dense ``pyspark.ml`` vector, preserving nulls."""
    return F.when(
        F.col(embedding_col).isNotNull(), array_to_vector(F.col(embedding_col))
    )


def pool_embeddings(
    incidence: DataFrame, embeddings: DataFrame, dimension: int
) -> DataFrame:
    """Return each occurrence's counts of distinct ``nodes`` and ``embedded_nodes``, and their mean embedding."""
    # Packing co-locates an occurrence's nodes, so their vectors are partially aggregated before the shuffle.
    members = pack_occurrences(incidence).members(NODE)
    joined = lookup(
        members, embeddings.select(NODE, EMBEDDING), NODE, "left", count_in=incidence
    )
    vector = array_to_vector(
        F.coalesce(EMBEDDING, F.array_repeat(F.lit(0.0), dimension))
    )
    pooled = joined.groupBy(OCCURRENCE).agg(
        F.count("*").alias("nodes"),
        F.count(EMBEDDING).alias("embedded_nodes"),
        Summarizer.sum(vector).alias("total"),
    )
    num_embedded = F.col("embedded_nodes")
    mean = F.when(
        num_embedded > 0,
        F.transform(vector_to_array(F.col("total")), lambda x: x / num_embedded),
    )
    return pooled.select(OCCURRENCE, "nodes", num_embedded, mean.alias(EMBEDDING))


def neighbor_embeddings(
    edges: DataFrame, weight_col: str, embeddings: DataFrame, dimension: int
) -> DataFrame:
    """Return each connected node's ``degree`` and ``neighbor_embedding``, the weighted mean of its neighbours' vectors.

    Edges are treated as undirected and weighted by ``weight_col``. The mean is null if no neighbour with an embedding
    has a positive weight. It can be used to impute an embedding for a node without a description.
    """
    directed_edges = symmetrize_pairs(
        edges.select(X, Y, F.col(quoted(weight_col)).alias("weight"))
    )
    joined = lookup(
        directed_edges, embeddings.select(F.col(NODE).alias(Y), EMBEDDING), Y, "left"
    )
    valid_weight = F.when(
        F.col(EMBEDDING).isNotNull() & (F.col("weight") > 0), F.col("weight")
    )
    weighted = F.when(
        valid_weight > 0, F.transform(EMBEDDING, lambda x: x * F.col("weight"))
    )
    total = Summarizer.sum(
        array_to_vector(F.coalesce(weighted, F.array_repeat(F.lit(0.0), dimension)))
    )
    pooled = joined.groupBy(X).agg(
        F.count("*").alias("degree"),
        F.sum(valid_weight).alias("mass"),
        total.alias("total"),
    )
    mean = F.transform(vector_to_array(F.col("total")), lambda x: x / F.col("mass"))
    return pooled.select(X, "degree", F.when(F.col("mass") > 0, mean)).toDF(
        NODE, "degree", NEIGHBOR_EMBEDDING
    )
