"""Group near-duplicate documents using SimHash fingerprints (Charikar 2002; Manku et al. 2007) and BK-tree search.

1. Fingerprints are deduplicated first, so a large group of exact copies adds no search cost.
2. Two fingerprints within the radius match on all but a few blocks of bits. Each combination of matching blocks is a
   shard key, so fingerprints only need to be compared within a shard and no pair is missed.
3. Each shard builds a BK-tree and queries it with its own fingerprints. A large shard is split into a few trees of
   bounded size, which are broadcast to the tasks holding its other fingerprints. A shard too large even for that is
   repartitioned as in step 2, so the work stays linear in the size of a near-duplicate group.
4. Tasks emit only enough edges to keep their groups connected, and Spark computes the connected components.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pairloom.columns import X, Y
from pairloom.functions.hashing import hash_bucket
from pairloom.graph.stars import component_roots
from pairloom.llm import bk_trees
from pairloom.llm.tasks import slice_by_size
from pairloom.llm.text import DOC_ID, TEXT, document_key, utf8_bytes
from pairloom.operators.lookup import lookup, unique_column_name
from pairloom.workspace import materialize, task_count

FINGERPRINT = "fingerprint"
SHINGLE_SEED = 42
TREE_SIZE = 2_048
TREES_PER_SHARD = 8
MAX_BROADCAST_NODES = 2_000_000

_BITS = 64
_MAX_SHARD_KEYS = 64
_PROBES_PER_TASK = 2_000_000
_PROBES_PER_BATCH = 200_000


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` (64 bits, as a signed long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    id in the connected component (null if all its ids are null). Texts with no words all have fingerprint 0 and are
    linked like any other.
    """
    grouped_df = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return grouped_df.select(
        f"document.{DOC_ID}", FINGERPRINT, F.col("leader")[DOC_ID].alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per component of ``near_duplicate_groups``: the one with the smallest id, nulls last.

    Ties between rows with the same id are broken deterministically by hashing their contents.
    """
    key_col = unique_column_name("key", documents)
    row_number_col = unique_column_name("place", documents)
    grouped_df = _assign_duplicate_groups(documents, shingle_words, max_distance)
    leader_keys = grouped_df.filter(F.col("document") == F.col("leader")).select(
        F.to_json("document").alias(key_col)
    )
    other_columns = F.to_json(F.struct("*").withField(TEXT, F.col(TEXT).isNull()))
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.xxhash64(other_columns))
    )
    numbered_df = documents.withColumn(key_col, F.to_json(document_key())).withColumn(
        row_number_col, row_number
    )
    # An inner join on a plain key column reuses the window's partitioning, so the texts are shuffled only once.
    return (
        numbered_df.filter(F.col(row_number_col) == 1)
        .join(leader_keys.distinct(), key_col)
        .drop(key_col, row_number_col)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of UTF-8 bytes. A bit is set if it is set in the XXH64 of more than half the word shingles.

    A-Z is lowercased, repeated shingles count each time, and a text shorter than ``shingle_words`` is one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text)


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return enough edges to connect all distinct ``fingerprints`` within ``max_distance`` bits of each other."""
    trees = materialize(
        _build_bk_trees(_shard_fingerprints(fingerprints, max_distance))
    )
    split_trees = trees.filter("trees > 1")
    tree_size = F.size("nodes").cast("long")
    num_split_nodes, num_probes = (
        total or 0
        for total in split_trees.agg(
            F.sum(tree_size), F.sum(tree_size * F.col("tree"))
        ).first()
    )

    spark = fingerprints.sparkSession
    searches = trees.select("nodes", "parents", F.col("nodes").alias("probes"))
    if num_split_nodes:
        probe_df = split_trees.select(
            "shard", F.col("tree").alias("home"), F.col("nodes").alias("probes")
        )
        probe_df = probe_df.filter("home > 0").withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.col("home") - 1))
        )
        probe_df = probe_df.repartition(
            task_count(spark, num_probes, _PROBES_PER_TASK), "shard", "tree"
        )
        target_trees = (
            F.broadcast(split_trees)
            if num_split_nodes <= MAX_BROADCAST_NODES
            else split_trees
        )
        searches = searches.union(
            probe_df.join(target_trees, ["shard", "tree"]).select(searches.columns)
        )
    return searches.mapInArrow(
        partial(_search_trees, max_distance), f"{X} long, {Y} long"
    )


def shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    More blocks give wider masks and therefore smaller shards, but also more masks. Uses the fewest blocks that let an
    average shard fit in one tree. This choice only affects performance, never the result.
    """
    num_blocks = max_distance + 1
    while num_fingerprints > TREE_SIZE * 2 ** (
        _BITS * (num_blocks - max_distance) / num_blocks
    ):
        if math.comb(num_blocks + 1, max_distance) > _MAX_SHARD_KEYS:
            break
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    unsigned_masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document`` key with its fingerprint and ``leader``, the smallest key in its component."""
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            f"a shingle needs a word, and the distance must lie between 0 and {_BITS - 1}"
        )
    simhash = fingerprint(utf8_bytes(), shingle_words).alias(FINGERPRINT)
    hashed_df = materialize(documents.select(document_key().alias("document"), simhash))
    distinct_df = materialize(
        hashed_df.groupBy(FINGERPRINT).agg(F.min("document").alias("first"))
    )

    roots = component_roots(
        link_similar_fingerprints(distinct_df.select(FINGERPRINT), max_distance)
    ).toDF(FINGERPRINT, "root")
    components = materialize(
        distinct_df.join(roots, FINGERPRINT, "left").withColumn(
            "root", F.coalesce("root", FINGERPRINT)
        )
    )
    leaders = lookup(
        components,
        components.groupBy("root").agg(F.min("first").alias("leader")),
        "root",
    )
    return lookup(hashed_df, leaders.select(FINGERPRINT, "leader"), FINGERPRINT)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _shard_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and ``shard`` it belongs to, with the number of ``trees`` that shard needs."""
    masks = F.lit(shard_masks(fingerprints.count(), max_distance)).cast("array<long>")
    shard_keys = F.transform(
        "masks",
        lambda mask: F.xxhash64("shard", mask, mask.bitwiseAND(F.col(FINGERPRINT))),
    )
    num_trees = F.ceil(F.count("*") / TREE_SIZE).cast("int").alias("trees")
    varying_bits = (
        F.bit_or(FINGERPRINT).bitwiseXOR(F.bit_and(FINGERPRINT)).alias("varying")
    )
    needs_split = (F.col("trees") > TREES_PER_SHARD) & (
        F.bit_count("varying") > max_distance
    )
    split_masks = F.when(
        needs_split, _split_bits_round_robin(F.col("varying"), max_distance + 1)
    ).alias("masks")

    pending_df = fingerprints.withColumns({"shard": F.lit(0), "masks": masks})
    completed_dfs = []
    while True:
        sharded_df = pending_df.select(
            FINGERPRINT, F.explode(shard_keys).alias("shard")
        )
        large_shards = (
            sharded_df.groupBy("shard").agg(num_trees, varying_bits).filter("trees > 1")
        )
        large_shards = materialize(large_shards.select("shard", "trees", split_masks))
        sized_df = lookup(sharded_df, large_shards, "shard", "left").fillna(
            {"trees": 1}
        )
        completed_dfs.append(sized_df.filter("masks IS NULL").drop("masks"))
        if large_shards.dropna().isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs)
        pending_df = materialize(sized_df.dropna())


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of a long round-robin into an array of ``num_masks`` masks."""
    all_bits = F.lit([*(1 << bit for bit in range(_BITS - 1)), -(1 << _BITS - 1)]).cast(
        "array<long>"
    )
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _build_bk_trees(shards: DataFrame) -> DataFrame:
    """Return one row per BK-tree: ``shard``, tree count ``trees``, tree index ``tree``, ``nodes`` and ``parents``."""
    tree_groups = shards.groupBy(
        "shard", "trees", hash_bucket(F.col("trees"), FINGERPRINT).alias("tree")
    )
    nodes_df = tree_groups.agg(F.collect_list(FINGERPRINT).alias("nodes")).filter(
        "trees > 1 OR size(nodes) > 1"
    )

    @F.arrow_udf("array<int>")
    def compute_parents(nodes: pa.Array) -> pa.Array:
        values, roots = _flatten_lists(nodes)
        relative_parents = pa.array(
            bk_trees.build_trees(values, roots) - roots, pa.int32()
        )
        return pa.ListArray.from_arrays(
            np.asarray(nodes.offsets) - nodes.offsets[0].as_py(), relative_parents
        )

    return nodes_df.withColumn("parents", compute_parents("nodes"))


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and, for each value, the start offset of its list."""
    sizes = np.asarray(lists.value_lengths())
    return np.asarray(lists.flatten()), np.repeat(np.cumsum(sizes) - sizes, sizes)


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for searches in slice_by_size(
            batch, batch["probes"].value_lengths(), _PROBES_PER_BATCH
        ):
            nodes, roots = _flatten_lists(searches["nodes"])
            parents = np.asarray(searches["parents"].flatten()) + roots
            probes = np.asarray(searches["probes"].flatten())
            probe_roots = np.repeat(
                np.unique(roots), searches["probes"].value_lengths()
            )

            distinct, inverse = np.unique(
                np.concatenate([probes, nodes]), return_inverse=True
            )
            labels = np.arange(len(distinct))
            for probe_indices, match_indices in bk_trees.search_trees(
                nodes, parents, probes, probe_roots, radius
            ):
                labels = _union_sets(
                    labels, inverse[probe_indices], inverse[len(probes) + match_indices]
                )
            is_linked = labels != np.arange(len(distinct))
            yield pa.record_batch(
                {X: distinct[is_linked], Y: distinct[labels[is_linked]]}
            )


def _union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets connected by the given pairs. ``labels`` maps each element to the smallest member of its set."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
