"""Remove every passage that already occurred earlier in the corpus, using sharded Aho-Corasick automata.

Documents are partitioned into shards of a few megabytes. Each shard builds an automaton from only the repeated
passages it contains, so every document is scanned by one automaton regardless of corpus size.

1. *Find candidates.* Count anchors, each representing several adjacent windows. A window can only repeat if its
   anchor does.
2. *Verify.* Count the candidate windows and find the first occurrence (origin) of each repeated one.
3. *Build passages.* Merge windows that always occur together into passages and fetch their text from the origin.
4. *Match.* Scan each document with its shard's automaton and remove every match except the first occurrence.

Each shard emits an anchor or window once. Those present in thousands of shards are *hot keys*: they are detected from
a sample of shards and salted into blocks. Sampling only affects partitioning, never what is removed. The texts are
shuffled once, and all steps reuse that exchange.

Only the exact match in step 4 removes text, so a 64-bit hash collision never removes a unique word. It can cause a
missed duplicate: with w distinct windows this affects one in 2^64 / w, or about one in a million at 100 TB. The words
of a missed window are still removed if an adjacent window covers them.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairloom.functions.hashing import hash_bucket, uniform
from pairloom.llm.spans import SPANS_DDL, SPANS_ARROW_TYPE, to_char_spans, word_bounds
from pairloom.llm.tasks import slice_by_size
from pairloom.llm.text import DOC_ID, TEXT, document_key, utf8_bytes
from pairloom.llm.word_windows import WordStream, WordWindows
from pairloom.operators.lookup import lookup
from pairloom.operators.skew import BLOCK, BLOCKS, LargeGroups, estimate_group_sizes
from pairloom.workspace import materialize, release, shuffle_partitions

SHARD_BYTES = 4 << 20
AUTOMATON_CHARS = 2_000_000
# Sample every PROBE_STRIDE-th shard. Each salted block of a hot key covers about PROBED_SHARDS_PER_BLOCK of those.
PROBE_STRIDE = 128
PROBED_SHARDS_PER_BLOCK = 32

# A word's global address is shard * _SHARD_STRIDE + its offset within the shard.
_SHARD_STRIDE = 1 << 32
_LAST_ID = 2**63 - 1

# Origin text is fetched in fixed-size excerpts, each extracted once no matter how many shards request parts of it.
# An excerpt is then replicated once per "audience", a group of SHARDS_PER_AUDIENCE shards.
_EXCERPT_WINDOWS = 128
SHARDS_PER_AUDIENCE = 4_096

_ANCHORS = "anchor long, shard int, repeated boolean"
_WINDOWS = "hash long, rank long, address long, repeated boolean, continues boolean"
_REQUESTS = "shard int, audience int, excerpt long, origin long, words int"
_EXCERPTS = "excerpt long, audiences array<int>, wording binary"
_RESULT = f"cut binary, n_words long, n_removed long, removed_spans {SPANS_DDL}"


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every word covered by a window whose word sequence also starts earlier in the input.

    A window is ``window`` consecutive words of one document, compared exactly apart from the whitespace between them.
    Earlier means a smaller ``doc_id``, or an earlier word in the same row. Null ids sort last, rows with the same id
    are ordered by a hash of their text, and one row of each set of duplicates counts as the first occurrence.

    Adds ``n_words``, ``n_removed`` and ``removed_spans`` (character offsets into the original text). Whitespace
    around a removed passage is preserved, and null text stays null.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    sharded_df, num_shards = _assign_shards(documents)
    shards = sharded_df.groupBy("shard")
    hot_anchors, hot_windows = _find_hot_keys(sharded_df, num_shards, window)

    windows = _candidate_windows(shards, window, hot_anchors)
    repeats = _with_first_occurrence(windows, hot_windows).where(
        "repeated OR origin != address"
    )
    repeats = repeats.select(_shard_of("address"), "address", "origin", "continues")

    requests = repeats.groupBy("shard").applyInArrow(
        lambda rows: _build_passage_requests(window, rows), _REQUESTS
    )
    excerpt_audiences = requests.groupBy("excerpt").agg(
        F.collect_set("audience").alias("audiences")
    )
    excerpt_requests = excerpt_audiences.select(_shard_of("excerpt"), "*")
    passages = _resolve_passage_requests(
        _cogroup_with_texts(
            shards, excerpt_requests, partial(_extract_excerpts, window), _EXCERPTS
        ),
        requests,
    )

    schema = StructType([sharded_df.schema["rest"], *StructType.fromDDL(_RESULT)])
    deduplicated_df = _cogroup_with_texts(shards, passages, _remove_passages, schema)
    row = F.col("rest").withField(
        TEXT, F.when(F.col("rest")[TEXT], F.col("cut").cast("string"))
    )
    for name in ("n_words", "n_removed", "removed_spans"):
        row = row.withField(name, F.col(name))
    return deduplicated_df.select(row.alias("row")).select("row.*")


def _find_hot_keys(
    sharded_df: DataFrame, num_shards: int, window: int
) -> tuple[LargeGroups | None, LargeGroups | None]:
    """Return the anchors and the windows present in more than about one block of shards, each None if empty."""
    if num_shards <= PROBE_STRIDE * PROBED_SHARDS_PER_BLOCK:
        return None, None

    def find_large_groups(
        df: DataFrame, key: str, source_col: str
    ) -> LargeGroups | None:
        groups, _ = estimate_group_sizes(df, [key], source_col, PROBED_SHARDS_PER_BLOCK)
        return groups if groups.count else None

    sample_df = materialize(
        sharded_df.where(F.col("shard") % PROBE_STRIDE == 0).drop("rest")
    )
    shards = sample_df.groupBy("shard")
    hot_anchors = find_large_groups(_shard_anchors(shards, window), "anchor", "shard")
    # A shard that contains a window also contains its anchor, so there are no hot windows without hot anchors.
    hot_windows = hot_anchors and find_large_groups(
        _candidate_windows(shards, window, hot_anchors), "hash", "address"
    )
    release(sample_df)
    return hot_anchors, hot_windows


def _shard_anchors(shards: GroupedData, window: int) -> DataFrame:
    return shards.applyInArrow(lambda texts: _list_anchors(window, texts), _ANCHORS)


def _candidate_windows(
    shards: GroupedData, window: int, hot_anchors: LargeGroups | None
) -> DataFrame:
    """Return each shard's distinct windows whose anchor repeats. Hot anchors always repeat."""
    anchors = _shard_anchors(shards, window)
    keys = ["anchor"]
    is_repeated = F.col("repeated") | (F.col("holders") > 1)
    if hot_anchors:
        anchors = hot_anchors.spread(anchors)
        keys = ["anchor", BLOCK]
        is_repeated = is_repeated | (F.col(BLOCKS) > 1)
    candidates = anchors.withColumn(
        "holders", F.count("*").over(Window.partitionBy(*keys))
    ).where(is_repeated)
    return _cogroup_with_texts(
        shards,
        candidates.select("shard", "anchor"),
        partial(_list_windows, window),
        _WINDOWS,
    )


def _with_first_occurrence(
    windows: DataFrame, hot_windows: LargeGroups | None
) -> DataFrame:
    """Add ``origin``, the address of each window's first occurrence. Hot keys are reduced per block, then globally."""

    def first_address(*partition_cols: str, then_by: tuple[str, ...] = ()) -> Column:
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            "rank", "address", *then_by
        )
        return F.first("address").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        )

    if not hot_windows:
        return windows.withColumn("origin", first_address("hash"))
    # Addresses are unique. The extra sort keys prevent column pruning, so the branches below reuse one exchange.
    salted_df = hot_windows.spread(windows).withColumn(
        "head", first_address("hash", BLOCK, then_by=("repeated", "continues"))
    )
    regular_df = salted_df.where(F.col(BLOCKS) == 1)
    hot_df = salted_df.where(F.col(BLOCKS) > 1)
    origins = hot_df.where("address = head").select(
        "head", first_address("hash").alias("origin")
    )
    result_df = regular_df.withColumn("origin", F.col("head")).unionByName(
        hot_df.join(origins, "head")
    )
    return result_df.select(*windows.columns, "origin")


def _assign_shards(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts with their ``shard``, sort keys (``rank``, ``draw``) and row (``rest``), and the shard count.

    Shards are ranges of ``draw``, so rows of equal rank have the same order for any number of shards.
    """
    rows = documents.select(
        F.coalesce(F.col(DOC_ID).cast("long"), F.lit(_LAST_ID)).alias("rank"),
        uniform(0, document_key()).alias("draw"),
        utf8_bytes().alias("body"),
        F.struct("*").withField(TEXT, F.col(TEXT).isNotNull()).alias("rest"),
    )
    total_bytes, has_oversized_group = (
        _duplicate_groups(rows).agg(F.sum("bytes"), F.bool_or("overfull")).first()
    )
    num_shards = max(
        math.ceil((total_bytes or 0) / SHARD_BYTES),
        shuffle_partitions(documents.sparkSession),
    )
    sharded_df = rows.select(
        F.floor(F.col("draw") * num_shards).cast("int").alias("shard"), "*"
    )
    return (
        (_rebalance_duplicate_rows(sharded_df, num_shards), 2 * num_shards)
        if has_oversized_group
        else (sharded_df, num_shards)
    )


def _duplicate_groups(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Group rows by id and text, returning each group's ``bytes`` and whether its duplicates overflow one shard."""
    group_bytes = F.sum(F.length("body").cast("long") + 1)
    is_oversized = (F.count("*") > 1) & (group_bytes > SHARD_BYTES)
    return rows.groupBy("rank", "draw").agg(
        group_bytes.alias("bytes"), is_oversized.alias("overfull"), *aggregates
    )


def _rebalance_duplicate_rows(sharded_df: DataFrame, shards: int) -> DataFrame:
    """Keep one row of each oversized duplicate group in place and move the rest to extra shards, ranked last.

    The moved rows contain no first occurrences, so ranking them last does not change the result. A materialized row
    id is the only way to distinguish them consistently across steps and task retries.
    """
    numbered_df = materialize(
        sharded_df.withColumn("serial", F.monotonically_increasing_id())
    )
    first_rows = (
        _duplicate_groups(numbered_df, F.min("serial").alias("first"))
        .where("overfull")
        .select("rank", "draw", "first")
    )
    joined_df = lookup(
        numbered_df,
        materialize(first_rows),
        ["rank", "draw"],
        "left",
        spread_by=["serial"],
    )
    overrides = {"shard": shards + hash_bucket(shards, "serial"), "rank": _LAST_ID}
    is_duplicate = F.col("serial") > F.col("first")
    updated_cols = {
        name: F.when(is_duplicate, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return joined_df.withColumns(updated_cols).select(sharded_df.columns)


def _cogroup_with_texts(
    shards: GroupedData,
    rows: DataFrame,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by shard and apply ``step`` to each shard's sorted texts and its ``rows``."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    cogrouped = shards.cogroup(rows.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda texts, shard_rows: step(_sort_texts(texts), shard_rows).cast(
            arrow_schema
        ),
        schema,
    )


def _shard_of(address: str) -> Column:
    return F.expr(f"int({address} div {_SHARD_STRIDE})").alias("shard")


def _resolve_passage_requests(excerpts: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the excerpt that contains its passage and extract the ``phrase``."""
    replicated_df = excerpts.select(
        "excerpt", "wording", F.explode("audiences").alias("audience")
    )
    phrase_sql = "substring_index(substring_index(string(wording), ' ', int(origin - excerpt) + words), ' ', -words)"
    joined_df = requests.join(replicated_df, ["excerpt", "audience"])
    return joined_df.select(
        "shard", "origin", "words", F.expr(phrase_sql).cast("binary").alias("phrase")
    )


def _sort_texts(texts: pa.Table) -> pa.Table:
    return texts.sort_by([("rank", "ascending"), ("draw", "ascending")])


def _shard_base_address(texts: pa.Table) -> int:
    return texts["shard"][0].as_py() * _SHARD_STRIDE


def _list_anchors(window: int, texts: pa.Table) -> pa.Table:
    anchors, counts = WordWindows(
        _sort_texts(texts)["body"].to_pylist(), window
    ).anchor_counts()
    return pa.table(
        {
            "anchor": anchors,
            "shard": pa.repeat(texts["shard"][0], len(anchors)),
            "repeated": counts > 1,
        }
    )


def _list_windows(window: int, texts: pa.Table, nominated: pa.Table) -> pa.Table:
    windows = WordWindows(texts["body"].to_pylist(), window)
    candidates = windows.distinct_with(np.asarray(nominated["anchor"]))
    columns = {
        "hash": candidates.hashes,
        "rank": texts["rank"].take(windows.text_at(candidates.places)),
        "address": _shard_base_address(texts) + candidates.places,
        "repeated": candidates.counts > 1,
        "continues": candidates.continues,
    }
    return pa.table(columns).sort_by("address")


def _build_passage_requests(window: int, repeats: pa.Table) -> pa.Table:
    """Merge windows into passages where they are always consecutive in the shard and also consecutive at the origin.

    Wherever one window of such a passage occurs in the shard, all do, so matching whole passages misses nothing.
    """
    repeats = repeats.sort_by("address")
    addresses, origins, continues = (
        np.asarray(repeats[name]) for name in ("address", "origin", "continues")
    )
    excerpts = origins - origins % _EXCERPT_WINDOWS
    extends_previous = (
        continues[1:]
        & (np.diff(addresses) == 1)
        & (np.diff(origins) == 1)
        & (np.diff(excerpts) == 0)
    )
    passage_starts = np.flatnonzero(np.r_[True, ~extends_previous])
    columns = {
        "shard": repeats["shard"].take(passage_starts),
        "audience": np.asarray(repeats["shard"])[passage_starts] // SHARDS_PER_AUDIENCE,
        "excerpt": excerpts[passage_starts],
        "origin": origins[passage_starts],
        "words": (np.diff(passage_starts, append=len(origins)) + window - 1).astype(
            np.int32
        ),
    }
    return pa.table(columns)


def _extract_excerpts(window: int, texts: pa.Table, wanted: pa.Table) -> pa.Table:
    offsets = np.asarray(wanted["excerpt"]) - _shard_base_address(texts)
    excerpt_texts = WordStream(texts["body"].to_pylist()).quote(
        offsets, _EXCERPT_WINDOWS + window - 1
    )
    return wanted.select(["excerpt", "audiences"]).append_column(
        "wording", pa.array(excerpt_texts, pa.binary())
    )


def _remove_passages(texts: pa.Table, passages: pa.Table) -> pa.Table:
    bodies = texts["body"].to_pylist()
    stream = WordStream(bodies)
    base_address = _shard_base_address(texts)
    removal_mask = np.zeros(stream.text_ends[-1], bool)
    for automaton in _build_automata(passages):
        for end, (num_words, origin) in stream.matches(automaton):
            if base_address + end - num_words != origin:
                removal_mask[end - num_words : end] = True

    text_masks = np.split(removal_mask, stream.text_ends[:-1])
    cleaned_texts, spans = zip(*map(_remove_words, bodies, text_masks))
    columns = {
        "rest": texts["rest"],
        "cut": pa.array(cleaned_texts, pa.binary()),
        "n_words": np.diff(stream.text_ends, prepend=0),
        "n_removed": pa.array(map(np.count_nonzero, text_masks), pa.int64()),
        "removed_spans": pa.array(spans, SPANS_ARROW_TYPE),
    }
    return pa.table(columns)


def _build_automata(passages: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Yield one automaton for a shard's passages, or several if overlapping passages would make it too large."""
    for batch in slice_by_size(
        passages, pc.binary_length(passages["phrase"]), AUTOMATON_CHARS
    ):
        automaton = ahocorasick.Automaton()
        for passage in batch.to_pylist():
            automaton.add_word(
                WordStream.pattern(passage["phrase"]),
                (passage["words"], passage["origin"]),
            )
        automaton.make_automaton()
        yield automaton
        automaton.clear()


def _remove_words(
    text: bytes, removed: np.ndarray
) -> tuple[bytes, list[dict[str, int]]]:
    if not removed.any():
        return text, []
    word_starts, word_ends = word_bounds(text)
    run_bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    starts = word_starts[run_bounds[::2]]
    ends = word_ends[run_bounds[1::2] - 1]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return cleaned_text, to_char_spans(text, starts, ends)
