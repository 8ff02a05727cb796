"""Align the output of two tokenizers on the same texts, to transfer labels, logits or embeddings between models.

Each text is split into byte ranges, and each range is tokenized and aligned independently into a ``Fragment``. Most
texts fit in one range and are never shuffled. Ranges of long texts are repartitioned across the cluster, and their
fragments are merged by tree reduction, one Spark stage per level. Each level is materialized, so losing an executor
only requires rerunning its active tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pairloom.llm.blobs import compress_int32, decompress_int32
from pairloom.llm.fragments import EMPTY, TEXT_START, Fragment, count_links, side_sizes
from pairloom.llm.tasks import WorkerSingleton, batch_by_size, iter_rows
from pairloom.llm.text import DOC_ID, TEXT
from pairloom.llm.tokenizer_pair import TokenizerPair, byte_ranges
from pairloom.operators.lookup import lookup
from pairloom.workspace import materialize, release, task_count

DOCUMENT = "document"
MAX_BROADCAST_PAIRS = 1_000_000

_BYTES_PER_STEP = 2 << 20
_BYTES_PER_TASK = 16 << 20
_LINKS_PER_BATCH = 1 << 17
_ROW_BYTES = 64

_SIZES = dict.fromkeys(("n_a", "n_b", "n_groups"), pa.int64())
# ``part`` is the row's index within its document, and ``parts`` is the document's row count at the current level.
_PLACE = dict.fromkeys((DOCUMENT, DOC_ID, "part", "parts"), pa.int64())
_RANGES = pa.schema(
    _PLACE | {"context": pa.binary(), "start": pa.int64(), "end": pa.int64()}
)
_OPEN_AND_CLOSED = dict.fromkeys(("prefix", "closed", "suffix"), pa.binary())
_FRAGMENTS = pa.schema(_PLACE | _OPEN_AND_CLOSED | {"faithful": pa.bool_()} | _SIZES)
_LINKS = pa.schema(
    {DOCUMENT: pa.int64(), "a_id": pa.int32(), "b_id": pa.int32(), "links": pa.int64()}
)
_SPELLED = pa.schema(
    {DOCUMENT: pa.int64(), DOC_ID: pa.int64()} | _SIZES | {"groups": pa.string()}
)


def align_tokenizers(
    documents: DataFrame,
    a_file: str | Path,
    b_file: str | Path,
    range_bytes: int = 1 << 16,
    fan_in: int = 16,
) -> "Alignment":
    """Align each text's tokens from the byte-level BPE ``a_file`` and the SentencePiece model ``b_file``.

    Side A's input is prefixed with a space, because side B adds one automatically. Special-token strings are treated
    as plain text. ``range_bytes`` and ``fan_in`` control the reduction tree and do not affect the result.

    A text has no tokens if it is null, empty or malformed, or if it does not round-trip through both tokenizers.
    Duplicate rows and rows with a null id are treated as separate documents. Other columns are ignored, and empty
    input produces empty results.
    """
    if range_bytes < 1 or fan_in < 2:
        raise ValueError("a range needs a byte, and a node of the tree two children")
    spark = documents.sparkSession
    definitions = (Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes())
    tokenizers = WorkerSingleton(spark, TokenizerPair, *definitions)
    context = F.when(
        F.is_valid_utf8(TEXT) & (F.col(TEXT) != ""), F.concat(F.lit(" "), TEXT)
    ).otherwise("")
    texts = documents.select(F.col(DOC_ID).cast("long"), context.cast("binary")).toDF(
        DOC_ID, "context"
    )
    size = F.length("context")
    row_id = F.monotonically_increasing_id()

    single_range_cols = {
        DOCUMENT: row_id,
        "part": F.lit(0),
        "parts": F.lit(1),
        "start": F.lit(0),
        "end": size,
    }
    short_texts = texts.where(size <= range_bytes).withColumns(single_range_cols)
    long_texts = texts.where(size > range_bytes).withColumn(DOCUMENT, -1 - row_id)
    ranges = materialize(
        long_texts.mapInArrow(
            partial(_split_into_ranges, range_bytes), from_arrow_schema(_RANGES)
        )
    )
    shuffled = ranges.repartition(
        task_count(spark, ranges.count() * range_bytes, _BYTES_PER_TASK),
        DOCUMENT,
        "part",
    )

    schema = from_arrow_schema(_FRAGMENTS)
    levels = [
        materialize(
            shuffled.unionByName(short_texts).mapInArrow(
                partial(_align_ranges, tokenizers), schema
            )
        )
    ]
    release(ranges)
    while not (unmerged := levels[-1].where("parts > 1")).isEmpty():
        siblings = unmerged.withColumn("parent", F.expr(f"part div {fan_in}")).groupBy(
            DOCUMENT, "parent"
        )
        levels.append(
            materialize(
                siblings.applyInArrow(
                    lambda children: _compose(fan_in, children), schema
                )
            )
        )
    merged = reduce(DataFrame.union, levels).where("parts = 1")
    return Alignment(merged.select(DOCUMENT, DOC_ID, *_SIZES, "closed"))


@dataclass(frozen=True)
class Alignment:
    """The token groups of every document. A *group* is the tokens between consecutive boundaries shared by both sides.

    ``table`` is materialized. It contains a unique ``document`` number, ``doc_id``, the token counts ``n_a`` and
    ``n_b``, ``n_groups``, and the packed groups. A *link* is a pair of an A token and a B token in the same group.
    """

    table: DataFrame

    def spelled(self) -> DataFrame:
        """Return ``table`` with ``groups`` formatted as decimal ids, such as ``a1,a2|b1;a3|b2,b3``.

        The string is empty for documents with no tokens.
        """
        return self.table.mapInArrow(_render_groups, from_arrow_schema(_SPELLED))

    def groups(self) -> DataFrame:
        """Return one row per group: ``document``, ``doc_id``, zero-based ``position``, ``a_ids`` and ``b_ids``."""
        exploded = F.posexplode(F.split("groups", ";")).alias("position", "group")
        id_arrays = (
            F.split(F.substring_index("group", "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        groups = self.spelled().where("n_groups > 0").select(DOCUMENT, DOC_ID, exploded)
        return groups.withColumns(dict(zip(("a_ids", "b_ids"), id_arrays))).drop(
            "group"
        )

    def links(self) -> DataFrame:
        """Return one row per ``document`` and linked id pair, with the pair's number of ``links`` in that document."""
        return self.table.select(DOCUMENT, "closed").mapInArrow(
            _list_links, from_arrow_schema(_LINKS)
        )

    @cached_property
    def pair_counts(self) -> DataFrame:
        """The number of ``documents`` per ``a_id`` and ``b_id``. ``is_best`` marks the top count for each ``a_id``."""
        counts = (
            self.links().groupBy("a_id", "b_id").agg(F.count("*").alias("documents"))
        )
        max_count = F.max("documents").over(Window.partitionBy("a_id"))
        return materialize(
            counts.withColumn("is_best", F.col("documents") == max_count)
        )

    def support(self) -> DataFrame:
        """Aggregate link statistics for each ``document`` that has tokens.

        ``n_links`` counts all links, ``n_best`` counts links whose pair is marked ``is_best``, and ``count_sum`` sums
        the document count of each link's pair. The most frequent pairs use a broadcast join, so only the remaining
        links need a shuffle to look up their counts.
        """
        pair_keys = ["a_id", "b_id"]
        links = F.col("links")
        doc_count = F.col("documents")
        metrics = {
            "n_links": links,
            "n_best": F.when(F.col("is_best"), links),
            "count_sum": links * doc_count,
        }
        sums = [F.sum(value).alias(name) for name, value in metrics.items()]
        joined = self.links().join(
            F.broadcast(self.pair_counts.where(self._is_common())), pair_keys, "left"
        )
        rare_pair_keys = (
            F.when(doc_count.isNull(), F.col(name)).alias(name) for name in pair_keys
        )
        partial_sums = materialize(joined.groupBy(DOCUMENT, *rare_pair_keys).agg(*sums))

        rare_links = partial_sums.dropna(subset=pair_keys).select(
            DOCUMENT, *pair_keys, F.col("n_links").alias("links")
        )
        common_sums = partial_sums.where(F.col("a_id").isNull()).drop(*pair_keys)
        all_sums = common_sums.union(
            lookup(rare_links, self.pair_counts, pair_keys).select(
                DOCUMENT, *metrics.values()
            )
        )
        return all_sums.groupBy(DOCUMENT).agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics)
        )

    def _is_common(self) -> Column:
        """Build a filter for the most frequent pairs, using a histogram to match at most ``MAX_BROADCAST_PAIRS``."""
        log2_bucket = F.floor(F.log2("documents"))
        histogram = dict(
            sorted(
                self.pair_counts.groupBy(log2_bucket).count().collect(), reverse=True
            )
        )
        running_totals = zip(histogram, accumulate(histogram.values()))
        return log2_bucket > next(
            (bucket for bucket, total in running_totals if total > MAX_BROADCAST_PAIRS),
            -1,
        )


def _to_record_batches(
    rows: Iterable[dict], largest: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_size(
        rows, lambda row: len(row[largest]) + _ROW_BYTES, _BYTES_PER_STEP
    ):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _split_into_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        ranges = byte_ranges(row["context"], range_bytes)
        rows = (
            row
            | {
                "part": part,
                "parts": len(ranges),
                "context": context,
                "start": start,
                "end": end,
            }
            for part, (context, start, end) in enumerate(ranges)
        )
        yield from _to_record_batches(rows, "context", _RANGES)


def _align_ranges(
    tokenizers: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_size(
        iter_rows(batches),
        lambda row: len(row["context"]) + _ROW_BYTES,
        _BYTES_PER_STEP,
    ):
        fragments = tokenizers.get().fragments(
            *([row[name] for row in batch] for name in ("context", "start", "end"))
        )
        yield pa.RecordBatch.from_pylist(
            list(map(_to_row, batch, fragments)), _FRAGMENTS
        )
    pa.default_memory_pool().release_unused()


def _compose(fan_in: int, children: pa.Table) -> pa.Table:
    rows = children.sort_by("part").to_pylist()
    parent_row = rows[0] | {
        "part": rows[0]["parent"],
        "parts": -(-rows[0]["parts"] // fan_in),
    }
    return pa.Table.from_pylist(
        [_to_row(parent_row, sum(map(_fragment_from_row, rows), EMPTY))], _FRAGMENTS
    )


def _to_row(place: dict, fragment: Fragment) -> dict:
    if place["parts"] == 1:
        closed = (TEXT_START + fragment).closed
        a_sizes, b_sizes = side_sizes(closed)
        return place | dict(
            zip(_SIZES, (a_sizes.sum(), b_sizes.sum(), len(a_sizes))),
            closed=compress_int32(closed),
        )
    tokens = {name: getattr(fragment, name) for name in _OPEN_AND_CLOSED}
    compressed = {
        name: None if codes is None else compress_int32(codes)
        for name, codes in tokens.items()
    }
    return place | compressed | {"faithful": fragment.faithful}


def _fragment_from_row(row: dict) -> Fragment:
    return Fragment(
        *(row[name] and decompress_int32(row[name]) for name in _OPEN_AND_CLOSED),
        row["faithful"],
    )


def _list_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    link_chunks = (
        (np.full(len(links), row[DOCUMENT]), a_ids, b_ids, links)
        for row in iter_rows(batches)
        for a_ids, b_ids, links in count_links(decompress_int32(row["closed"]))
    )
    for batch in batch_by_size(
        link_chunks, lambda columns: len(columns[0]), _LINKS_PER_BATCH
    ):
        yield pa.record_batch(list(map(np.concatenate, zip(*batch))), _LINKS)


def _render_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def render_rows() -> Iterator[dict]:
        id_strings = np.array([], bytes)
        for row in iter_rows(batches):
            closed = decompress_int32(row["closed"])
            ids, sides = closed >> 1, closed & 1
            if 3 * (max_id := int(ids.max(initial=0))) >= len(id_strings):
                id_range = range(1 << max_id.bit_length())
                id_strings = np.array(
                    [
                        b"%d%c" % (token_id, sep)
                        for token_id in id_range
                        for sep in b";,|"
                    ]
                )
            # The separator after an id depends on the next token's side: ";" for B to A, "," if same, "|" for A to B.
            padded = id_strings.take(3 * ids + np.roll(sides, -1) - sides + 1)
            yield row | {"groups": padded.tobytes().translate(None, b"\x00")[:-1]}

    return _to_record_batches(render_rows(), "groups", _SPELLED)
