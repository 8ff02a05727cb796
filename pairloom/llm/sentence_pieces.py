"""Encode a corpus with a SentencePiece model via a lookup table of its distinct words, and decode ids back to text.

Segmentation is the expensive step, and a corpus has far fewer distinct words than total words. Each distinct word
with its boundary marker, or *chunk*, is therefore segmented once per job:

1. *Split.* Each block of documents is dictionary-encoded into a *layout*, which maps every position to one of the
   block's distinct chunks, plus one request per hash bucket of those chunks.
2. *Segment.* Each bucket looks up the requested chunks in its partition of the chunk table and responds with ids.
3. *Join.* Each block collects its responses and reassembles the ids by position.

Only compressed layouts and each block's distinct chunks are shuffled, never the full text. A block requests each
chunk once, so frequent words do not become hot keys.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh32_intdigest

from pairloom.llm.blobs import compress_int32, decompress_int32
from pairloom.llm.chunks import ChunkedTexts, concat_chunk_ids
from pairloom.llm.piece_model import PieceModel
from pairloom.llm.tasks import WorkerSingleton, batch_by_size, iter_rows
from pairloom.llm.text import DOC_ID, TEXT, utf8_bytes
from pairloom.workspace import task_count

# Bytes of text per block, and bytes of corpus per bucket of the chunk table.
BLOCK_BYTES = 16 << 20
BUCKET_BYTES = 16 << 20
# Vocabulary grows much more slowly than the corpus; with more buckets, a request would contain only a word or two.
MAX_BUCKETS = 32_768
# To bound task memory, a bucket's cache is cleared above this size. Evicted chunks are segmented again if they recur.
MAX_BUCKET_CHUNKS = 2_000_000

_BYTES_PER_STEP = 1 << 20
_ROW_BYTES = 64
# Sentinels: this byte never appears in normalised text, and no piece has this id.
_END_OF_CHUNK = b"\xff"
_END_OF_IDS = -1

# Shared schema for layouts, requests and responses. Bucket addresses start at 0 and block addresses are negative.
# Only layouts populate the last three columns.
_MESSAGE = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "payload": pa.binary(),
        "chunk_buckets": pa.binary(),
        "text_ends": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


def encode_pieces(
    documents: DataFrame, model_file: str | Path, round_trip: bool = False
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and ``ids``, matching SentencePiece's ``encode`` on the full text.

    No BOS or EOS id is added, and sampling is disabled. ``model_file`` is read on the driver, so executors do not need
    a copy. If the model's pieces can span words, the lookup table stores distinct whole texts instead. ``round_trip``
    adds the ``text`` that ``decode_pieces`` would produce, without a second Python worker per task.

    Null or empty text produces no ids. Duplicate rows and rows with a null id are preserved, malformed UTF-8 is read as
    U+FFFD, other columns are ignored, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    message_schema = from_arrow_schema(_MESSAGE)
    model = WorkerSingleton(spark, PieceModel, Path(model_file).read_bytes())
    texts = documents.select(F.col(DOC_ID).cast("long"), utf8_bytes()).toDF(
        DOC_ID, TEXT
    )
    total_bytes = texts.agg(F.sum(F.length(TEXT))).first()[0] or 0
    num_tasks = task_count(spark, total_bytes, BLOCK_BYTES)
    num_buckets = min(
        max(num_tasks, math.ceil(total_bytes / BUCKET_BYTES)), MAX_BUCKETS
    )

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(_answer_bucket(model, iter_rows(batches)))

    def assemble_block(layout: pa.Table, responses: pa.Table) -> pa.Table:
        encoded = _join_block(
            *layout.to_pylist(), responses.sort_by("sender")["payload"].to_pylist()
        )
        return (
            encoded.append_column(TEXT, _decode(model, encoded["ids"]))
            if round_trip
            else encoded
        )

    # Sort so that a retried task produces identical blocks, which still match the responses to its first attempt.
    messages_df = texts.sortWithinPartitions(DOC_ID, TEXT).mapInArrow(
        partial(_split_blocks, model, num_buckets), message_schema
    )
    shuffled_df = messages_df.repartition(num_tasks, "address")
    # Spark cannot push a predicate on the partition id below the exchange, so both branches reuse the same shuffle.
    is_layout = F.col("address") < F.least(F.spark_partition_id(), F.lit(0))
    responses_df = (
        shuffled_df.where(~is_layout)
        .groupBy("address")
        .applyInArrow(handle_requests, message_schema)
        .repartition(num_tasks, "address")
    )
    blocks = (
        shuffled_df.where(is_layout)
        .groupBy("address")
        .cogroup(responses_df.groupBy("address"))
    )
    return blocks.applyInArrow(
        assemble_block,
        f"{DOC_ID} long, ids array<int>" + (f", {TEXT} string" if round_trip else ""),
    )


def decode_pieces(rows: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into ``text`` with SentencePiece's ``decode``. Other columns pass through.

    Null ``ids`` produce null text, and null elements are skipped. An out-of-vocabulary id fails the job.
    """
    model = WorkerSingleton(
        rows.sparkSession, PieceModel, Path(model_file).read_bytes()
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(model, id_lists)

    return rows.withColumn(TEXT, decode("ids"))


def _decode(model: WorkerSingleton, id_lists: pa.Array | pa.ChunkedArray) -> pa.Array:
    texts = (
        model.get().decode(np.asarray(ids.values.drop_null())) if ids.is_valid else None
        for ids in id_lists
    )
    return pa.array(texts, pa.string(), size=len(id_lists))


def _to_record_batches(messages: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    for rows in batch_by_size(
        messages, lambda message: len(message["payload"]) + _ROW_BYTES, _BYTES_PER_STEP
    ):
        yield pa.RecordBatch.from_pylist(rows, _MESSAGE)


def _split_blocks(
    model: WorkerSingleton, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = batch_by_size(
        iter_rows(batches), lambda row: len(row[TEXT]) + _ROW_BYTES, BLOCK_BYTES
    )
    for block_index, rows in enumerate(blocks, TaskContext.get().partitionId() << 32):
        yield from _to_record_batches(
            _cut_block(model.get(), buckets, -1 - block_index, rows)
        )


def _cut_block(
    model: PieceModel, buckets: int, block: int, rows: list[dict]
) -> Iterator[dict]:
    """Yield a block's layout, then one request per bucket. Each lists its chunks in order of first occurrence."""
    texts = ChunkedTexts.joined(
        map(
            model.chunks,
            batch_by_size((row[TEXT] for row in rows), len, _BYTES_PER_STEP),
        )
    )
    chunks = texts.distinct.to_numpy(zero_copy_only=False)
    chunk_buckets = np.fromiter(map(xxh32_intdigest, chunks), np.int64) % buckets
    yield {
        "address": block,
        "payload": compress_int32(texts.positions),
        "chunk_buckets": compress_int32(chunk_buckets),
        "text_ends": compress_int32(texts.text_ends),
        "doc_ids": [row[DOC_ID] for row in rows],
    }
    order = np.argsort(chunk_buckets, kind="stable")
    bucket_ids, starts = np.unique(chunk_buckets[order], return_index=True)
    for bucket, (start, end) in zip(
        bucket_ids.tolist(), pairwise([*starts, len(order)])
    ):
        request = zstandard.compress(_END_OF_CHUNK.join(chunks[order[start:end]]))
        yield {"address": bucket, "sender": block, "payload": request, "doc_ids": []}


def _answer_bucket(model: WorkerSingleton, requests: Iterator[dict]) -> Iterator[dict]:
    """Yield a response for each request to one bucket, segmenting and caching chunks on first use."""
    cache: dict[bytes, bytes] = {}
    for request in requests:
        if len(cache) > MAX_BUCKET_CHUNKS:
            cache.clear()
        chunks = zstandard.decompress(request["payload"]).split(_END_OF_CHUNK)
        uncached = [chunk for chunk in chunks if chunk not in cache]
        cache.update(
            zip(
                uncached,
                (
                    np.int32([*ids, _END_OF_IDS]).tobytes()
                    for ids in model.get().segment(uncached)
                ),
            )
        )
        payload = zstandard.compress(b"".join([cache[chunk] for chunk in chunks]))
        yield request | {
            "address": request["sender"],
            "sender": request["address"],
            "payload": payload,
        }


def _join_block(layout: dict, responses: list[bytes]) -> pa.Table:
    flat_ids = np.frombuffer(b"".join(map(zstandard.decompress, responses)), np.int32)
    ends = np.flatnonzero(flat_ids == _END_OF_IDS)
    chunk_ids = pa.ListArray.from_arrays(
        np.int32(np.r_[0, ends - np.arange(len(ends))]), np.delete(flat_ids, ends)
    )

    # Responses are ordered by bucket, then by the chunk's index within the block.
    response_index = np.int32(
        np.argsort(np.argsort(decompress_int32(layout["chunk_buckets"]), kind="stable"))
    )
    positions = response_index[decompress_int32(layout["payload"])]
    text_ends = decompress_int32(layout["text_ends"])
    ids, id_ends = concat_chunk_ids(chunk_ids, positions, text_ends)
    doc_ids = pa.array(layout["doc_ids"], pa.int64())
    return pa.table(
        {
            DOC_ID: doc_ids,
            "ids": pa.ListArray.from_arrays(np.int32(np.r_[0, id_ends]), ids),
        }
    )
