"""Write web pages to sharded, byte-for-byte reproducible WARC archives, and read them back.

Pages are range-partitioned by URL into shards of equal size. One task writes each shard, rolling over to a new file
whenever the compressed size would exceed the limit. Record ids and digests are derived from the content, and nothing
depends on wall-clock time.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pairloom.llm import warc_records as records
from pairloom.llm.ranges import range_index
from pairloom.llm.tasks import TaskOutput, read_manifest, iter_rows, task_output
from pairloom.llm.text import utf8_bytes
from pairloom.operators.lookup import lookup
from pairloom.sources.task_files import open_file
from pairloom.workspace import materialize

# WARC extension headers that preserve the source table's page ids.
PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_HEADER = "WARC-Refers-To-Page-ID"

_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_uri string, last_uri string"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 500
_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class WarcOptions:
    """Sharding, deduplication and compression options for ``write_warc``.

    There are at least ``min_shards`` shards, and enough to keep each to about ``shard_bytes`` of uncompressed records.
    A file exceeds ``max_file_bytes`` only if a single record does. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated. ``date`` is used as the ``WARC-Date`` of every record.
    """

    max_file_bytes: int = 10**9
    shard_bytes: int = 4 * 10**9
    min_shards: int = 32
    min_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


def write_warc(
    pages: DataFrame, path: str, options: WarcOptions = WarcOptions()
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory with a manifest.

    When pages share a large payload, the one with the largest id becomes the ``response`` record and the rest become
    ``revisit`` records. Null ids sort lowest, ties are broken by the largest URL, and only the first of any duplicate
    rows is the response. A null ``html`` becomes an empty payload, a missing URL becomes ``urn:page:<id>``, and other
    columns are ignored. Empty input produces a manifest with no files.

    Files are written under temporary names and the directory appears only once complete, so executor failures and
    task retries leave no partial or duplicate output.
    """
    payload = utf8_bytes("html")
    page_id = F.col("page_id").cast("long")
    key = F.struct(
        utf8_bytes("url").alias("url"),
        page_id.alias("page_id"),
        F.sha1(payload).alias("sha1"),
    )
    keyed_df = pages.select(key.alias("key"), payload.alias("payload"))
    sizes_df = materialize(
        keyed_df.select("key", F.length("payload").cast("long").alias("size"))
    )

    weights_df = sizes_df.select("key", F.col("size") + _HEADER_BYTES)
    total_bytes = weights_df.agg(F.sum(weights_df[1])).first()[0] or 0
    num_shards = max(options.min_shards, math.ceil(total_bytes / options.shard_bytes))

    # Union the revisit targets as extra rows instead of joining them, so that payloads are shuffled only once.
    sharded_df = keyed_df.unionByName(
        _find_revisit_targets(sizes_df, options), allowMissingColumns=True
    )
    sharded_df = sharded_df.withColumn(
        "shard", range_index(weights_df, F.col("key"), num_shards)
    ).repartitionById(num_shards, "shard")
    key_window = Window.partitionBy("shard", "key").orderBy(F.col("original").isNull())
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    revisit_cols = {
        "original": F.first("original").over(running_window),
        "copy": F.count("payload").over(running_window),
    }
    annotated_df = sharded_df.withColumns(revisit_cols).dropna(subset="payload")

    with task_output(pages.sparkSession, path) as output:
        writer = _ShardWriter(output, options)
        output.commit(
            annotated_df.sortWithinPartitions("shard", "key").mapInArrow(
                writer.write_shards, _MANIFEST_SCHEMA
            )
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives listed in the directory's manifest as one row per page, verifying all digests.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the full payload. A revisit record has a null
    ``payload``, and its ``refers_to`` is the id of the page that stores the payload.
    """
    return read_manifest(spark, path, _MANIFEST_SCHEMA).mapInArrow(
        _read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisit_targets(sizes_df: DataFrame, options: WarcOptions) -> DataFrame:
    """Map each distinct page with a deduplicated payload to the key of the page that stores that payload."""
    eligible_df = sizes_df.where(F.col("size") >= options.min_revisit_bytes).select(
        "key", "key.sha1"
    )
    groups_df = eligible_df.groupBy("sha1").agg(
        F.count("*").alias("pages"), F.max(F.struct("key.page_id", "key")).alias("last")
    )
    originals_df = materialize(
        groups_df.where("pages > 1").select("sha1", F.col("last.key").alias("original"))
    )
    return (
        lookup(eligible_df, originals_df, "sha1").select("key", "original").distinct()
    )


@dataclass(frozen=True)
class _ShardWriter:
    output: TaskOutput
    options: WarcOptions

    def write_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, pages in groupby(iter_rows(batches), itemgetter("shard")):
            encoded_records = (
                (_target_uri(page["key"]), self._page_record(page)) for page in pages
            )
            yield pa.RecordBatch.from_pylist(
                list(self._roll_files(shard, encoded_records))
            )

    def _roll_files(
        self, shard: int, encoded_records: Iterator[tuple[str, bytes]]
    ) -> Iterator[dict]:
        """Write the records of one shard, and yield a manifest entry for each file."""
        uri, record = next(encoded_records)
        for filename in (
            f"pages-{shard:06d}-{file_index:05d}.warc.gz" for file_index in count()
        ):
            with self.output.create(filename) as stream:
                warcinfo = self._info_record(filename)
                size, checksum, record_count, first_uri = (
                    stream.write(warcinfo),
                    sha256(warcinfo),
                    0,
                    uri,
                )
                while record and (
                    not record_count
                    or size + len(record) <= self.options.max_file_bytes
                ):
                    size, record_count, last_uri = (
                        size + stream.write(record),
                        record_count + 1,
                        uri,
                    )
                    checksum.update(record)
                    uri, record = next(encoded_records, (None, None))
            yield {
                "file": filename,
                "records": record_count,
                "bytes": size,
                "sha256": checksum.hexdigest(),
                "first_uri": first_uri,
                "last_uri": last_uri,
            }
            if not record:
                return

    def _info_record(self, filename: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": records.make_record_id(filename, self.options.date),
            "WARC-Date": self.options.date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: pairloom\r\nformat: WARC File Format 1.1\r\n"
        return records.encode_record(headers, block, self.options.compression_level)

    def _page_record(self, page: dict) -> bytes:
        key, copy_number, original_key, payload = itemgetter(
            "key", "copy", "original", "payload"
        )(page)
        date = self.options.date
        block = _HTTP_HEADERS % len(payload)
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": records.make_record_id(*key.values(), copy_number, date),
            "WARC-Date": date,
            "WARC-Target-URI": _target_uri(key),
            PAGE_ID_HEADER: key["page_id"],
            "WARC-Payload-Digest": records.digest(payload),
            "Content-Type": "application/http; msgtype=response",
        }
        if original_key and (original_key != key or copy_number > 1):
            headers |= {
                "WARC-Type": "revisit",
                "WARC-Profile": records.REVISIT_PROFILE,
                "WARC-Refers-To": records.make_record_id(
                    *original_key.values(), 1, date
                ),
                "WARC-Refers-To-Target-URI": _target_uri(original_key),
                "WARC-Refers-To-Date": date,
                REFERS_TO_PAGE_HEADER: original_key["page_id"],
            }
        else:
            block += payload
        return records.encode_record(headers, block, self.options.compression_level)


def _target_uri(key: dict) -> str:
    return (
        records.escape_uri(key["url"])
        or f"urn:page:{'unknown' if key['page_id'] is None else key['page_id']}"
    )


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in iter_rows(batches):
        pages, batch_bytes, record_count = [], 0, 0
        with open_file(entry["uri"]) as source:
            for headers, block in records.decode_records(source):
                if headers["WARC-Type"] != "warcinfo":
                    pages.append(
                        _parse_page_record(headers, block) | {"file": entry["file"]}
                    )
                    batch_bytes, record_count = (
                        batch_bytes + len(block) + _HEADER_BYTES,
                        record_count + 1,
                    )
                if batch_bytes > _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
                    pages, batch_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['uri']} has {record_count} records, but its manifest lists {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(records.SEPARATOR)
    is_response = headers["WARC-Type"] == "response"
    if is_response and records.digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(headers[PAGE_ID_HEADER]) if PAGE_ID_HEADER in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": (
            int(headers[REFERS_TO_PAGE_HEADER])
            if REFERS_TO_PAGE_HEADER in headers
            else None
        ),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(re.search(rb"Content-Length: (\d+)", http_headers)[1])
        ),
        "payload_digest": records.digest_to_hex(headers["WARC-Payload-Digest"]),
        "payload": payload if is_response else None,
    }
