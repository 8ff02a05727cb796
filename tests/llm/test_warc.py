"""Test WARC output with an independent parser, and its behaviour under reruns and failures."""

import gzip
import re
import zlib
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from pairloom.llm import warc_records
from pairloom.llm.tasks import task_output
from pairloom.llm.warc import WarcOptions, read_warc, write_warc
from pairloom.workspace import create_small_table
from tests.llm.corpus import generate_text

OPTIONS = WarcOptions(max_file_bytes=4000, min_shards=3)

# Synthetic pages. One URL and one payload mimic record headers to verify that neither can inject a record.
PAGES = [
    *((n, f"http://site{n % 7}.test/{n}", generate_text(n, 150)) for n in range(30)),
    *((n, "http://copy.test/", "é" * 500) for n in (40, 42, 41, 42, None)),
    *((n, "http://small.test/", "s" * 999) for n in (50, 51)),
    (60, "http://odd.test/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n"),
    (61, None, None),
    (62, "http://large.test/", generate_text("large", 5000)),
]


def make_pages(spark, rows):
    return create_small_table(spark, rows, "page_id long, url string, html string")


def members(path):
    """Yield the WARC headers and content block of each gzip member."""
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        raw_headers, _, block = decompressor.decompress(remaining).partition(
            b"\r\n\r\n"
        )
        remaining = decompressor.unused_data
        version, *lines = raw_headers.decode().split("\r\n")
        assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
        yield dict(line.split(": ", 1) for line in lines), block[:-4]


def read_archives(folder):
    return {path.name: path.read_bytes() for path in folder.glob("*.warc.gz")}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "crawl"
    write_warc(make_pages(spark, PAGES), str(folder), OPTIONS)
    return folder


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    manifest = spark.read.json(f"{archive}/manifest").orderBy("file").collect()
    uris = []
    assert sorted(path.name for path in archive.iterdir()) == [
        "manifest",
        *(entry.file for entry in manifest),
    ]
    assert len(manifest) > 2 * OPTIONS.min_shards
    for entry in manifest:
        content = (archive / entry.file).read_bytes()
        warcinfo, *pages = (headers for headers, _ in members(archive / entry.file))
        assert (warcinfo["WARC-Type"], warcinfo["WARC-Filename"]) == (
            "warcinfo",
            entry.file,
        )
        assert (entry.bytes, entry.sha256, entry.records) == (
            len(content),
            sha256(content).hexdigest(),
            len(pages),
        )
        assert entry.bytes <= OPTIONS.max_file_bytes or entry.records == 1
        assert (entry.first_uri, entry.last_uri) == (
            pages[0]["WARC-Target-URI"],
            pages[-1]["WARC-Target-URI"],
        )
        uris += [page["WARC-Target-URI"] for page in pages]
    assert (
        uris[0] == "urn:page:61"
        and uris[1:] == sorted(uris[1:])
        and len(uris) == len(PAGES)
    )


def test_content_lengths_digests_and_references_are_valid(archive):
    records = [record for path in archive.glob("*.warc.gz") for record in members(path)]
    records_by_id = {
        headers["WARC-Record-ID"]: (headers, block) for headers, block in records
    }
    assert len(records_by_id) == len(records)
    assert warc_records.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    for headers, block in records:
        assert int(headers["Content-Length"]) == len(block)
        assert headers["WARC-Block-Digest"] == warc_records.digest(block)
        if headers["WARC-Type"] == "revisit":
            original_headers, original_block = records_by_id[headers["WARC-Refers-To"]]
            assert original_headers["WARC-Type"] == "response" and block.endswith(
                b"\r\n\r\n"
            )
            assert headers["WARC-Payload-Digest"] == warc_records.digest(
                original_block.partition(b"\r\n\r\n")[2]
            )


def test_pages_round_trip_and_only_large_duplicates_become_revisits(spark, archive):
    rows = read_warc(spark, str(archive)).collect()
    revisits = [
        (row.page_id, row.refers_to, row.payload_bytes)
        for row in rows
        if row.record_type == "revisit"
    ]
    assert len(revisits) == 4 and set(revisits) == {
        (page_id, 42, 1000) for page_id in (40, 41, 42, None)
    }
    payloads = {
        row.page_id: bytes(row.payload).decode()
        for row in rows
        if row.record_type == "response"
    }
    assert payloads == {
        page_id: html or ""
        for page_id, _, html in PAGES
        if page_id not in (40, 41, None)
    }


def test_output_bytes_are_independent_of_row_order_and_partitioning(
    spark, like_a_cluster, archive, tmp_path
):
    write_warc(
        make_pages(spark, PAGES[::-1]).repartition(5), f"{tmp_path}/again", OPTIONS
    )
    assert read_archives(tmp_path / "again") == read_archives(archive)
    with pytest.raises(FileExistsError):
        write_warc(make_pages(spark, PAGES), f"{tmp_path}/again", OPTIONS)

    # Deliberately corrupt the payload.
    corrupt_file = max((tmp_path / "again").glob("*.warc.gz"))
    corrupt_file.write_bytes(
        gzip.compress(
            re.sub(b"200 OK", b"200 KO", gzip.decompress(corrupt_file.read_bytes()))
        )
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, f"{tmp_path}/again").collect()


def test_failed_and_duplicate_task_attempts_leave_one_complete_file(spark, tmp_path):
    with task_output(spark, f"{tmp_path}/out") as output:
        with pytest.raises(ConnectionError), output.create("part") as stream:
            stream.write(b"hal")
            raise ConnectionError
        assert not Path(tmp_path, "out").exists()
        for _ in range(2):
            with output.create("part") as stream:
                stream.write(b"whole")
    assert {
        path.name: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    } == {"part": b"whole"}


def test_failed_job_commits_no_output(spark, tmp_path):
    with pytest.raises(Exception, match="compression level"):
        write_warc(
            make_pages(spark, PAGES[:2]),
            f"{tmp_path}/out",
            WarcOptions(min_shards=1, compression_level=99),
        )
    assert not Path(tmp_path, "out").exists()
