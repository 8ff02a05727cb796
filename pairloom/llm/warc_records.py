"""Encode and decode WARC 1.1 records (ISO 28500). Each record is a separate gzip member, so readers can seek to it."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
SEPARATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Characters allowed unescaped in a URI, in addition to letters, digits and "_.-~".
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def digest_to_hex(labelled_digest: str) -> str:
    return base64.b32decode(labelled_digest.removeprefix("sha1:")).hex()


def make_record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from ``key_parts``, so that rewriting an archive produces the same ids."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def escape_uri(url: bytes | str) -> str:
    """Percent-encode line breaks and other characters that are not allowed in a header."""
    return quote(url, safe=_URI_PUNCTUATION)


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and gzip a record, omitting headers set to None and adding the block digest and content length."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    return gzip.compress(
        b"".join([VERSION, header_text.encode(), SEPARATOR, block, SEPARATOR]),
        compression_level,
        mtime=0,
    )


def decode_records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record. Raises on a truncated record or a digest mismatch."""
    with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
        while version := stream.readline():
            if version != VERSION:
                raise ValueError(
                    f"expected the start of a record, found {version[:40]!r}"
                )
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(len(SEPARATOR)) != SEPARATOR
                or digest(block) != headers["WARC-Block-Digest"]
            ):
                raise ValueError(f"the record {headers['WARC-Record-ID']} is damaged")
            yield headers, block
