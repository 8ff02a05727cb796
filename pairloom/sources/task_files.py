"""Direct file I/O from Python tasks, on mounted disks, HDFS, S3 or any other file system that Arrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def exists(uri: str) -> bool:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).is_file


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str, drafts: str) -> Iterator[pa.NativeFile]:
    """Write a temporary file in the staging directory ``drafts``, then rename it to ``uri``. The last writer wins."""
    filesystem, temp_path = _resolve_filesystem(f"{drafts}/{uuid.uuid4().hex}.open")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, _resolve_filesystem(uri)[1])


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which isn't percent-encoded and may use s3a or s3n."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@") if ":/" in uri else uri
    )
