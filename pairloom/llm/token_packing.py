"""Tokenize a corpus into bit-packed files for a training data loader, and read them back as a DataFrame."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.llm.ranges import with_prefix_sums
from pairloom.llm.tasks import (
    WorkerSingleton,
    TaskOutput,
    read_manifest,
    iter_rows,
    slice_by_size,
    task_output,
)
from pairloom.llm.text import DOC_ID, TEXT, document_key, text_or_empty
from pairloom.llm.token_files import TokenFile, TokenFileWriter
from pairloom.llm.tokenizing import PieceEncoder
from pairloom.sources.task_files import open_file
from pairloom.workspace import materialize

_WRITTEN = "file string, documents long, tokens long"
_TEXT_BYTES_PER_STEP = 2 << 20
_IDS_PER_STEP = 1 << 21


def write_packed_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    parse_special: bool = False,
    block_size: int = 1 << 16,
    tokens_per_file: int = 1 << 29,
) -> None:
    """Tokenize every text, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    The folder contains files in the ``token_files`` format, with names that sort in the same order, and a manifest of
    each file's counts and ``start`` offset. Files roll over shortly after ``tokens_per_file`` tokens, always at a
    document boundary. ``tokenizer_file`` is read on the driver, so executors do not need a copy. Special-token strings
    in a text are encoded as special tokens only if ``parse_special`` is set.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort last, and ties are broken by text
    hash. Malformed UTF-8 is replaced with U+FFFD, and other columns are ignored. Empty input produces no token files.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = max(PieceEncoder(definition).largest_id, end_id, 1).bit_length()
    encoder = WorkerSingleton(spark, PieceEncoder, definition, parse_special)
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    sorted_docs = documents.select(
        document_key().alias("key"), text.alias(TEXT)
    ).orderBy("key")
    with task_output(spark, path) as output:
        packer = _TokenPacker(
            output, encoder, end_id, bits, block_size, tokens_per_file
        )
        files = materialize(
            sorted_docs.select(f"key.{DOC_ID}", TEXT).mapInArrow(
                packer.write_range, _WRITTEN
            )
        )
        output.commit(with_prefix_sums(files, ["file"], {"start": F.col("tokens")}))


def read_packed_tokens(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    files = read_manifest(spark, path, f"{_WRITTEN}, start long")
    schema = f"{DOC_ID} long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return files.mapInArrow(partial(_read_files, as_bytes), schema)


@dataclass(frozen=True)
class _TokenPacker:
    output: TaskOutput
    encoder: WorkerSingleton
    end_id: int
    bits: int
    block_size: int
    tokens_per_file: int

    def write_range(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in slice_by_size(
                batch, pc.binary_length(batch[TEXT]), _TEXT_BYTES_PER_STEP
            )
        )
        for file_index, first_chunk in enumerate(chunks):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}.bin"
            )
            with self.output.create(file_name) as stream:
                writer = TokenFileWriter(stream, self.bits, self.block_size)
                for chunk in chain([first_chunk], chunks):
                    ids, ends = self.encoder.get().encode(chunk[TEXT].to_pylist())
                    writer.append(
                        chunk[DOC_ID],
                        np.insert(ids, ends, self.end_id),
                        ends + np.arange(1, len(ends) + 1),
                    )
                    if writer.tokens >= self.tokens_per_file:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "documents": [writer.documents],
                    "tokens": [writer.tokens],
                }
            )


def _read_files(
    as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in iter_rows(batches):
        with open_file(entry["uri"]) as source:
            file = TokenFile(source)
            if (len(file), file.tokens) != (entry["documents"], entry["tokens"]):
                raise ValueError(f"{entry['uri']} does not match its manifest")
            index = pa.record_batch(
                {DOC_ID: file.doc_ids, "start": file.starts, "end": file.ends}
            )
            for chunk in slice_by_size(index, file.ends - file.starts, _IDS_PER_STEP):
                starts, ends = np.asarray(chunk["start"]), np.asarray(chunk["end"])
                ids = _id_column(
                    file.read(starts[0], ends[-1]),
                    np.append(starts, ends[-1]) - starts[0],
                    as_bytes,
                )
                columns = [chunk[DOC_ID], starts + entry["start"], ends - starts, ids]
                yield pa.record_batch(
                    columns, names=[DOC_ID, "start", "n_tokens", "ids"]
                )


def _id_column(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    offsets = offsets.astype(np.int32)
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
