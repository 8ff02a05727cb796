"""A bit-packed file format for token ids that uses only as many bits per id as the vocabulary requires.

All numbers are little-endian. A file contains these sections, in order::

    blocks          ``block_size`` ids each (the last may be shorter), ``bits`` bits per id, least significant bit first
    block offsets   uint64: the start byte offset of each block, followed by the end offset of the last
    document ends   uint64: the cumulative token count at the end of each document
    document ids    int64, followed by a null mask with one byte per document (1 if its id is null)
    trailer         bits, block_size (uint32), token count, document count (uint64), and the magic bytes
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import pyarrow as pa

MAGIC = b"PACKTOK1"
_TRAILER_FORMAT = "<IIQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)

# Eight ids always fill a whole number of bytes, so the n-th id has the same bit offset in every group of eight.
_LANES = 8


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(
            f"the ids do not fit in {bits} bits, or that is not between 1 and 32"
        )
    groups = np.pad(ids, (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    n_groups = -(-count // _LANES)
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, _LANES), "<u4")
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, byte_offset, bits) >> shift
            & (1 << bits) - 1
        )
    return ids.ravel()[:count]


class TokenFileWriter:
    """Appends documents to a stream, buffering less than one block of ids plus 17 bytes per document."""

    def __init__(self, stream: BinaryIO, bits: int, block_size: int):
        if block_size < _LANES or block_size % _LANES:
            raise ValueError(f"the block size must be a positive multiple of {_LANES}")
        self._stream = stream
        self._bits = bits
        self._block_size = block_size
        self._waiting = np.empty(0, np.uint32)
        self._offsets = array("Q", [0])
        self._ends = bytearray()
        self._doc_ids = bytearray()
        self._unnamed = bytearray()
        self.tokens = self.documents = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        """Append documents, given their concatenated token ``ids`` and each document's end offset in ``ends``."""
        self._ends += (ends + self.tokens).astype("<u8").tobytes()
        self._doc_ids += np.asarray(doc_ids.fill_null(0), "<i8").tobytes()
        self._unnamed += np.asarray(doc_ids.is_null()).tobytes()
        self.tokens, self.documents = self.tokens + len(ids), self.documents + len(ends)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_size:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        trailer = struct.pack(
            _TRAILER_FORMAT,
            self._bits,
            self._block_size,
            self.tokens,
            self.documents,
            MAGIC,
        )
        for section in (
            np.asarray(self._offsets, "<u8").tobytes(),
            self._ends,
            self._doc_ids,
            self._unnamed,
            trailer,
        ):
            self._stream.write(section)

    def _write_block(self) -> None:
        block, self._waiting = (
            self._waiting[: self._block_size],
            self._waiting[self._block_size :],
        )
        self._offsets.append(
            self._offsets[-1] + self._stream.write(pack_ids(block, self._bits))
        )


class TokenFile:
    """A random-access reader. ``file[n]`` returns the n-th document, and ``read`` returns any range of token ids."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER_BYTES
        trailer = (
            source.read_at(_TRAILER_BYTES, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        self.bits, self.block_size, self.tokens, n_documents, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )

        n_offsets = -(-self.tokens // self.block_size) + 1
        index_size = 8 * n_offsets + 17 * n_documents
        index = source.read_at(index_size, trailer_offset - index_size)
        index_values = np.frombuffer(index, "<i8", n_offsets + 2 * n_documents)
        self._offsets, self.ends, doc_ids = np.split(
            index_values, [n_offsets, n_offsets + n_documents]
        )
        self.starts = np.concatenate([[0], self.ends])[:-1]
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=index_values.nbytes)
        )

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self.read(self.starts[doc_index], self.ends[doc_index])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.tokens:
            raise IndexError(
                f"{start}:{end} is not within the file's {self.tokens} ids"
            )
        start_block = start // self.block_size
        end_block = -(-end // self.block_size)
        packed = self._source.read_at(
            self._offsets[end_block] - self._offsets[start_block],
            self._offsets[start_block],
        )
        token_offset = start_block * self.block_size
        return unpack_ids(packed, self.bits, int(end - token_offset))[
            start - token_offset :
        ]
