"""Pre-tokenize texts into chunks that no token can cross, so each distinct chunk is tokenized only once."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every batch scans the whole cache. Beyond this size, the scan costs more than re-tokenizing rare chunks.
MAX_REMEMBERED_BYTES = 16 << 20
IDS = pa.list_(pa.uint32())


class ChunkedTexts(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` chunks, the chunk index at each position, and each text's end."""

    distinct: pa.BinaryArray
    positions: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], find_boundaries: Callable[[bytes], np.ndarray]
    ) -> "ChunkedTexts":
        """Split texts into chunks. ``find_boundaries`` returns a chunk-start mask over offsets 0 to ``len(text)``."""
        data = b"".join(texts)
        byte_ends = np.cumsum([len(text) for text in texts])
        is_boundary = find_boundaries(data)
        # A boundary before a text's last byte may be caused by lookahead into the first byte of the next text.
        is_boundary[byte_ends - 1] = False
        is_boundary[0] = is_boundary[byte_ends] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            np.asarray(encoded.indices),
            np.searchsorted(offsets, byte_ends),
        )

    @classmethod
    def joined(cls, parts: Iterable["ChunkedTexts"]) -> "ChunkedTexts":
        """Concatenate one or more parts. Chunking in small batches uses less memory than chunking all texts at once."""
        parts = list(parts)
        encoded = pa.concat_arrays(
            [
                pa.DictionaryArray.from_arrays(part.positions, part.distinct)
                for part in parts
            ]
        )
        lengths = np.concatenate([np.diff(part.text_ends, prepend=0) for part in parts])
        return cls(encoded.dictionary, np.asarray(encoded.indices), np.cumsum(lengths))


def concat_chunk_ids(
    chunk_ids: pa.ListArray, positions: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the chunks at ``positions``, and each text's end offset in them."""
    ids = chunk_ids.take(positions)
    return np.asarray(ids.flatten()), np.asarray(ids.offsets)[text_ends]


class ChunkCache:
    """A per-worker cache of token ids by chunk. Only cache misses are passed to ``segment``."""

    def __init__(self, segment: Callable[[pa.BinaryArray], pa.ListArray]):
        self._segment = segment
        self._known = pa.schema({"chunk": pa.binary(), "ids": IDS}).empty_table()

    def encode(self, texts: ChunkedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's end offset in them."""
        match_indices = pc.index_in(self._known["chunk"], texts.distinct)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(texts.distinct)), hits)

        new_chunks = texts.distinct.take(misses)
        new_entries = pa.table({"chunk": new_chunks, "ids": self._segment(new_chunks)})
        ids = pa.concat_tables(
            [self._known.filter(match_indices.is_valid()), new_entries]
        )["ids"].combine_chunks()
        # Frequent chunks appear early, so a full cache stops growing instead of evicting entries.
        if self._known.nbytes < MAX_REMEMBERED_BYTES and len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        return concat_chunk_ids(
            ids,
            np.argsort(np.concatenate([hits, misses]))[texts.positions],
            texts.text_ends,
        )
