"""Half-open ranges of words, bytes or characters within one text, for the scanners that run inside tasks."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

SPANS_DDL = "array<struct<start: int, end: int>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The byte offsets at which the words of ``text.split()`` start and end."""
    edges = np.flatnonzero(
        np.diff(
            _IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False, append=False
        )
    )
    return edges[::2], edges[1::2]


def merge_spans(starts: ArrayLike, ends: ArrayLike) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, separate spans that cover the same as one or more given spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.r_[True, gaps]], ends[np.r_[gaps, True]]


def to_char_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[dict[str, int]]:
    """Byte spans of UTF-8 ``text`` as spans of its characters."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    starts, ends = (
        (offsets - np.searchsorted(continuations, offsets)).tolist()
        for offsets in (starts, ends)
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]
