"""Serialize integer arrays as compressed blobs, which Spark shuffles and stores without per-element overhead."""

import numpy as np
import zstandard
from numpy.typing import ArrayLike

_INT32_DTYPE = np.dtype("<i4")


def compress_int32(values: ArrayLike) -> bytes:
    """Compress 32-bit integers. Bytes are first grouped by significance (byte shuffle), as high bytes rarely vary."""
    values = np.asarray(values, _INT32_DTYPE)
    return zstandard.compress(
        b"".join((values >> shift).astype(np.uint8) for shift in range(0, 32, 8)), 1
    )


def decompress_int32(blob: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(
        _INT32_DTYPE.itemsize, -1
    )
    return np.column_stack(byte_planes).view(_INT32_DTYPE).ravel()
