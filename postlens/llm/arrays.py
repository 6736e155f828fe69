"""Numpy arrays in binary columns, and runs of indexes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(numbers: np.ndarray, level: int = 1) -> bytes:
    """Numbers as compressed bytes: all lowest bytes first, then all second ones, and so on.

    A higher ``level`` takes longer and gives less to ship.
    """
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(planes, asbytes=True)


def unpacked(data: bytes, kind: type = np.uint32) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
