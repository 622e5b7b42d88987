"""Running NumPy code over Arrow batches, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
"""A task works on about this much input at once, or on one row if that is longer."""


def make_arrow_udf(
    compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that gives ``compute`` one Arrow array per argument.

    Batches are sliced by the size of the first argument, so memory doesn't depend on how many long
    rows Spark happens to put together.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for rows in slice_by_size(estimate_row_bytes(arguments[0])):
                yield compute(*(argument[rows] for argument in arguments))
        pa.default_memory_pool().release_unused()

    run.__name__ = compute.__name__.strip("_")
    return F.arrow_udf(run, returns)


def estimate_row_bytes(values: pa.Array) -> np.ndarray:
    """Roughly how large each text, list or number is."""
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    if pa.types.is_nested(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(4)
    return pc.binary_length(values).fill_null(0).to_numpy()


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of items whose sizes, without that of the last, stay under ``limit``."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    cuts = np.flatnonzero(np.diff(starts // limit)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(sizes)])
    )


def utf8_rows(texts: pa.Array) -> list[bytes]:
    """Each text's bytes, null being empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in a row, and the offsets at which each text starts and the last one ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def trailing_windows(data: bytes | np.ndarray, width: int) -> np.ndarray:
    """For each byte, the up to 8 bytes that end there as one number, the oldest byte lowest."""
    padded = b"".join((bytes(8), data))
    windows = np.ndarray((len(data),), "<u8", padded, offset=1, strides=(1,))
    return windows >> np.uint64(64 - 8 * width)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of unsigned numbers, by the SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
