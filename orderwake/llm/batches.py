"""Arrow batches as numpy arrays, for the code that runs inside tasks.

Ragged data is a flat array plus ``bounds``: row ``i`` owns the elements from ``bounds[i]`` up to ``bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Kernels make several arrays of eight bytes per byte of text. At this size they stay in the processor's cache.
SLICE_BYTES = 1 << 18

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """A text as every operator sees it: null is empty, and malformed UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: Column | str, start_task: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel to whole texts, a slice of rows at a time. ``start_task`` makes the kernel once per task."""

    def over_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = start_task()
        for texts in batches:
            for rows in iter_batch_slices(texts):
                yield kernel(texts[rows])

    return arrow_udf(over_texts, result_type)(sanitize_text(text))


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of rows that hold about ``SLICE_BYTES`` each. No row is ever cut."""
    return iter_row_slices(buffers(values)[1], SLICE_BYTES)


def iter_row_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive ranges of ragged rows that hold about ``size`` elements each."""
    firsts = np.flatnonzero(changes(bounds[:-1] // size))
    return (
        slice(first, end)
        for first, end in pairwise([*firsts.tolist(), len(bounds) - 1])
    )


def buffers(values: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The contents of a string or binary array as ragged data, without a copy."""
    _, offsets, data = values.buffers()
    width = np.dtype(
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(
        offsets, width, len(values) + 1, values.offset * width.itemsize
    ).astype(np.int64)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def blobs(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Ragged data as a binary array: the reverse of ``buffers``."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def lists(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Ragged data as a list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def flatten_list_array(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A list array as ragged data; a null list is empty."""
    return values.flatten(), lengths_to_offsets(
        values.value_lengths().fill_null(0).to_numpy()
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """A struct array of the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows that have these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the row that owns it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_true_per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row, how many of its elements are set."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each element starts a run of equal ones."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for large integer arrays this is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[changes(ordered)]


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text begins a character."""
    return (data & 0xC0) != 0x80
