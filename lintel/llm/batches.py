"""Helpers for processing Arrow batches within a task, using size-bounded slices and caches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lintel.session import set_conf_if_unset

# Spark's default limit is 64 MiB, and the JVM and the Python worker each hold several copies of a batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2 * 2**20
CACHE_MAX_BYTES = 96 * 2**20
CACHE_ENTRY_BYTES = 120

Kernel = Callable[[pa.Array], pa.Array]


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices of about ``size`` bytes or elements, without splitting any value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    lengths = lengths.fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def mapped(
    column: Column, return_type: str, kernel_factory: Callable[[], Kernel]
) -> Column:
    """Apply an array-to-array kernel to a column as an Arrow UDF. It is created once per task and called per slice."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for row_slice in iter_slices(batch):
                yield kernel(batch[row_slice])
        pa.default_memory_pool().release_unused()

    set_conf_if_unset(SparkSession.active(), BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return F.arrow_udf(apply_kernel, return_type)(column)


def to_python_objects(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))]).astype(
        np.int32
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the raw bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class BoundedCache:
    """A cache of a function's results for recurring words. It is cleared whenever it exceeds its memory limit.

    The function must not reference the cache's owner: a reference cycle would keep the cache alive after its task.
    """

    def __init__(self, compute: Callable[[list], Iterable]):
        self._compute = compute
        self._known = {}
        self._bytes = 0

    def __call__(self, words: Sequence) -> list:
        if self._bytes > CACHE_MAX_BYTES:
            self._known, self._bytes = {}, 0
        if misses := list(set(words).difference(self._known)):
            self._known.update(zip(misses, self._compute(misses), strict=True))
            self._bytes += 3 * sum(map(len, misses)) + CACHE_ENTRY_BYTES * len(misses)
        return list(map(self._known.__getitem__, words))
