"""Array helpers for work inside tasks, on bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 12
# A pattern is compiled once per slice and needs little memory, so scans take larger ones.
SCAN_BYTES = 1 << 22
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@dataclass(frozen=True)
class Ragged:
    """Rows of unequal length, end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Cut ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, cells: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """View Arrow strings or binaries as rows of ``dtype``. A null is an empty row."""
        cells = cells.cast(pa.large_binary())
        if cells.null_count:
            cells = cells.fill_null(b"")
        _, offsets, data = cells.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(cells) + 1, 8 * cells.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of every row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray | pa.Array) -> Self:
        """The given rows, in that order."""
        return self.of_binary(self.to_binary().take(rows), self.values.dtype)

    def regroup(self, first_rows: np.ndarray) -> Self:
        """Join runs of rows; ``first_rows`` lists where each run starts, and then the end."""
        return type(self)(self.values, self.offsets[first_rows])

    def to_binary(self) -> pa.Array:
        """Each row's bytes as one Arrow cell, without a copy."""
        offsets = self.offsets.astype(np.int64, copy=False) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for every start and size, end to end."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output looks random (the SplitMix64 finaliser)."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def configure_small_batches(spark: SparkSession) -> None:
    """Have the session read texts and send them to Python in small batches, unless told otherwise.

    Spark's sizes suit short rows. A scan holds all texts of a batch in one array, and a task holds
    several copies of an Arrow batch outside the JVM's heap, which can exhaust a small executor.
    """
    for setting, size in _SMALL_BATCH_CONF.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, size)


def iter_slices(*columns: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into runs of about ``max_bytes`` and at most ``SLICE_ROWS``; cells stay whole."""
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy() for column in columns)
    sizes = np.maximum(sizes, -(-max_bytes // SLICE_ROWS)).astype(np.int64)
    run = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = [*np.flatnonzero(np.diff(run, prepend=-1)), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def sliced_udf(
    function: Callable[..., pa.Array], returns: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF over string or binary columns that gives ``function`` one slice at a time.

    Working memory then follows the slice, or the longest text, rather than Spark's batch size.
    """

    def by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in iter_slices(*columns, max_bytes=max_bytes):
                yield function(*(column[rows] for column in columns))

    by_slice.__name__ = function.__name__
    return F.arrow_udf(by_slice, returns)


def matching_rows(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """The numbers and texts of the rows in which a linear-time (RE2) pattern occurs."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()
