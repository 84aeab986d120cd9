"""Helpers for applying NumPy and Arrow functions to a column in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.session import get_unset_defaults
from shelfpulse.shipping import ship_package

SLICE_SIZE = 2**19
# Fixed overhead added to each row's size, so that slices of empty strings are also bounded.
ROW_SIZE = 512
# Arrow batches of documents reach Spark's 64 MB limit, and each task holds several off-heap copies of a batch.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class Ragged(NamedTuple):
    """Ragged array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls(
            pc.list_flatten(lists).to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_count(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.row_count), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sums(self, dtype: type) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(self.row_count, dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for row in Ragged(values, self.offsets).rows():
            row.sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first_occurrence[:-1])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return a binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), self.row_count, [None, offsets, pa.py_buffer(self.values)]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Return a binary array holding the raw bytes of each matrix row."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_size`` text bytes or list elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_func(values).fill_null(0).to_numpy() + np.int64(ROW_SIZE)
    )
    starts = np.flatnonzero(
        np.diff(cumulative_sizes // slice_size, prepend=-1)
    ).tolist()
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to its input one slice at a time.

    ``func`` is broadcast along with any model bound to it. Each Python worker deserializes it once and
    reuses it, including its caches, across tasks. ``BATCH_DEFAULTS`` is applied if the session has no Arrow
    batch size configured; this does not affect results.
    """
    for key, value in get_unset_defaults(spark, BATCH_DEFAULTS).items():
        spark.conf.set(key, value)
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, iter_slices(batch, slice_size))

    return F.arrow_udf(apply_to_slices, return_type)


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
