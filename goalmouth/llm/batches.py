"""Helpers for tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20


def slice_batches(batches: Batches, column: str) -> Batches:
    """Split batches into slices with a few megabytes of a string or list column, since Spark sizes them by rows."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            row_bytes = (
                pc.list_value_length(values).to_numpy()
                * values.type.value_type.byte_width
            )
        else:
            row_bytes = pc.binary_length(values).to_numpy()
        byte_offsets = np.cumsum(row_bytes, dtype=np.int64) - row_bytes
        starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def unpack_binary_array(
    values: pa.Array, dtype: np.dtype = np.dtype(np.uint8)
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat `dtype` view of a string or binary array, and the row offsets into that view."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :][
        : len(values) + 1
    ]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // dtype.itemsize


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data and row offsets without copying the data. Inverts `unpack_binary_array`."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_indices(values: pa.Array, lookup: pa.Array) -> np.ndarray:
    """Return the index of each of the distinct `values` in the longer array `lookup`, or -1 if it is missing."""
    matches = pc.index_in(lookup, value_set=values).fill_null(-1).to_numpy()
    indices = np.full(len(values), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples, converting a few megabytes at a time."""
    for batch in batches:
        rows_per_slice = max(len(batch) * SLICE_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), rows_per_slice):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, rows_per_slice).columns
                )
            )


def _rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    def to_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)

    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            len(value) if isinstance(value, (bytes, str, list)) else 64 for value in row
        )
        if buffer_bytes >= SLICE_BYTES:
            yield to_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield to_batch(buffer)


def map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Stream each partition's rows, as tuples, through the generator function `func`.

    Rows are transferred in Arrow batches, and only a few megabytes are held as Python objects at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(iter_rows(batches)), arrow_schema), schema
    )
