"""Run vectorised Python functions over text in size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from serieslake.llm.arrays import lengths_to_offsets, find_run_starts

# Intermediate arrays are tens of times larger than the text and should fit in the CPU cache.
MAX_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in one contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``byte_class`` (see ``build_byte_class``)."""
        return np.frombuffer(self.data.translate(byte_class), bool)

    def ascii_lower(self) -> "Texts":
        return Texts(self.data.lower(), self.bounds)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def build_byte_class(members: Iterable[int]) -> bytes:
    """Build a byte membership lookup table for ``Texts.flags``."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


def slices(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice exceeds ``limit`` bytes by at most one row."""
    for batch in batches:
        row_sizes = sum(map(_row_byte_sizes, batch.columns))
        boundaries = [
            *find_run_starts(lengths_to_offsets(row_sizes)[:-1] // limit),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    limit: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. It must return columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slices(batches, limit):
            yield pa.record_batch(list(func(batch_slice)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _row_byte_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.full(len(column), 8)
    if pa.types.is_list(column.type):
        return 4 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
