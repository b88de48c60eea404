"""Helpers for running vectorised Python over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.session import ship_library

# Intermediate arrays are many times larger than their input, so cap what a task processes at once.
MAX_SLICE_BYTES = 6 * 1024**2

Batches = Iterator[pa.RecordBatch]


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, quoted to handle special characters."""
    return [
        F.col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory to the OS. Allocators otherwise retain earlier tasks' peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def derive_columns(
    df: DataFrame,
    source: Column | str,
    fields_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``fields_ddl`` by applying ``compute`` to slices of ``source``.

    Unlike a scalar UDF, which the optimizer inlines into every expression that uses it, this runs
    once per row. Columns named in ``drop`` are excluded from the output.
    """
    derived_schema = StructType.fromDDL(fields_ddl)
    passthrough = columns_except(df, *derived_schema.names, *drop)
    schema = StructType(df.select(*passthrough).schema.fields + derived_schema.fields)
    input_df = df.select(*passthrough, source)

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            *columns, values = batch.columns
            yield pa.RecordBatch.from_arrays([*columns, *compute(values)], schema.names)

    return map_batches(
        input_df.toDF(*(f"c{i}" for i in range(len(passthrough) + 1))),
        process_partition,
        schema,
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches until each fits in ``MAX_SLICE_BYTES`` or holds a single oversized row."""
    for batch in batches:
        if batch.nbytes > MAX_SLICE_BYTES and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array, treating nulls as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``data``, split at the given element offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
