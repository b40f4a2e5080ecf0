"""Run Python functions in Spark tasks on size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

_RESULT_BATCH_SIZE = 1024
_SLICE_BYTES = 1 << 22


def map_slices(
    df: DataFrame,
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to lists of rows of about ``slice_bytes`` and return its output rows.

    Python objects use several times more memory than their Arrow representation, so only one
    slice of a batch is deserialized at a time.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_slices(batches, slice_bytes):
            yield from _to_record_batches(func(rows), arrow_schema, _RESULT_BATCH_SIZE)

    return df.mapInArrow(process_batches, schema)


def map_partition_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_size: int = _RESULT_BATCH_SIZE,
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, buffering ``batch_size`` output rows."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(chain.from_iterable(_iter_slices(batches, _SLICE_BYTES)))
        return _to_record_batches(results, arrow_schema, batch_size)

    return df.mapInArrow(process_batches, schema)


def _iter_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[list[tuple]]:
    for batch in batches:
        step = max(1, batch.num_rows * slice_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield list(
                zip(
                    *(column.to_pylist() for column in batch.slice(start, step).columns)
                )
            )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch_rows := list(islice(rows, batch_size)):
        arrays = [
            pa.array(*values_and_type)
            for values_and_type in zip(zip(*batch_rows), schema.types)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
