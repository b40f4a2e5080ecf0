"""Surrogate key and row number generation without a single-partition bottleneck."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.sources.scratch import materialize

_IDS_PER_BLOCK = 2**12

# Far more tasks than Spark can run in one stage.
_MAX_TASKS = 2**24


def index_in_partition() -> Column:
    """Return the zero-based row index within each partition."""
    # Spark stores the row index in the lower 33 bits.
    return monotonically_increasing_id() % 2**33


def with_surrogate_keys(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a unique, non-consecutive ``id`` greater than every id in ``stored``.

    Blocks of ids are assigned to tasks round-robin, similar to a cached database sequence, so no
    shuffle or count is needed. Write the result immediately: the assignment is nondeterministic
    until a task attempt commits its file.
    """
    block_expr = f"_index div {_IDS_PER_BLOCK} * {_MAX_TASKS} + _task"
    id_offset = expr(
        f"({block_expr}) * {_IDS_PER_BLOCK} + _index % {_IDS_PER_BLOCK} + 1"
    )
    max_id = stored.selectExpr("greatest(max(id), 0)").scalar()
    return (
        _with_partition_position(df)
        .withColumn("id", max_id + id_offset)
        .drop("_task", "_index")
    )


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame as ``output_col``."""
    # Sorting samples its range bounds, so materialize the positions before two plan branches use them.
    indexed_df = materialize(_with_partition_position(df))
    # One row per partition.
    offsets_df = (
        indexed_df.groupBy("_task")
        .count()
        .selectExpr("_task", "sum(count) OVER (ORDER BY _task) - count AS _offset")
    )
    return (
        indexed_df.join(broadcast(offsets_df), "_task")
        .withColumn(output_col, expr("_offset + _index + 1"))
        .drop("_task", "_index", "_offset")
    )


def _with_partition_position(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"_task": spark_partition_id(), "_index": index_in_partition()}
    )
