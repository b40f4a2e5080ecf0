"""Skew handling for keys too large for one task, such as a shared guest account or a busy day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tallyhouse.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_WRITERS_PER_PARTITION = 8


def has_hot_key(
    df: DataFrame, key_cols: Sequence[str], count_col: str | None = None
) -> Column:
    """Return a predicate on ``key_cols`` that matches the hot keys of ``df``.

    A key is hot if it would fill half a shuffle partition by itself, so there are at most twice as
    many hot keys as partitions. Detection uses sampling: rely on it for load balancing, never for
    correctness. If ``df`` is already aggregated by key, ``count_col`` names its row count column.
    """
    key_hash = f"xxhash64({', '.join(key_cols)})"
    if count_col:
        counts_df = df.selectExpr(f"{key_hash} AS key_hash", f"{count_col} AS count")
    else:
        sample_df = df.selectExpr(f"{key_hash} AS key_hash").sample(
            _SAMPLE_FRACTION, seed=0
        )
        counts_df = sample_df.groupBy("key_hash").count()
    partition_size = counts_df.agg(F.sum("count")).scalar() / get_shuffle_partitions(
        df.sparkSession
    )
    hot_keys_df = counts_df.filter(col("count") >= partition_size / 2)
    hot_hashes = [f"{row.key_hash}L" for row in hot_keys_df.collect()]
    return (
        expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else lit(False)
    )


def writer_salt() -> Column:
    """Return a salt for repartitioning rows by output partition before a partitioned write.

    The salt is derived from the input partition id. A day read from one input split becomes one
    file, while a day spanning many is written by several tasks, which AQE splits further.
    """
    return spark_partition_id() % _WRITERS_PER_PARTITION
