"""Bucketed Parquet datasets, which Spark can join on the bucket key without a shuffle.

Spark only supports bucketing for catalog tables, so a directory is temporarily registered as an
external table to write or open it. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.tables import Table, to_ddl


def get_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at Spark's maximum number of buckets."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(get_shuffle_partitions(spark), max_buckets)


def write_bucketed(df: DataFrame, table: Table, path: str, num_buckets: int) -> None:
    """Write a new bucketed dataset. Repartition by key first, or each task writes every bucket."""
    writer = (
        df.write.format("parquet")
        .option("path", path)
        .bucketBy(num_buckets, *table.key)
    )
    if table.sorted_by:
        writer = writer.sortBy(table.sorted_by)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, table: Table, path: str, num_buckets: int
) -> DataFrame:
    """Read a dataset written by :func:`write_bucketed` with the same ``num_buckets``."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(table.stored_columns)}) USING parquet"
            f" CLUSTERED BY ({', '.join(table.key)}) INTO {num_buckets} BUCKETS LOCATION :path",
            args={"path": path},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
