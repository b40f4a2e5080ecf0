"""Publish plain Parquet tables for tools that cannot read the warehouse's manifests.

Each table is stored at ``<target>/<schema>/<table>`` and contains only its current rows. New data
is written to a temporary directory and then swapped in with a rename, so a failed job never leaves
a table partially updated. Replaced directories are kept under ``<target>/_replaced``.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tallyhouse.plans.calendar import D_CALENDAR
from tallyhouse.plans.retention_mart import RETENTION_MART
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import HadoopPath, TemporaryFolder
from tallyhouse.sources.warehouse import Snapshot
from tallyhouse.tables import (
    D_CITY,
    D_CUSTOMER,
    D_ITEM,
    F_SALES,
    TOTAL_TYPE,
    Table,
    to_ddl,
)

MART_TABLES = (D_CITY, D_CUSTOMER, D_ITEM, F_SALES, D_CALENDAR, RETENTION_MART)

_REVENUE_COLUMNS = {
    F_SALES.name: ["payment_amount"],
    RETENTION_MART.name: ["new_customers_revenue", "returning_customers_revenue"],
}


def publish_mart(
    snapshot: Snapshot, target_dir: str, schema: str = "mart"
) -> DataFrame:
    """Publish the star schema, calendar and retention mart as external catalog tables.

    Returns control totals read back through the catalog: column count, row count and revenue.
    """
    spark = snapshot.spark
    publish_tables(target_dir, [(table, snapshot.read(table)) for table in MART_TABLES])
    mart_dir = HadoopPath(spark, target_dir) / "mart"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION :home",
        args={"home": mart_dir.uri},
    )

    control_totals = []
    for table in MART_TABLES:
        name = f"`{schema}`.{table.short_name}"
        sql_args = {"path": f"{mart_dir}/{table.short_name}"}
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION :path", args=sql_args)
        else:
            table_ddl = f"{name} ({to_ddl(table.columns)}) USING parquet"
            spark.sql(f"CREATE TABLE {table_ddl} LOCATION :path", args=sql_args)
        spark.catalog.refreshTable(name)
        control_totals.append(_compute_control_totals(table.name, spark.table(name)))
    return reduce(DataFrame.unionByName, control_totals)


def publish_tables(
    target_dir: str, table_dfs: Sequence[tuple[Table, DataFrame]]
) -> None:
    """Overwrite the given tables, swapping them in only after all writes have succeeded."""
    spark = table_dfs[0][1].sparkSession
    target = HadoopPath(spark, target_dir)
    with TemporaryFolder(spark, target) as temp_dir:
        writes = [
            partial(df.write.parquet, f"{temp_dir}/{table.name}")
            for table, df in table_dfs
        ]
        run_concurrently(spark, writes)
        for table, _ in table_dfs:
            target.replace(table.folder, temp_dir / table.name)


def publish_partitions(
    target_dir: str,
    table: Table,
    df: DataFrame,
    partition_values: Iterable[object] | None = None,
) -> None:
    """Overwrite only the partitions in ``partition_values``, or the whole table if it is None."""
    target = HadoopPath(df.sparkSession, target_dir)
    with TemporaryFolder(df.sparkSession, target) as temp_dir:
        staged_path = temp_dir / table.name
        df.select(*table.columns).write.partitionBy(table.partition).parquet(
            staged_path.uri
        )
        if partition_values is None:
            target.replace(table.folder, staged_path)
        for partition_dir in {
            f"{table.partition}={value}" for value in partition_values or ()
        }:
            target.replace(
                f"{table.folder}/{partition_dir}", staged_path / partition_dir
            )


def read_published(spark: SparkSession, target_dir: str, table: Table) -> DataFrame:
    """Read a published table directly from its Parquet files, as an external tool would."""
    reader = spark.read.schema(to_ddl(table.columns))
    return reader.parquet(f"{target_dir}/{table.folder}").select(*table.columns)


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    sum_exprs = [
        "0",
        *(f"coalesce(sum({column}), 0)" for column in _REVENUE_COLUMNS.get(name, ())),
    ]
    return df.agg(
        lit(name).alias("table_name"),
        lit(len(df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        expr(" + ".join(sum_exprs)).cast(TOTAL_TYPE).alias("revenue"),
    )
