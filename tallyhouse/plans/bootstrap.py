"""Warehouse initialization. Every step is idempotent."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.calendar import D_CALENDAR, fill_calendar
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import HadoopPath
from tallyhouse.sources.inputs import check_schema, input_path, read_input
from tallyhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from tallyhouse.tables import D_CITY, D_CUSTOMER, D_ITEM, F_SALES, STAGING, Table

LOADED_TABLES = (STAGING, D_CITY, D_CUSTOMER, D_ITEM, F_SALES)
CORE_TABLES = (*LOADED_TABLES, D_CALENDAR)


def create_tables(
    tx: Transaction, take_over_from: str | None = None, copy: bool = True
) -> None:
    """Create any missing staging and mart tables and populate the calendar.

    Existing tables are left unchanged, even if they are empty.

    Args:
        take_over_from: directory of tables from a previous warehouse, used to seed the new
            tables. Their schemas are validated, but their values are not.
        copy: if false, reference the source files in place. They must not be moved or modified.
    """
    missing_tables = [table for table in LOADED_TABLES if not tx.exists(table)]
    for table in missing_tables:
        tx.create(table)
    if take_over_from:
        _import_input_tables(tx, take_over_from, missing_tables, copy)
    fill_calendar(tx)


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse seeded with the given input tables, without modifying them."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as tx:
        for table in tables:
            tx.attach(table, input_path(data_dir, table))
    return warehouse


def describe_tables(snapshot: Snapshot, tables: Iterable[Table]) -> DataFrame:
    """Return the column, row and null counts of each table."""
    summaries = (
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{len(table.columns)} AS column_count",
            "count(*) AS row_count",
            " + ".join(f"count(*) - count({name})" for name in table.columns)
            + " AS null_cells",
        )
        for table in tables
    )
    return reduce(DataFrame.unionByName, summaries)


def _import_input_tables(
    tx: Transaction, data_dir: str, tables: list[Table], copy: bool
) -> None:
    spark = tx.spark
    if not HadoopPath(spark, data_dir).exists():
        raise FileNotFoundError(f"there is no folder {data_dir}")
    available = [
        table
        for table in tables
        if HadoopPath(spark, input_path(data_dir, table)).exists()
    ]
    run_concurrently(
        spark, [partial(check_schema, spark, data_dir, table) for table in available]
    )
    for table in available:
        if copy:
            tx.append(table, read_input(spark, data_dir, table))
        else:
            tx.attach(table, input_path(data_dir, table))
