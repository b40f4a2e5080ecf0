"""Input tables: one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.tables import Table, to_ddl


class SchemaMismatchError(ValueError):
    """Raised when an input table does not match its declared schema."""


def input_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.short_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference."""
    return spark.read.schema(to_ddl(table.columns)).parquet(input_path(data_dir, table))


def read_inputs(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_input(spark, data_dir, table) for table in tables]


def stream_input(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(to_ddl(table.columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table.short_name}.parquet}}")


def check_schema(spark: SparkSession, data_dir: str, table: Table) -> None:
    """Raise if the input's column names, order or types differ from the declared schema."""
    actual_dtypes = spark.read.parquet(input_path(data_dir, table)).dtypes
    if actual_dtypes != list(table.columns.items()):
        raise SchemaMismatchError(
            f"{table.short_name} has ({to_ddl(dict(actual_dtypes))}), expected ({to_ddl(table.columns)})"
        )
