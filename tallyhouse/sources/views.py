"""SQL access to a warehouse, for analysts and BI queries."""

import re

from pyspark.sql import DataFrame

from tallyhouse.sources.warehouse import Snapshot

# Matches schema.table names, and also string literals so that their contents aren't rewritten.
_QUALIFIED_NAME = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\b\w+\.\w+\b""")


def register_views(snapshot: Snapshot) -> None:
    """Register each table as a temporary view under its unqualified name."""
    for table in snapshot.tables():
        snapshot.read(table).createOrReplaceTempView(table.short_name)


def run_sql(snapshot: Snapshot, query: str) -> DataFrame:
    """Run Spark SQL that names tables with or without their schema, such as ``mart.f_sales``."""
    register_views(snapshot)
    view_names = {table.name: table.short_name for table in snapshot.tables()}
    rewritten_query = _QUALIFIED_NAME.sub(
        lambda m: view_names.get(m[0].lower(), m[0]), query
    )
    return snapshot.spark.sql(rewritten_query)
