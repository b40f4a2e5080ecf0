"""Test helpers for building small input datasets and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallyhouse import tables
from tallyhouse.definitions import load_definition
from tallyhouse.session import session_builder
from tallyhouse.sources.increments import RawIncrements
from tallyhouse.sources.scratch import CHECKPOINT_DIR_KEY
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import Table

INPUT_TABLES = (
    tables.STAGING,
    tables.INCREMENTS,
    tables.INCREMENT_FILES,
    tables.INCREMENT_LINES,
    tables.D_CITY,
    tables.D_CUSTOMER,
    tables.D_ITEM,
    tables.F_SALES,
)
NEW_HEADER = ",".join(["id", *tables.ORDER_LINE_COLUMNS])
OLD_HEADER = NEW_HEADER.removesuffix(",status")

# Force large-data query plans on small inputs: disable auto-broadcast and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    tables.AMOUNT_TYPE: pa.decimal128(10, 2),
    tables.DELIVERED_AMOUNT_TYPE: pa.decimal128(12, 2),
}
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_fact_ids = count(1)


def create_local_session(base_dir: Path) -> SparkSession:
    spark = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of jobs too short to benefit from the optimizing JIT compiler.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        # Use a time zone with DST and a large UTC offset to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    if not spark.conf.get(CHECKPOINT_DIR_KEY, None):
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_order_line(uniq_id: str | None, **changes) -> dict:
    """Build a valid order line for a synthetic customer, with ``changes`` as overrides."""
    return {
        "uniq_id": uniq_id,
        "date_time": datetime(2021, 3, 1, 12),
        "city_id": 1,
        "city_name": "Northgate",
        "customer_id": 1,
        "first_name": "Mira",
        "last_name": "Holt",
        "item_id": 1,
        "item_name": "Kettle",
        "quantity": 1,
        "payment_amount": "10.00",
        "status": "shipped",
    } | changes


def make_feed_line(line_id: int, day: int, uniq_id: str | None, **changes) -> dict:
    """Build a typed increment row for the given day of March 2021."""
    metadata = {
        "line_id": line_id,
        "increment_date": date(2021, 3, day),
        "has_status": True,
    }
    return metadata | make_order_line(uniq_id, **changes)


def make_csv_line(uniq_id: str, header: str = NEW_HEADER, **changes) -> str:
    """Build a CSV line with fields written verbatim, without quoting."""
    values = {"id": 1} | make_order_line(uniq_id, **changes)
    return ",".join(str(values[name]) for name in header.split(","))


def make_raw_increments(
    spark: SparkSession, csv_by_day: Mapping[int, Sequence[str]]
) -> RawIncrements:
    """Build raw CSV increments from ``[header, *lines]`` sequences keyed by day of March 2021."""
    files = [
        {
            "increment_id": 100 - day,
            "increment_date": date(2021, 3, day),
            "header_text": csv_lines[0],
        }
        for day, csv_lines in csv_by_day.items()
    ]
    line_ids = count(1, step=2)
    lines = [
        {"line_id": next(line_ids), "increment_id": 100 - day, "line_text": line}
        for day, csv_lines in csv_by_day.items()
        for line in csv_lines[1:]
    ]
    return RawIncrements(
        make_df(spark, tables.INCREMENT_FILES, files),
        make_df(spark, tables.INCREMENT_LINES, reversed(lines)),
    )


def make_fact(
    date_id: int, customer_id: int, payment_amount: str | None = "10.00", **changes
) -> dict:
    return {
        "id": next(_fact_ids),
        "date_id": date_id,
        "item_id": 1,
        "customer_id": customer_id,
        "city_id": 1,
        "quantity": 1,
        "payment_amount": payment_amount,
    } | changes


def to_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to Arrow using the table's schema. Amounts may be strings; missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    typed_rows = [
        (
            {**row, "payment_amount": Decimal(row["payment_amount"])}
            if row.get("payment_amount") is not None
            else row
        )
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), tables.to_ddl(table.columns))


def seed_table(warehouse: Warehouse, table: Table, rows: Iterable[Mapping]) -> None:
    with warehouse.transaction() as tx:
        tx.replace(table, make_df(warehouse.spark, table, rows).coalesce(1))


def write_inputs(output_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = to_arrow(table, rows_by_table.get(table.short_name, ()))
        pq.write_table(arrow_table, output_dir / f"{table.short_name}.parquet")
    return str(output_dir)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = result.select(*columns) if columns else result
    return sort_rows(tuple(row.values()) for row in selected_df.toArrow().to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_final_plan(result: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive execution."""
    result.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def count_shuffled_rows(result: DataFrame, carrying: str = "") -> int:
    """Run a query and count shuffled rows, optionally only in exchanges with column ``carrying``."""
    result.collect()
    total = 0
    nodes = [result._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange" and carrying in node.schema().json():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return total


def largest_task_share(result: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = Counter(rows_of(result.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def run_duckdb(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), sort_rows(result.fetchall())


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that a result has the same columns and rows as the reference SQL query."""
    columns, expected = run_duckdb(data_dir, load_definition(query_name))
    assert result.columns == columns
    assert_same_rows(rows_of(result), expected)


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    for found_row, expected_row in zip(found, expected):
        assert all(map(_values_match, found_row, expected_row)), (
            found_row,
            expected_row,
        )
    assert len(found) == len(expected), (
        found[len(expected) :][:3],
        expected[len(found) :][:3],
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
