"""SCD Type 2 history, which the staging upsert and the insert-only dimensions don't retain."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lag, lead, row_number, struct

from tallyhouse.functions.dates import is_in_calendar
from tallyhouse.operators.hot_keys import has_hot_key
from tallyhouse.operators.joins import filter_by_keys, fits_broadcast
from tallyhouse.operators.key_filter import KeyFilter, key_hash
from tallyhouse.operators.keyed import first_per_key
from tallyhouse.operators.ordered import order_within_groups
from tallyhouse.sources.increments import normalize_typed_increments
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.tables import DELIVERED_AMOUNT_TYPE, ORDER_VALUE_COLUMNS, STAGING, Table

ORDER_VERSIONS = Table(
    "history.order_versions",
    {
        "uniq_id": "string",
        "version_no": "int",
        "valid_from": "date",
        "valid_to": "date",
        "changed_columns": "string",
        "quantity": "bigint",
        "payment_amount": DELIVERED_AMOUNT_TYPE,
        "status": "string",
    },
)

_CUSTOMER_ATTRIBUTES = {
    "first_name": "string",
    "last_name": "string",
    "city_id": "bigint",
}
CUSTOMER_VERSIONS = Table(
    "history.customer_versions",
    {
        "customer_id": "bigint",
        "version_no": "bigint",
        **_CUSTOMER_ATTRIBUTES,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "line_count": "bigint",
    },
)


def get_order_states(
    increments_df: DataFrame, staging_df: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns`` for each successive state of every incoming order line, unvalidated.

    An order line's states are its staging row, if any, followed by its first record in each
    increment that contains it. ``increment_date`` and ``has_status`` are null for the staging row.
    """
    dedup_keys = ["uniq_id", "increment_date"]
    lines_df = normalize_typed_increments(increments_df).filter("uniq_id IS NOT NULL")
    lines_df = lines_df.select(*dedup_keys, "line_id", "has_status", *columns)
    incoming_ids_df = lines_df.select("uniq_id").distinct()
    # Deduplicate hot keys to one row per day before the shuffle sends each key to a single task.
    is_hot = has_hot_key(lines_df, ["uniq_id"])
    lines_df = lines_df.filter(~is_hot).unionByName(
        first_per_key(lines_df.filter(is_hot), dedup_keys, "line_id")
    )

    existing_df = staging_df.select("uniq_id", *columns)
    if not fits_broadcast(incoming_ids_df):
        # Most staging rows aren't redelivered, so drop them with a Bloom filter before the shuffle.
        existing_df, _ = KeyFilter.of(lines_df.select(key_hash(["uniq_id"]))).split(
            existing_df, ["uniq_id"]
        )
    existing_df = filter_by_keys(existing_df, incoming_ids_df, ["uniq_id"], "left_semi")

    # Staging rows must not be deduplicated, so give each a unique grouping key.
    existing_df = existing_df.selectExpr(
        "*", "monotonically_increasing_id() AS stored_row", "0 AS line_id"
    )
    # The deduplication and the downstream windows share this single shuffle.
    states_df = lines_df.unionByName(existing_df, allowMissingColumns=True).repartition(
        "uniq_id"
    )
    return first_per_key(states_df, [*dedup_keys, "stored_row"], "line_id").drop(
        "stored_row", "line_id"
    )


def order_state_window() -> WindowSpec:
    """Return the window for :func:`get_order_states`. Each partition has at most one row per day."""
    return Window.partitionBy("uniq_id").orderBy("increment_date")


def build_order_versions(increments_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Build the versions of each incoming order line, with validity periods and changed columns."""
    diff_exprs = (
        f"if({name} <=> previous.{name}, NULL, '{name}')"
        for name in ORDER_VALUE_COLUMNS
    )
    changed_columns = expr(
        f"if(previous IS NULL, '', concat_ws(',', {', '.join(diff_exprs)}))"
    )
    return (
        get_order_states(increments_df, staging_df, *ORDER_VALUE_COLUMNS)
        .withColumn(
            "previous", lag(struct(*ORDER_VALUE_COLUMNS)).over(order_state_window())
        )
        .withColumn("changed_columns", changed_columns)
        .filter("previous IS NULL OR changed_columns != ''")
        .withColumns(
            {
                "version_no": row_number().over(order_state_window()),
                "valid_from": col("increment_date"),
                "valid_to": lead("increment_date").over(order_state_window()),
            }
        )
        .selectExpr(*ORDER_VERSIONS.columns)
    )


def build_customer_versions(staging_df: DataFrame) -> DataFrame:
    """Build the history of each customer's name and city, with validity periods.

    A shared account can change on nearly every order line, so a plain per-customer window is
    avoided to prevent skew.
    """
    attributes = list(_CUSTOMER_ATTRIBUTES)
    lines_df = staging_df.filter(is_in_calendar("date_time")).selectExpr(
        "customer_id", "date_time", "uniq_id", *attributes
    )
    is_unchanged = " AND ".join(f"{name} <=> previous.{name}" for name in attributes)
    new_version_flag = expr(f"if(previous IS NOT NULL AND {is_unchanged}, 0, 1)")
    return (
        order_within_groups(lines_df, ["date_time", "uniq_id"], group=["customer_id"])
        .with_neighbours("date_time", *attributes)
        .with_running_sums(versions=new_version_flag)
        .rows.groupBy(
            "customer_id", col("versions_so_far").alias("version_no"), *attributes
        )
        .agg(
            expr("min(date_time) AS valid_from"),
            expr("if(bool_or(next IS NULL), NULL, max(next.date_time)) AS valid_to"),
            expr("count(*) AS line_count"),
        )
    )


def write_order_versions(tx: Transaction, increments_df: DataFrame) -> None:
    """Overwrite the order history table. Run this before the increments are loaded into staging."""
    tx.replace(ORDER_VERSIONS, build_order_versions(increments_df, tx.read(STAGING)))


def write_customer_versions(tx: Transaction) -> None:
    """Overwrite the customer history table with the result of :func:`build_customer_versions`."""
    tx.replace(CUSTOMER_VERSIONS, build_customer_versions(tx.read(STAGING)))
