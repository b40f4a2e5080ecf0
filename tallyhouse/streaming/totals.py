"""Streaming aggregations for daily revenue, the retention mart and refund alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    explode,
    expr,
    max_by,
    struct,
)

from tallyhouse.functions.dates import to_day
from tallyhouse.functions.money import is_refunded, signed_amount, to_cents, total
from tallyhouse.plans import retention_mart as mart
from tallyhouse.plans.staging import current_lines, precedence
from tallyhouse.sources.increments import normalize_typed_increments
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.revisable import IncrementalAggregate
from tallyhouse.streaming.runner import run_stream
from tallyhouse.tables import D_CITY, TOTAL_TYPE, Table

ALERT_WINDOW_DAYS = 7
ALERT_MIN_REFUNDS = 3
ALERT_RATE_DENOMINATOR = 4

DAILY_REVENUE = Table(
    "live.daily_revenue",
    {
        "order_date": "date",
        "city_id": "bigint",
        "city_name": "string",
        "line_count": "bigint",
        "refunded_lines": "bigint",
        "net_revenue": TOTAL_TYPE,
    },
    key=["order_date", "city_id"],
)
LIVE_RETENTION = Table(
    "live.customer_retention",
    mart.RETENTION_MART.columns,
    key=["period_name", "period_id", "item_id"],
    hidden={"priced_customers": "bigint"},
)
REFUND_ALERTS = Table(
    "live.refund_alerts",
    {
        "item_id": "bigint",
        "window_start": "date",
        "order_lines": "bigint",
        "refunded_lines": "bigint",
        "alert": "boolean",
    },
    key=["item_id", "window_start"],
)

_REVENUE_LINES = Table(
    "state.revenue_lines",
    {
        "uniq_id": "string",
        "increment_date": "date",
        "line_id": "bigint",
        "order_date": "date",
        "city_id": "bigint",
        "refunded": "boolean",
        "cents": "bigint",
    },
    sorted_by="increment_date",
)
_CUSTOMER_SALES = Table(
    "state.customer_sales",
    {
        "customer_id": "bigint",
        "period_id": "int",
        "date_id": "int",
        "item_id": "bigint",
        "facts": "bigint",
        "cents": "bigint",
        "refund_cents": "bigint",
    },
    sorted_by="period_id",
)
_ITEM_LINES = Table(
    "state.item_lines",
    {
        "item_id": "bigint",
        "uniq_id": "string",
        "increment_date": "date",
        "refunded": "boolean",
    },
    sorted_by="increment_date",
)


def track_daily_revenue(warehouse: Warehouse, increments: DataFrame) -> None:
    """Incrementally update net revenue per day and city as order lines are added or superseded.

    Spark's keyed state holds each order line's latest version and all of its increment dates.
    A batch scans only those dates for superseded rows, regardless of the size of the history.
    """
    scan_range = ("increment_date", 0)
    revenue = IncrementalAggregate(
        DAILY_REVENUE, _REVENUE_LINES, ["uniq_id"], _aggregate_revenue, scan_range
    )

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        increment_dates_df = batch_df.select(explode("days").alias("increment_date"))
        totals_df = revenue.add(
            tx, batch_df.select("line.*"), seen_at=increment_dates_df
        )
        enriched_df = totals_df.filter("line_count > 0").join(
            tx.read(D_CITY), "city_id", "left"
        )
        tx.upsert(
            DAILY_REVENUE, enriched_df, removed=totals_df.filter("line_count = 0")
        )

    derived_columns = {
        "order_date": to_day("date_time"),
        "refunded": is_refunded(),
        "cents": to_cents(signed_amount()),
    }
    stream_df = (
        normalize_typed_increments(increments)
        .dropna(subset=["uniq_id", "date_time", "city_id"])
        .withColumns(derived_columns)
        .groupBy("uniq_id")
        .agg(
            max_by(struct(*_REVENUE_LINES.columns), precedence()).alias("line"),
            collect_set("increment_date").alias("days"),
        )
    )
    run_stream(warehouse, "daily_revenue", stream_df, apply_batch)


def track_retention(warehouse: Warehouse, f_sales: DataFrame) -> None:
    """Incrementally update the retention mart as facts arrive, including rows already written."""
    entity_keys = ["customer_id", "period_id"]
    retention = IncrementalAggregate(
        LIVE_RETENTION,
        _CUSTOMER_SALES,
        entity_keys,
        mart.mart_tallies,
        reach=("period_id", 0),
    )

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        daily_sales_df = batch_df.groupBy(*entity_keys, "date_id", "item_id").agg(
            *(F.sum(name).alias(name) for name in ("facts", "cents", "refund_cents"))
        )
        tx.upsert(
            LIVE_RETENTION, mart.with_unknown_revenue(retention.add(tx, daily_sales_df))
        )

    run_stream(warehouse, "retention", mart.to_sales(f_sales), apply_batch)


def track_refund_alerts(warehouse: Warehouse, increments: DataFrame) -> None:
    """Incrementally count distinct order lines and refunds per item and 7-day sliding window.

    A window is flagged when both its refund count and its refund rate reach the alert thresholds.
    """
    scan_range = ("increment_date", ALERT_WINDOW_DAYS - 1)
    window_counts = IncrementalAggregate(
        REFUND_ALERTS,
        _ITEM_LINES,
        ["item_id", "uniq_id"],
        _aggregate_refund_windows,
        scan_range,
    )
    alert = expr(
        f"refunded_lines >= {ALERT_MIN_REFUNDS} AND refunded_lines * {ALERT_RATE_DENOMINATOR} >= order_lines"
    )

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.upsert(
            REFUND_ALERTS,
            window_counts.add(tx, batch_df.distinct()).withColumn("alert", alert),
        )

    stream_df = (
        normalize_typed_increments(increments)
        .dropna(subset=["item_id", "uniq_id"])
        .withColumn("refunded", is_refunded())
        .selectExpr(*_ITEM_LINES.columns)
    )
    run_stream(warehouse, "refund_alerts", stream_df, apply_batch)


def _aggregate_revenue(lines: DataFrame) -> DataFrame:
    return (
        current_lines(lines)
        .groupBy(*DAILY_REVENUE.key)
        .agg(
            count("*").alias("line_count"),
            count_if("refunded").alias("refunded_lines"),
            total().alias("net_revenue"),
        )
    )


def _aggregate_refund_windows(lines: DataFrame) -> DataFrame:
    window_starts = expr(
        f"explode(sequence(increment_date - {ALERT_WINDOW_DAYS - 1}, increment_date))"
    )
    return (
        # Rows are already distinct per day, and repartitioning before exploding them into
        # windows shuffles a seventh of the data.
        lines.repartition("item_id", "uniq_id")
        .withColumn("window_start", window_starts)
        .groupBy("item_id", "uniq_id", "window_start")
        .agg(F.max("refunded").alias("refunded"))
        .groupBy(*REFUND_ALERTS.key)
        .agg(
            count("*").alias("order_lines"),
            count_if("refunded").alias("refunded_lines"),
        )
    )
