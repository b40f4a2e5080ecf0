"""Audits of pending increments: their contents and the impact of loading them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    inline,
    lag,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.dates import to_day
from tallyhouse.functions.money import is_refunded, signed_amount, to_cents, total
from tallyhouse.functions.text import trim_excess_padding
from tallyhouse.operators.constraints import all_violations, first_violation
from tallyhouse.operators.gaps import fill_gaps
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.history import get_order_states, order_state_window
from tallyhouse.plans.staging import STAGING_RULES, WIDTHS
from tallyhouse.sources.increments import normalize_typed_increments
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.tables import (
    DELIVERED_LINE_COLUMNS,
    INCREMENTS,
    ORDER_VALUE_COLUMNS,
    Table,
)

FEED_VIOLATIONS = Table(
    "quarantine.feed_violations", {**INCREMENTS.columns, "reason": "string"}
)


def constraint_violations(tx: Transaction, increments: DataFrame) -> DataFrame:
    """Quarantine lines that fail staging constraints and return each violation by column and rule.

    ``blocks_increment`` is false for a line that the load drops as a duplicate before validation.
    """
    lines = normalize_typed_increments(increments).withColumn(
        "reason", first_violation(STAGING_RULES)
    )
    invalid = materialize(lines.filter("reason IS NOT NULL").distinct())
    tx.replace(
        FEED_VIOLATIONS,
        invalid.withColumn("status", expr("if(has_status, status, NULL)")),
    )

    dedup_key = [
        "increment_date",
        trim_excess_padding("uniq_id", WIDTHS["uniq_id"]).alias("key"),
    ]
    retained_ids = (
        increments.select(*dedup_key, "line_id")
        .groupBy("increment_date", "key")
        .agg(F.min("line_id").alias("line_id"))
        .join(
            invalid.select(*dedup_key).distinct(),
            ["increment_date", "key"],
            "left_semi",
        )
        .selectExpr("line_id", "true AS is_kept")
    )
    return invalid.join(retained_ids, "line_id", "left").select(
        "line_id",
        "increment_date",
        inline(all_violations(STAGING_RULES)),
        expr("uniq_id IS NULL OR is_kept IS NOT NULL AS blocks_increment"),
    )


def duplicate_report(increments: DataFrame) -> DataFrame:
    """Report duplicate keys per increment and whether the dropped lines have conflicting values."""
    dedup_key = ["increment_date", "uniq_id"]
    lines = normalize_typed_increments(increments).filter("uniq_id IS NOT NULL")
    # Duplicate keys are rare, so find them first to avoid shuffling the values of all other lines.
    flagged_keys = lines.groupBy(*dedup_key).agg(
        expr("min(line_id) < max(line_id) AS repeats")
    )
    variants = (
        lookup(
            lines, materialize(flagged_keys.filter("repeats")), dedup_key, "left_semi"
        )
        .groupBy(*dedup_key, *ORDER_VALUE_COLUMNS)
        .agg(
            count_distinct("line_id").alias("lines"),
            F.min("line_id").alias("first_line"),
        )
        .withColumn("refunded", is_refunded())
    )
    return variants.groupBy(*dedup_key).agg(
        expr("min(first_line) AS kept_line_id"),
        expr("sum(lines) - 1 AS dropped_lines"),
        expr("sum(lines) - min_by(lines, first_line) AS conflicting_lines"),
        expr("bool_or(refunded) AND NOT min_by(refunded, first_line) AS refund_lost"),
    )


def column_profile(increments: DataFrame) -> DataFrame:
    """Compute the null count, distinct count and max string length per column and increment."""
    profile_key = ["increment_date", "column_name"]
    # Only the line and null counts need redelivered rows deduplicated, and null flags suffice.
    null_flags = (f"{name} IS NULL AS {name}" for name in DELIVERED_LINE_COLUMNS)
    null_counts = (
        increments.selectExpr("line_id", "increment_date", *null_flags)
        .distinct()
        .groupBy("increment_date")
        .agg(
            count("*").alias("line_count"),
            *(count_if(c).alias(c) for c in DELIVERED_LINE_COLUMNS),
        )
        .unpivot(["increment_date", "line_count"], None, "column_name", "null_count")
    )
    string_casts = (
        f"CAST({name} AS string) AS {name}" for name in DELIVERED_LINE_COLUMNS
    )
    string_columns = tuple(
        name
        for name, sql_type in DELIVERED_LINE_COLUMNS.items()
        if sql_type == "string"
    )
    value_stats = (
        increments.selectExpr("increment_date", *string_casts)
        .unpivot("increment_date", None, "column_name", "value")
        .distinct()
        .groupBy(*profile_key)
        .agg(
            expr("count(value) AS distinct_count"),
            expr(
                f"max(if(column_name IN {string_columns}, length(value), NULL)) AS max_length"
            ),
        )
    )
    return null_counts.join(value_stats, profile_key)


def delivery_audit(increments: DataFrame) -> DataFrame:
    """Report missing files, redelivered rows and order arrival delays per day."""
    count_conditions = {
        "old_format_lines": "NOT has_status",
        "same_day_lines": "delay = 0",
        "late_week_lines": "delay BETWEEN 1 AND 7",
        "late_longer_lines": "delay > 7",
        "future_lines": "delay < 0",
        "undated_lines": "delay IS NULL",
    }
    delay = datediff("increment_date", to_day("date_time")).alias("delay")
    key_counts = (
        increments.groupBy("line_id", "increment_date", "uniq_id", "has_status", delay)
        .agg(count("*").alias("arrivals"))
        .groupBy("increment_date", "uniq_id")
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(arrivals - 1) AS repeated_rows"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )
    daily_counts = key_counts.groupBy("increment_date").agg(
        expr("sum(line_count) AS line_count"),
        expr("sum(repeated_rows) AS repeated_rows"),
        expr("count(uniq_id) AS order_keys"),
        *(expr(f"sum({name}) AS {name}") for name in count_conditions),
    )
    return fill_gaps(daily_counts, "increment_date").selectExpr(
        "increment_date", "line_count = 0 AS is_missing", "* EXCEPT (increment_date)"
    )


def refund_overwrites(increments: DataFrame, staging: DataFrame) -> DataFrame:
    """Find refunds that an old-format file overwrites as shipped, and when they are restored."""
    refund_date = when(is_refunded(), col("increment_date"))
    latest_first_window = Window.partitionBy("uniq_id").orderBy(desc("increment_date"))
    return (
        get_order_states(increments, staging, "payment_amount", "status")
        .withColumns(
            {
                "previous_status": lag("status").over(order_state_window()),
                "refunded_amount": lag("payment_amount").over(order_state_window()),
                "previous_date": lag("increment_date").over(order_state_window()),
                "restored_date": F.min(refund_date).over(latest_first_window),
            }
        )
        .filter(~col("has_status") & is_refunded("previous_status"))
        .select(
            "uniq_id",
            "increment_date",
            "refunded_amount",
            "previous_date",
            "restored_date",
        )
    )


def revenue_restatement(increments: DataFrame, staging: DataFrame) -> DataFrame:
    """Compute how each increment's late-arriving lines and updates restate prior days' revenue."""
    signed_cents = to_cents(signed_amount())
    revenue_entry = struct(
        to_day("date_time").alias("order_date"), signed_cents.alias("cents")
    )
    revenue_deltas = (
        get_order_states(increments, staging, "date_time", "payment_amount", "status")
        .withColumns(
            {
                "booking": revenue_entry,
                "replaced": lag(revenue_entry).over(order_state_window()),
            }
        )
        .selectExpr(
            "increment_date",
            "replaced IS NULL AS is_late_line",
            "inline(array(booking, struct(replaced.order_date, -replaced.cents AS cents)))",
        )
        .filter("order_date < increment_date")
    )
    return (
        revenue_deltas.groupBy("increment_date", "order_date")
        .agg(
            total(where="is_late_line").alias("late_line_revenue"),
            total(where="NOT is_late_line").alias("revised_revenue"),
            total().alias("net_change"),
        )
        .filter("late_line_revenue != 0 OR revised_revenue != 0")
    )


def refund_delays(increments: DataFrame, staging: DataFrame) -> DataFrame:
    """Compute the distribution and cumulative share of days from order to first refund arrival."""
    first_refunds = (
        get_order_states(increments, staging, "date_time", "payment_amount", "status")
        .filter(is_refunded())
        .withColumn("nth", row_number().over(order_state_window()))
        .withColumn("delay_days", datediff("increment_date", to_day("date_time")))
        # Refunds already in staging have no increment date, so their null delay excludes them.
        .filter("nth = 1 AND delay_days >= 0")
        .withColumn("cents", to_cents())
    )
    refunds_by_delay = first_refunds.groupBy("delay_days").agg(
        count("*").alias("refund_count"), total().alias("refunded_amount")
    )
    share_expr = (
        "sum(refund_count) OVER (ORDER BY delay_days) / sum(refund_count) OVER ()"
    )
    return refunds_by_delay.withColumn("cumulative_share", expr(share_expr))
