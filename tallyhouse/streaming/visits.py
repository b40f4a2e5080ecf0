"""Sessionize order lines into visits, since the feed has no order ID.

Spark's session windows sort all of a customer's lines in one task and require a watermark.
Instead, lines are pre-aggregated into time slots the length of the session gap, so a slot's lines
always belong to one session. Non-skewed customers are shuffled once, then aggregated and merged in
one task each. For hot keys, slots are first merged within each week to spread the work over many
tasks, and only those partial sessions are merged across weeks. Stored visits also act as partial
sessions, so a batch never rereads the lines or slots of earlier batches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, size, when

from tallyhouse.functions.money import from_cents, signed_amount, to_cents
from tallyhouse.operators.hot_keys import has_hot_key
from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.runner import run_stream
from tallyhouse.tables import TOTAL_TYPE, Table

SESSION_GAP_MINUTES = 30
_SESSION_GAP = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
_SLOTS_PER_WEEK = 7 * 24 * 60 // SESSION_GAP_MINUTES

VISITS = Table(
    "live.customer_visits",
    {
        "customer_id": "bigint",
        "visit_start": "timestamp_ntz",
        "visit_end": "timestamp_ntz",
        "line_count": "bigint",
        "item_count": "bigint",
        "net_revenue": TOTAL_TYPE,
    },
    key=["customer_id", "visit_start"],
    sorted_by="slot",
    hidden={"slot": "bigint", "cents": "bigint", "item_ids": "array<bigint>"},
)


def track_visits(warehouse: Warehouse, lines: DataFrame) -> None:
    """Incrementally update each customer's visits, including those still open.

    A visit ends after more than 30 minutes of inactivity. A late-arriving line can extend a stored
    visit in either direction or merge two visits.
    """

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        is_hot_key = has_hot_key(batch_df, ["customer_id"])
        non_skewed_df = batch_df.filter(~is_hot_key)
        partial_sessions_df = _merge_sessions(
            _aggregate_by_slot(batch_df.filter(is_hot_key)), _week_index("slot")
        )
        if not tx.exists(VISITS):
            # The write sorts visits, which are wider than lines, so partitions must not be coalesced.
            num_partitions = get_shuffle_partitions(tx.spark)
            tx.upsert(
                VISITS,
                _sessionize(non_skewed_df.repartition(num_partitions, "customer_id")),
            )
            tx.upsert(VISITS, _merge_sessions(partial_sessions_df))
            return

        new_df = materialize(
            _sessionize(non_skewed_df.repartition("customer_id")).unionByName(
                partial_sessions_df
            )
        )
        affected_df = materialize(
            _find_affected_visits(tx.read(VISITS, *VISITS.hidden), new_df)
        )
        visits_df = materialize(_merge_sessions(new_df.unionByName(affected_df)))
        tx.upsert(
            VISITS,
            visits_df,
            removed=affected_df.join(visits_df, list(VISITS.key), "left_anti"),
        )

    cents = to_cents(signed_amount()).alias("cents")
    stream_df = lines.select("customer_id", "item_id", "date_time", cents)
    run_stream(warehouse, "visits", stream_df, apply_batch)


def _slot_index(ts_col: str) -> Column:
    epoch_minutes = (
        f"unix_date(date({ts_col})) * 1440L + hour({ts_col}) * 60 + minute({ts_col})"
    )
    return expr(f"floor(({epoch_minutes}) / {SESSION_GAP_MINUTES})")


def _week_index(slot: str) -> Column:
    return expr(f"({slot}) div {_SLOTS_PER_WEEK}")


def _sessionize(lines: DataFrame) -> DataFrame:
    """Build visits for non-skewed customers. Input partitioned by customer needs no extra shuffle."""
    slots_df = _aggregate_by_slot(lines)
    # Match the hot-key path: a slot with no items doesn't extend a visit into the next week.
    can_extend = (size("item_ids") > 0) | (
        _week_index("slot") == _week_index("slot + 1")
    )
    return _merge_sessions(
        slots_df.withColumn("visit_end", when(can_extend, col("visit_end")))
    )


def _aggregate_by_slot(lines: DataFrame) -> DataFrame:
    """Aggregate lines per customer and time slot. Item sets are bounded by the catalogue size."""
    return lines.groupBy("customer_id", _slot_index("date_time").alias("slot")).agg(
        F.min("date_time").alias("visit_start"),
        F.max("date_time").alias("visit_end"),
        count("*").alias("line_count"),
        F.sum("cents").alias("cents"),
        collect_set("item_id").alias("item_ids"),
    )


def _merge_sessions(sessions_df: DataFrame, period: Column | None = None) -> DataFrame:
    """Merge each customer's partial sessions that overlap or fall within the session gap.

    If ``period`` is given, only sessions in the same period are merged.
    """
    group_keys = ["customer_id", "stretch"]
    window = Window.partitionBy(*group_keys).orderBy("visit_start")
    max_prior_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = expr(
        f"if(visit_start <= busy_until + {_SESSION_GAP}, NULL, visit_start)"
    )
    return (
        sessions_df.withColumn("stretch", lit(0) if period is None else period)
        .withColumn("busy_until", max_prior_end)
        .withColumn("visit_start", F.max(session_start).over(window))
        # Sum measures only at position 0 to avoid double counting after the explode.
        .selectExpr("*", "posexplode(item_ids) AS (position, item_id)")
        .groupBy(*group_keys, "visit_start")
        .agg(
            F.max("visit_end").alias("visit_end"),
            F.max("slot").alias("slot"),
            expr("sum(if(position = 0, line_count, 0)) AS line_count"),
            expr("sum(if(position = 0, cents, 0)) AS cents"),
            collect_set("item_id").alias("item_ids"),
        )
        .withColumns(
            {"item_count": size("item_ids"), "net_revenue": from_cents("cents")}
        )
        .drop("stretch")
    )


def _find_affected_visits(stored: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return stored visits within one session gap of their customer's time range in ``new_df``."""
    bounds_df = new_df.groupBy("customer_id").agg(
        expr(f"min(visit_start) - {_SESSION_GAP} AS since"),
        expr(f"max(visit_end) + {_SESSION_GAP} AS until"),
    )
    # Filter on slot: Parquet predicate pushdown works for integers but not for timestamp_ntz.
    min_slot = new_df.agg(F.min(_slot_index("visit_start")) - 1).first()[0]
    recent_df = lookup(
        stored.filter(col("slot") >= min_slot), bounds_df, ["customer_id"], "inner"
    )
    return recent_df.filter("visit_end >= since AND visit_start <= `until`").drop(
        "since", "until"
    )
