"""Match each refund in the feed to its original shipment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, min_by, when

from tallyhouse.functions.money import REFUNDED, SHIPPED, is_refunded
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.increments import normalize_typed_increments
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.reach import in_batch_range
from tallyhouse.streaming.runner import run_stream
from tallyhouse.tables import DELIVERED_AMOUNT_TYPE, Table

MATCH_WINDOW_DAYS = 30

REFUND_MATCHES = Table(
    "live.refund_matches",
    {
        "line_id": "bigint",
        "uniq_id": "string",
        "refund_date": "date",
        "refund_amount": DELIVERED_AMOUNT_TYPE,
        "shipped_date": "date",
        "shipped_amount": DELIVERED_AMOUNT_TYPE,
    },
    key=["line_id"],
)
_EVENTS = Table(
    "state.shipments_and_refunds",
    {
        "uniq_id": "string",
        "increment_date": "date",
        "line_id": "bigint",
        "status": "string",
        "payment_amount": DELIVERED_AMOUNT_TYPE,
    },
    sorted_by="increment_date",
)


def match_refunds(events_df: DataFrame) -> DataFrame:
    """Match each refund to the latest shipment of its order line 1 to 30 days earlier, if any.

    Matches are computed once per order line and day to avoid a many-to-many join.
    """
    join_keys = ["uniq_id", "increment_date"]
    shipment_line = when(~is_refunded(), col("line_id"))
    daily_df = events_df.groupBy(*join_keys).agg(
        F.max(is_refunded()).alias("has_refund"),
        F.min(shipment_line).alias("shipment_line"),
        min_by("payment_amount", shipment_line).alias("shipped_amount"),
    )
    shipment = expr(
        "if(shipment_line IS NULL, NULL, struct(increment_date AS shipped_date, shipped_amount))"
    )
    window = Window.partitionBy("uniq_id").orderBy("increment_date")
    prior_shipment = last(shipment, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches_df = (
        daily_df.withColumn("match", prior_shipment)
        .filter(
            f"has_refund AND datediff(increment_date, match.shipped_date) <= {MATCH_WINDOW_DAYS}"
        )
        .select(*join_keys, "match.*")
    )
    return lookup(
        events_df.filter(is_refunded()), matches_df, join_keys
    ).withColumnsRenamed(
        {"increment_date": "refund_date", "payment_amount": "refund_amount"}
    )


def track_refund_matches(warehouse: Warehouse, increments: DataFrame) -> None:
    """Incrementally upsert :func:`match_refunds` results. Late shipments update earlier matches."""

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.append(_EVENTS, batch_df.distinct())
        new_df = tx.written(_EVENTS)
        if not tx.exists(_EVENTS):
            tx.upsert(REFUND_MATCHES, match_refunds(new_df))
            return

        in_range_df = tx.read(_EVENTS).filter(
            in_batch_range("increment_date", new_df, MATCH_WINDOW_DAYS)
        )
        history_df = lookup(
            in_range_df, new_df.select("uniq_id").distinct(), ["uniq_id"], "left_semi"
        )
        matches_df = match_refunds(
            materialize(new_df.unionByName(history_df).distinct())
        )
        # Leave older refunds unchanged: their shipments may predate the scanned range.
        min_date = new_df.agg(F.min("increment_date")).scalar()
        tx.upsert(REFUND_MATCHES, matches_df.filter(col("refund_date") >= min_date))

    stream_df = (
        normalize_typed_increments(increments)
        .filter(col("uniq_id").isNotNull() & col("status").isin(SHIPPED, REFUNDED))
        .selectExpr(*_EVENTS.columns)
    )
    run_stream(warehouse, "refund_matches", stream_df, apply_batch)
