"""The sales fact table: one row per order line per load, with refunds as negative amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from tallyhouse.functions.dates import (
    from_date_id,
    is_in_calendar,
    is_date_id,
    to_date_id,
)
from tallyhouse.functions.money import signed_amount, to_cents
from tallyhouse.operators.constraints import fail_on_rejected_rows, find_orphaned_keys
from tallyhouse.operators.joins import fits_broadcast, lookup
from tallyhouse.operators.surrogate_keys import with_surrogate_keys, with_row_number
from tallyhouse.sources.files import TemporaryFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Snapshot, Transaction
from tallyhouse.tables import (
    D_CUSTOMER,
    D_ITEM,
    F_SALES,
    FACT_VALUE_COLUMNS,
    STAGING,
    Table,
)

OUTSIDE_CALENDAR = "outside_calendar"

# Staging rows rejected by the latest fact load, with their computed fact values.
REJECTED_FACTS = Table(
    "quarantine.refused_facts",
    {
        "uniq_id": "string",
        "reason": "string",
        "date_time": "timestamp_ntz",
        **FACT_VALUE_COLUMNS,
    },
)


def get_dated_facts(f_sales: DataFrame) -> DataFrame:
    """Return facts with a valid calendar date, adding ``order_date`` and the amount in ``cents``."""
    return f_sales.filter(is_date_id("date_id")).withColumns(
        {"order_date": from_date_id("date_id"), "cents": to_cents()}
    )


def get_purchases(f_sales: DataFrame) -> DataFrame:
    """Return the dated facts with a positive amount."""
    return get_dated_facts(f_sales.filter("payment_amount > 0"))


def last_day(facts_df: DataFrame) -> Column:
    """Return the latest order date of the given dated facts as a scalar subquery."""
    return (
        facts_df.agg(F.max("date_id").alias("latest"))
        .select(from_date_id("latest"))
        .scalar()
    )


def get_loaded_date_ids(f_sales: DataFrame) -> DataFrame:
    """Return the distinct valid ``date_id`` values, a set small enough to broadcast."""
    return broadcast(get_dated_facts(f_sales).select("date_id").distinct())


def to_facts(staging_df: DataFrame) -> DataFrame:
    """Convert order lines to fact rows. ``date_id`` is null for dates outside the calendar."""
    derived_cols = {
        "date_id": to_date_id("date_time"),
        "payment_amount": signed_amount(),
    }
    return staging_df.withColumns(derived_cols).selectExpr(
        "uniq_id", "date_time", *FACT_VALUE_COLUMNS
    )


def load_facts(tx: Transaction, strict: bool = False, replace: bool = False) -> None:
    """Append a fact for every staging row, without deduplicating against previous loads.

    Rows outside the calendar or with an unknown customer or item are quarantined. Cities aren't
    validated.

    Args:
        strict: fail instead of quarantining.
        replace: overwrite the facts from previous loads, so that every order line counts once.
    """
    validated_df = check_references(tx, to_facts(tx.read(STAGING)))
    flagged_df = with_surrogate_keys(validated_df, tx.read(F_SALES)).selectExpr(
        "reason IS NOT NULL AS refused",
        *(
            f"if(reason IS NULL, NULL, {name}) AS {name}"
            for name in ("uniq_id", "date_time")
        ),
        "reason",
        *F_SALES.columns,
    )
    # Write both tables in a single pass, each to its own partition directory.
    with TemporaryFolder(tx.spark, tx.root) as temp_dir:
        writer = flagged_df.sortWithinPartitions(
            "refused", F_SALES.sorted_by
        ).write.mode("append")
        writer.partitionBy("refused").parquet(temp_dir.uri)
        rejected_dir = temp_dir / "refused=true"
        if strict and rejected_dir.exists():
            rejected_df = tx.spark.read.parquet(rejected_dir.uri).select(
                "uniq_id", "reason"
            )
            fail_on_rejected_rows(rejected_df, F_SALES.name)
        tx.adopt(REJECTED_FACTS, rejected_dir, replace=True)
        tx.adopt(F_SALES, temp_dir / "refused=false", replace)


def check_references(snapshot: Snapshot, facts_df: DataFrame) -> DataFrame:
    """Check referential integrity, adding a ``reason`` for an unknown date, customer or item."""
    validated_df = facts_df
    for dimension, entity in ((D_CUSTOMER, "customer"), (D_ITEM, "item")):
        join_key = f"{entity}_id"
        keys_df = snapshot.read(dimension).select(join_key)
        is_unknown = col("_listed").isNull()
        if not fits_broadcast(keys_df):
            # Orphaned keys are usually few, so joining to them instead avoids shuffling the facts.
            keys_df = materialize(find_orphaned_keys(facts_df, join_key, keys_df))
            is_unknown = ~is_unknown
        joined_df = lookup(
            validated_df, keys_df.selectExpr(join_key, "true AS _listed"), [join_key]
        )
        validated_df = joined_df.withColumn(f"unknown_{entity}", is_unknown).drop(
            "_listed"
        )
    reason = (
        when(~is_in_calendar("date_time"), OUTSIDE_CALENDAR)
        .when(col("unknown_customer"), "unknown_customer")
        .when(col("unknown_item"), "unknown_item")
    )
    return validated_df.withColumn("reason", reason)


def append_new_days(tx: Transaction) -> DataFrame:
    """Append and return the facts for dates not yet in the fact table."""
    # A single scan of two columns yields both the loaded dates and the maximum id.
    loaded_df = materialize(
        tx.read(F_SALES).groupBy("date_id").agg(F.max("id").alias("id"))
    )
    facts_df = to_facts(tx.read(STAGING).filter(is_in_calendar("date_time"))).select(
        *FACT_VALUE_COLUMNS
    )
    # Safe to broadcast: at most one row per calendar day.
    new_facts_df = facts_df.join(
        broadcast(loaded_df.filter(is_date_id("date_id"))), "date_id", "left_anti"
    )
    tx.append(F_SALES, with_surrogate_keys(new_facts_df, loaded_df))
    return tx.written(F_SALES)


def rebuild_facts(tx: Transaction, repeatable_ids: bool = True) -> None:
    """Overwrite the fact table with one fact per staging row, so reruns create no duplicates.

    Assumes the dimensions are already loaded, so only rows outside the calendar are quarantined.

    Args:
        repeatable_ids: assign ids from 1 in timestamp order and record each fact's source order
            line. Disable this to avoid a global sort when nothing references the ids.
    """
    facts_df = to_facts(tx.read(STAGING))
    has_valid_date = is_in_calendar("date_time")
    valid_df = facts_df.filter(has_valid_date)
    if repeatable_ids:
        keyed_df = with_row_number(
            valid_df.orderBy("date_time", "uniq_id").drop("date_time"), "id"
        )
    else:
        keyed_df = with_surrogate_keys(
            valid_df.select(*FACT_VALUE_COLUMNS), tx.read(F_SALES)
        )
    tx.replace(F_SALES, keyed_df)
    tx.replace(
        REJECTED_FACTS,
        facts_df.filter(~has_valid_date).withColumn("reason", lit(OUTSIDE_CALENDAR)),
    )
