"""Reprocess quarantined customers and items, along with the facts that reference them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, substring, when

from tallyhouse.functions.dates import is_in_calendar
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.surrogate_keys import with_surrogate_keys
from tallyhouse.plans.dimensions import CUSTOMER, ITEM, REFUSED_MEMBERS, Dimension
from tallyhouse.plans.facts import REJECTED_FACTS, check_references
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.tables import D_CUSTOMER, D_ITEM, F_SALES, STAGING


def release_quarantine(warehouse: Warehouse) -> DataFrame:
    """Load quarantined members, then their facts; return those facts with dimension attributes.

    Each step loads its rows and removes them from quarantine in a single commit, so the release is
    idempotent and an interrupted run can be completed by rerunning it.
    """
    with warehouse.transaction() as tx:
        release_dimension_members(tx)
    with warehouse.transaction() as tx:
        released_facts = release_facts(tx)

    customers = (
        tx.read(D_CUSTOMER).drop("id").withColumnRenamed("city_id", "home_city_id")
    )
    joined = lookup(released_facts, customers, ["customer_id"])
    joined = lookup(joined, tx.read(D_ITEM).drop("id"), ["item_id"])
    return joined.select(
        "uniq_id", *F_SALES.columns, *CUSTOMER.names, "home_city_id", "item_name"
    )


def release_dimension_members(tx: Transaction) -> None:
    """Insert rejected customers and items with their latest names, truncated to column width."""
    rejected = tx.read(REFUSED_MEMBERS)
    for dimension in (CUSTOMER, ITEM):
        existing = tx.read(dimension.table)
        rejected_ids = rejected.filter(col("dimension") == dimension.label).selectExpr(
            f"member_id AS {dimension.key}"
        )
        missing_ids = materialize(
            rejected_ids.join(existing, dimension.key, "left_anti")
        )
        order_lines = lookup(
            tx.read(STAGING), missing_ids, [dimension.key], "left_semi"
        )
        tx.append(
            dimension.table,
            with_surrogate_keys(
                _resolve_member_attributes(order_lines, dimension), existing
            ),
        )
    tx.replace(
        REFUSED_MEMBERS,
        rejected.filter(~col("dimension").isin(CUSTOMER.label, ITEM.label)),
    )


def release_facts(tx: Transaction) -> DataFrame:
    """Append and return the quarantined facts that now pass referential integrity checks."""
    checked_facts = materialize(check_references(tx, tx.read(REJECTED_FACTS)))
    tx.replace(REJECTED_FACTS, checked_facts.filter("reason IS NOT NULL"))
    tx.append(
        F_SALES,
        with_surrogate_keys(checked_facts.filter("reason IS NULL"), tx.read(F_SALES)),
    )
    return tx.written(F_SALES, "uniq_id")


def _resolve_member_attributes(
    order_lines: DataFrame, dimension: Dimension
) -> DataFrame:
    def get_latest_name(column: str):
        is_valid = is_in_calendar("date_time") & col(column).isNotNull()
        latest_record = F.max(when(is_valid, struct("date_time", "uniq_id", column)))
        return substring(latest_record[column], 1, dimension.width).alias(column)

    home_city = F.max("city_id").alias("city_id")
    return order_lines.groupBy(dimension.key).agg(
        home_city, *map(get_latest_name, dimension.names)
    )
