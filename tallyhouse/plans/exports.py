"""Downstream exports: a denormalized table for BI tools and a sample for exploratory analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from tallyhouse.operators.hot_keys import writer_salt
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.calendar import calendar
from tallyhouse.plans.publishing import publish_partitions
from tallyhouse.sources.warehouse import Snapshot, Transaction
from tallyhouse.tables import AMOUNT_TYPE, D_CITY, D_CUSTOMER, D_ITEM, F_SALES, Table

_CALENDAR_ATTRIBUTES = {
    "date_actual": "date",
    "first_day_of_week": "date",
    "first_day_of_month": "date",
    "weekend_indr": "boolean",
}
SALES_STAR = Table(
    "export.sales_star",
    {
        "id": "bigint",
        **_CALENDAR_ATTRIBUTES,
        "city_id": "bigint",
        "city_name": "string",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "home_city_id": "bigint",
        "item_id": "bigint",
        "item_name": "string",
        "quantity": "bigint",
        "payment_amount": AMOUNT_TYPE,
    },
    partition="first_day_of_month",
)
CUSTOMER_PANEL = Table("export.customer_panel", F_SALES.columns)


def build_sales_star(
    f_sales: DataFrame, d_city: DataFrame, d_customer: DataFrame, d_item: DataFrame
) -> DataFrame:
    """Join every fact with a valid date to its calendar, city, customer and item attributes."""
    customers_df = d_customer.selectExpr(
        "customer_id", "first_name", "last_name", "city_id AS home_city_id"
    )
    calendar_df = calendar(f_sales.sparkSession).select(
        "date_id", *_CALENDAR_ATTRIBUTES
    )
    # Join customers first, while the rows are still narrow, because this join may need a shuffle.
    star_df = lookup(f_sales, customers_df, ["customer_id"])
    star_df = lookup(star_df, d_city.select("city_id", "city_name"), ["city_id"])
    star_df = lookup(star_df, d_item.select("item_id", "item_name"), ["item_id"])
    # The calendar has a fixed size, so it is safe to broadcast.
    return star_df.join(broadcast(calendar_df), "date_id").selectExpr(
        *SALES_STAR.columns
    )


def export_sales_star(
    snapshot: Snapshot, target_dir: str, months: Sequence[date] | None = None
) -> None:
    """Publish :func:`build_sales_star` partitioned by month, optionally only for ``months``."""
    f_sales = snapshot.read(F_SALES)
    if months:
        month_filters = (
            f"date_id BETWEEN {month:%Y%m}01 AND {month:%Y%m}31" for month in months
        )
        f_sales = f_sales.filter(" OR ".join(month_filters))
    star_df = build_sales_star(
        f_sales, *map(snapshot.read, (D_CITY, D_CUSTOMER, D_ITEM))
    )
    star_df = star_df.withColumn("salt", writer_salt()).hint(
        "rebalance", SALES_STAR.partition, "salt"
    )
    partitions_to_overwrite = (
        [month.replace(day=1) for month in months] if months else None
    )
    publish_partitions(target_dir, SALES_STAR, star_df, partitions_to_overwrite)


def sample_customer_panel(f_sales: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Return all facts for 1 in ``num_buckets`` customers, sampled deterministically by id hash."""
    return f_sales.filter(pmod(xxhash64("customer_id"), lit(num_buckets)) == 0)


def export_customer_panel(tx: Transaction) -> None:
    """Overwrite the customer panel table with the result of :func:`sample_customer_panel`."""
    tx.replace(CUSTOMER_PANEL, sample_customer_panel(tx.read(F_SALES)))
