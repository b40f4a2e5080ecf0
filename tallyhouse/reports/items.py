"""Item-level reports: refund rates, unit prices and repurchase rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lead,
    row_number,
    trunc,
    when,
)

from tallyhouse.functions.dates import to_day, is_in_calendar
from tallyhouse.functions.money import (
    REFUNDED,
    SHIPPED,
    from_cents,
    is_refunded,
    signed_amount,
    to_cents,
    total,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import order_within_groups
from tallyhouse.plans.facts import last_day, get_purchases
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import AMOUNT_TYPE


def refund_rates(staging: DataFrame) -> DataFrame:
    """Aggregate monthly refunds per item, by status and by amount sign as in the retention mart."""
    has_unknown_status = col("status").isNull() | ~col("status").isin(SHIPPED, REFUNDED)
    return (
        staging.filter(is_in_calendar("date_time"))
        .withColumns({"refunded": is_refunded(), "cents": to_cents()})
        .groupBy(trunc(to_day("date_time"), "month").alias("month_start"), "item_id")
        .agg(
            count("*").alias("line_count"),
            count_if("refunded").alias("refunded_lines"),
            (count_if("refunded") / count("*")).alias("refund_rate"),
            total(where="refunded").alias("refunded_amount"),
            count_if(signed_amount() < 0).alias("negative_fact_lines"),
            count_if(has_unknown_status).alias("odd_status_lines"),
        )
    )


def compute_unit_prices(staging: DataFrame) -> DataFrame:
    """Compute unit ``price`` in cents, rounded half up, where quantity and amount are positive."""
    # Integer division is exact and many times faster than decimal division.
    round_up_expr = "cents % quantity >= quantity - cents % quantity"
    return (
        staging.filter("quantity > 0 AND payment_amount > 0")
        .withColumn("cents", to_cents())
        .selectExpr(
            "uniq_id", "item_id", f"cents div quantity + int({round_up_expr}) AS price"
        )
    )


def compute_median_prices(staging: DataFrame) -> DataFrame:
    """Compute each item's exact lower ``median`` price in cents from its price frequencies."""
    price_counts = materialize(
        compute_unit_prices(staging).groupBy("item_id", "price").count()
    )
    return (
        order_within_groups(price_counts, ["price"], group=["item_id"])
        .with_running_sums(lines=col("count"))
        .rows.filter(
            "2 * (lines_so_far - count) < lines_total AND 2 * lines_so_far >= lines_total"
        )
        .selectExpr("item_id", "price AS median")
    )


def price_outliers(staging: DataFrame, factor: int = 5) -> DataFrame:
    """Return order lines with a unit price over ``factor`` times above or below the item median."""
    price, median = col("price"), col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup(
            compute_unit_prices(staging),
            materialize(compute_median_prices(staging)),
            ["item_id"],
            "inner",
        )
        .filter(direction.isNotNull())
        .select(
            "uniq_id",
            "item_id",
            from_cents("price").cast(AMOUNT_TYPE).alias("unit_price"),
            from_cents("median").cast(AMOUNT_TYPE).alias("median_price"),
            direction.alias("direction"),
        )
    )


def repurchase_rates(
    f_sales: DataFrame, d_item: DataFrame, days: int = 90
) -> DataFrame:
    """Compute the share of each item's buyers who buy it, or any item, again within ``days``.

    Each buyer is counted once per item, starting from their first purchase of it. Buyers with an
    incomplete observation window are excluded.
    """
    purchases = get_purchases(f_sales)
    item_purchase_dates = purchases.select(
        "customer_id", "item_id", "order_date"
    ).distinct()
    customer_item_window = Window.partitionBy("customer_id", "item_id").orderBy(
        "order_date"
    )
    first_purchases = (
        item_purchase_dates.withColumns(
            {
                "nth": row_number().over(customer_item_window),
                "same_item_day": lead("order_date").over(customer_item_window),
            }
        )
        .filter("nth = 1")
        .filter(datediff(last_day(purchases), "order_date") >= days)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    next_purchase_dates = (
        purchases.select("customer_id", "order_date")
        .distinct()
        .withColumn("any_item_day", lead("order_date").over(customer_window))
    )
    return (
        first_purchases.join(next_purchase_dates, ["customer_id", "order_date"])
        .groupBy("item_id")
        .agg(
            count("*").alias("buyers"),
            count_if(datediff("same_item_day", "order_date") <= days).alias(
                "same_item_buyers"
            ),
            count_if(datediff("any_item_day", "order_date") <= days).alias(
                "any_item_buyers"
            ),
        )
        .join(d_item, "item_id", "left")
        .selectExpr(
            "item_id",
            "item_name",
            "buyers",
            "same_item_buyers",
            "any_item_buyers",
            "same_item_buyers / buyers AS same_item_rate",
            "any_item_buyers / buyers AS any_item_rate",
        )
    )
