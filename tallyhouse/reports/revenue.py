"""Revenue reports by date, city and item. Refunds are included unless a column says otherwise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    row_number,
    trunc,
    when,
    year,
)

from tallyhouse.functions.dates import is_weekend
from tallyhouse.functions.money import from_cents, total
from tallyhouse.operators.gaps import fill_gaps
from tallyhouse.plans.calendar import D_CALENDAR, calendar
from tallyhouse.plans.facts import get_dated_facts
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import TOTAL_TYPE

_GRAINS = ("day", "week", "month", "quarter", "year")

# Exactly 52 weeks, so that year-over-year comparisons use the same weekday.
_YOY_OFFSET_DAYS = 364


def slice_cube(f_sales: DataFrame, d_city: DataFrame, d_item: DataFrame) -> DataFrame:
    """Build a sales cube over month, city and item. Null marks a rolled-up dimension."""
    base_totals_df = (
        get_dated_facts(f_sales)
        .groupBy(
            trunc("order_date", "month").alias("month_start"), "city_id", "item_id"
        )
        .agg(
            F.expr("count(*) AS facts"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(greatest(cents, 0)) AS gross"),
            F.expr("sum(least(cents, 0)) AS refunds"),
        )
    )
    measures = {
        "fact_count": F.sum("facts"),
        "units": F.expr("coalesce(sum(units), 0)"),
        "gross_revenue": total("gross"),
        "refund_amount": total("refunds"),
        "total_revenue": total("gross + refunds"),
    }
    # The cube expands each input row into eight grouping sets, so run it on pre-aggregated data.
    cube_df = base_totals_df.cube("month_start", "city_id", "item_id").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        cube_df.join(d_city, "city_id", "left")
        .join(d_item, "item_id", "left")
        .selectExpr(
            "month_start", "city_id", "item_id", "city_name", "item_name", *measures
        )
    )


def change_bridge(f_sales: DataFrame) -> DataFrame:
    """Decompose each item's month-over-month revenue change into five effects.

    Sales are the facts with a positive amount and quantity. If an item sold in both months, the
    change in sales is split into ``volume_effect`` (the change in units at the prior month's price)
    and ``price_effect``; otherwise it is ``assortment_effect``. ``refund_effect`` is the change in
    refunds, and ``other_effect`` is the change in payments without a positive quantity.
    """
    is_sale = "cents > 0 AND quantity > 0"
    measures = {
        "sales": f"if({is_sale}, cents, 0)",
        "units": f"CAST(if({is_sale}, quantity, 0) AS decimal(19, 0))",
        "refunds": "least(cents, 0)",
        "revenue": "coalesce(cents, 0)",
    }
    monthly_df = materialize(
        get_dated_facts(f_sales)
        .groupBy(trunc("order_date", "month").alias("month"), "item_id")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()))
    )
    min_month, max_month = (
        monthly_df.agg(agg_fn("month")).scalar() for agg_fn in (F.min, F.max)
    )
    # Emit each row twice: with sign +1 for its own month and -1 for the following month.
    stack_expr = "stack(2, month, 1, add_months(month, 1), -1) AS (month_start, sign)"
    deltas_df = (
        monthly_df.selectExpr("*", stack_expr)
        .filter((col("month_start") > min_month) & (col("month_start") <= max_month))
        .groupBy("month_start", "item_id")
        .agg(
            *(F.expr(f"sum(sign * {name}) AS {name}") for name in measures),
            *(
                F.expr(f"max(if(sign < 0, {name}, 0)) AS old_{name}")
                for name in ("sales", "units")
            ),
            F.expr("count_if(units > 0) = 2 AS sold_in_both"),
        )
    )
    # Round to cents with integer arithmetic; decimal division would cause double rounding.
    numerator = "(2 * abs(units) * old_sales + old_units)"
    magnitude = f"({numerator} - {numerator} % (2 * old_units)) / (2 * old_units)"
    volume = f"CAST(if(sold_in_both, {magnitude}, 0) AS decimal(34, 0))"
    return deltas_df.withColumn(
        "volume", F.expr(f"if(units < 0, -{volume}, {volume})")
    ).select(
        "month_start",
        "item_id",
        from_cents("revenue").alias("revenue_change"),
        F.expr("CAST(volume * 0.01 AS decimal(38, 2)) AS volume_effect"),
        F.expr(
            "CAST(if(sold_in_both, sales - volume, 0) * 0.01 AS decimal(38, 2)) price_effect"
        ),
        from_cents("if(sold_in_both, 0, sales)").alias("assortment_effect"),
        from_cents("refunds").alias("refund_effect"),
        from_cents("revenue - sales - refunds").alias("other_effect"),
    )


def calendar_rollup(f_sales: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct customers by day, week, month, quarter and year.

    A customer is counted on their first order date in each period. Unlike distinct counts, these
    counts are additive, so every grain can be rolled up from the daily aggregates.
    """
    # Each window partition has at most one row per day.
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    day, prev_day = col("order_date"), col("seen")
    first_order_counts = (
        count_if(prev_day.isNull() | (prev_day < _period_start(day, lit(grain)))).alias(
            grain
        )
        for grain in _GRAINS
    )
    daily_df = (
        get_dated_facts(f_sales)
        .groupBy("customer_id", "order_date")
        .agg(F.sum("cents").alias("cents"))
        .withColumn("seen", lag("order_date").over(customer_window))
        .groupBy("order_date")
        .agg(F.sum("cents").alias("cents"), *first_order_counts)
    )
    periods_df = (
        daily_df.unpivot(["order_date", "cents"], None, "grain", "customers")
        .withColumn("is_weekend", is_weekend("order_date"))
        .groupBy("grain", _period_start(day, col("grain")).alias("period_start"))
        .agg(
            total().alias("total_revenue"),
            total(where="is_weekend").alias("weekend_revenue"),
            F.sum("customers").alias("customers"),
        )
    )
    grain_window = Window.partitionBy("grain").orderBy("period_start")
    prev_period_start = _period_start(col("period_start") - 1, col("grain"))
    is_consecutive = lag("period_start").over(grain_window) == prev_period_start
    return periods_df.withColumn(
        "previous_revenue",
        when(is_consecutive, lag("total_revenue").over(grain_window)),
    )


def by_calendar_day(f_sales: DataFrame) -> DataFrame:
    """Return daily totals joined to the calendar dimension, for slicing by any date attribute."""
    daily_df = (
        get_dated_facts(f_sales)
        .groupBy("date_id")
        .agg(
            count("*").alias("fact_count"),
            total().alias("total_revenue"),
            total(where="cents < 0").alias("refund_amount"),
        )
    )
    return daily_df.join(
        broadcast(calendar(f_sales.sparkSession)), "date_id"
    ).selectExpr(*D_CALENDAR.columns, "fact_count", "total_revenue", "refund_amount")


def compute_daily_city_revenue(f_sales: DataFrame) -> DataFrame:
    """Return ``revenue`` for each city and date present in the fact table."""
    return (
        get_dated_facts(f_sales)
        .groupBy("city_id", "order_date")
        .agg(total().alias("revenue"))
    )


def daily_trend(f_sales: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per city, with rolling 7-day, YTD and prior-year values."""
    daily_df = fill_gaps(
        compute_daily_city_revenue(f_sales), "order_date", group=["city_id"]
    )
    city_window = Window.partitionBy("city_id").orderBy("order_date")
    ytd_window = Window.partitionBy("city_id", year("order_date")).orderBy("order_date")
    return daily_df.withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(city_window.rowsBetween(-6, 0))
            .cast(TOTAL_TYPE),
            "revenue_ytd": F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE),
            "revenue_year_before": lag("revenue", _YOY_OFFSET_DAYS).over(city_window),
        }
    )


def by_home_city(
    f_sales: DataFrame, d_customer: DataFrame, d_city: DataFrame
) -> DataFrame:
    """Return revenue by quarter and customer home city, with the amount spent in other cities."""
    home_cities_df = d_customer.selectExpr("customer_id", "city_id AS home_city_id")
    customer_totals_df = (
        get_dated_facts(f_sales)
        .groupBy(
            "customer_id",
            trunc("order_date", "quarter").alias("quarter_start"),
            "city_id",
        )
        .agg(F.sum("cents").alias("cents"))
        .join(home_cities_df, "customer_id", "left")
        .groupBy("customer_id", "quarter_start", "home_city_id")
        .agg(
            F.expr("sum(cents) AS cents"),
            F.expr("sum(if(city_id != home_city_id, cents, 0)) AS away_cents"),
        )
    )
    city_names_df = d_city.selectExpr(
        "city_id AS home_city_id", "city_name AS home_city_name"
    )
    return (
        customer_totals_df.groupBy("quarter_start", "home_city_id")
        .agg(
            count("*").alias("customers"),
            total().alias("total_revenue"),
            total("away_cents").alias("away_revenue"),
        )
        .join(city_names_df, "home_city_id", "left")
        .select(
            "quarter_start",
            "home_city_id",
            "home_city_name",
            "customers",
            "total_revenue",
            "away_revenue",
        )
    )


def top_items_per_city(
    f_sales: DataFrame, d_item: DataFrame, top: int = 5
) -> DataFrame:
    """Return the top items by revenue per city and month, breaking ties by lowest item ID."""
    group_cols = ["month_start", "city_id"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("total_revenue"), "item_id"
    )
    return (
        get_dated_facts(f_sales)
        .withColumn("month_start", trunc("order_date", "month"))
        .groupBy(*group_cols, "item_id")
        .agg(
            total().alias("total_revenue"),
            count_distinct("customer_id").alias("customers"),
        )
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= top)
        .join(d_item, "item_id", "left")
        .select(
            *group_cols,
            "item_rank",
            "item_id",
            "item_name",
            "total_revenue",
            "customers",
        )
    )


def _period_start(day: Column, grain: Column) -> Column:
    """Truncate ``day`` to the start of its period at the given grain."""
    return when(grain == "day", day).otherwise(call_function("trunc", day, grain))
