"""Retention reports that the mart cannot provide because it groups week numbers across years.

Each report first aggregates the facts to one row per customer and day, week or month, so that
per-customer window partitions are bounded by the calendar rather than by the number of facts.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    first,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    struct,
    trunc,
    try_divide,
)

from tallyhouse.functions.dates import from_date_id, iso_week, month_index
from tallyhouse.functions.money import total
from tallyhouse.operators.gaps import fill_gaps
from tallyhouse.plans.facts import get_dated_facts, last_day, get_purchases
from tallyhouse.plans.retention_mart import MEASURES, tally_customers, to_sales
from tallyhouse.reports.customers import purchase_days
from tallyhouse.tables import TOTAL_TYPE

_ACTIVE_WINDOW_DAYS = (1, 7, 30)


def iso_weekly(f_sales: DataFrame) -> DataFrame:
    """Compute the retention mart with one row per ISO year-week and item."""
    sales = to_sales(f_sales).withColumn(
        "week_start", trunc(from_date_id("date_id"), "week")
    )
    return tally_customers(sales, period="week_start", grain="week_start").select(
        "week_start", iso_week("week_start").alias("period_name"), "item_id", *MEASURES
    )


def by_purchase_history(f_sales: DataFrame) -> DataFrame:
    """Compare first-time and repeat customers per month and city, using full purchase history."""
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    return (
        get_purchases(f_sales)
        .groupBy(
            "customer_id", trunc("order_date", "month").alias("month_start"), "city_id"
        )
        .agg(F.sum("cents").alias("cents"))
        .withColumn("is_repeat", col("month_start") > first_month)
        .groupBy("month_start", "city_id")
        .agg(
            expr("count_if(NOT is_repeat) AS first_time_customers"),
            expr("count_if(is_repeat) AS repeat_customers"),
            total(where="NOT is_repeat").alias("first_time_revenue"),
            total(where="is_repeat").alias("repeat_revenue"),
            expr("count_if(is_repeat) / count(*) AS repeat_share"),
        )
    )


def cohort_matrix(f_sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    purchases = get_purchases(f_sales)
    cohort_activity = (
        purchases.groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("cents").alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", month_index("month") - month_index("cohort_month"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"), total().alias("revenue"))
    )
    last_month = purchases.agg(F.max(month_index("order_date"))).scalar()
    max_age = last_month - month_index("cohort_month")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return fill_gaps(
        cohort_activity, "months_since", group=["cohort_month"], until=max_age
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention_rate"),
        "revenue",
        F.sum("revenue")
        .over(cohort_window)
        .cast(TOTAL_TYPE)
        .alias("cumulative_revenue"),
    )


def growth_accounting(f_sales: DataFrame) -> DataFrame:
    """Count active, first-time, retained, resurrected and lapsed customers per week."""
    prev_active_week = lag("week_start").over(_customer_window("week_start"))
    weekly_counts = (
        get_purchases(f_sales)
        .select("customer_id", trunc("order_date", "week").alias("week_start"))
        .distinct()
        .withColumn("days_away", datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            expr("count(*) AS active_customers"),
            expr("count_if(days_away IS NULL) AS first_time_customers"),
            expr("count_if(days_away = 7) AS retained_customers"),
            expr("count_if(days_away > 7) AS resurrected_customers"),
        )
    )
    prev_active_count = lag("active_customers", default=0).over(
        Window.orderBy("week_start")
    )
    return fill_gaps(weekly_counts, "week_start", step=7).withColumn(
        "lapsed_customers", prev_active_count - col("retained_customers")
    )


def rolling_active(f_sales: DataFrame) -> DataFrame:
    """Compute exact distinct buyer counts over trailing 1-day, 7-day and 30-day windows.

    Each purchase starts an activity interval that ends at the customer's next purchase or after the
    window length. A customer's intervals never overlap, so no distinct aggregation is needed.
    """
    max_days = max(_ACTIVE_WINDOW_DAYS)
    next_purchase = lead("order_date").over(_customer_window("order_date"))
    interval_counts = (
        purchase_days(f_sales)
        .withColumn(
            "length", least(datediff(next_purchase, "order_date"), lit(max_days))
        )
        .groupBy("order_date", "length")
        .count()
    )
    # The data is now aggregated to at most 30 rows per day.
    daily_counts = (
        interval_counts.selectExpr(
            "*", "datediff(max(order_date) OVER (), order_date) AS days_left"
        )
        .selectExpr("*", "explode(sequence(0, least(length - 1, days_left))) AS age")
        .groupBy(expr("order_date + age AS order_date"))
        .agg(
            *(
                expr(f"sum(if(age < {n}, count, 0)) AS active_{n}d")
                for n in _ACTIVE_WINDOW_DAYS
            )
        )
    )
    stickiness = try_divide("active_1d", "active_30d")
    return fill_gaps(daily_counts, "order_date").withColumn("stickiness", stickiness)


def second_purchase_survival(f_sales: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days to second purchase per quarterly cohort."""
    purchase_window = _customer_window("order_date")
    observation_end = coalesce("second_day", last_day(get_purchases(f_sales)))
    duration_counts = (
        purchase_days(f_sales)
        .withColumn("nth", row_number().over(purchase_window))
        .withColumn("second_day", lead("order_date").over(purchase_window))
        .filter("nth = 1")
        .withColumn("duration_days", datediff(observation_end, "order_date"))
        .groupBy(
            trunc("order_date", "quarter").alias("cohort_quarter"), "duration_days"
        )
        .agg(
            count("*").alias("customers"),
            count("second_day").alias("returned_customers"),
        )
    )
    cohort_window = Window.partitionBy("cohort_quarter")
    at_risk = F.sum("customers").over(cohort_window.orderBy(desc("duration_days")))
    survival = product(expr("1 - returned_customers / at_risk"))
    return (
        duration_counts.withColumn("at_risk", at_risk)
        .select("cohort_quarter", "duration_days", "at_risk", "returned_customers")
        .filter("returned_customers > 0")
        .withColumn(
            "not_returned_share", survival.over(cohort_window.orderBy("duration_days"))
        )
    )


def after_refund(f_sales: DataFrame) -> DataFrame:
    """Compare next-month retention for each month's customers with and without a refund."""
    next_activity = lead(struct("month_start", "bought", "cents"))
    monthly_retention = (
        get_dated_facts(f_sales)
        .groupBy("customer_id", trunc("order_date", "month").alias("month_start"))
        .agg(
            expr("count_if(cents < 0) > 0 AS had_refund"),
            expr("count_if(cents > 0) > 0 AS bought"),
            expr("sum(cents) AS cents"),
        )
        .withColumn("next", next_activity.over(_customer_window("month_start")))
        .withColumn(
            "next",
            expr("if(next.month_start = add_months(month_start, 1), next, NULL)"),
        )
        .groupBy("month_start", "had_refund")
        .agg(
            expr("count(*) AS customers"),
            expr("count_if(next.bought) AS returned_customers"),
            expr("count_if(next.bought) / count(*) AS return_rate"),
            total("next.cents").alias("next_month_revenue"),
        )
    )
    return (
        monthly_retention.selectExpr("*", "max(month_start) OVER () AS last_month")
        .filter("month_start < last_month")
        .drop("last_month")
    )


def _customer_window(order_col: str) -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(order_col)
