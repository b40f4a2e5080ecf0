"""Customer-level reports: segmentation, value and purchase frequency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lag,
    lit,
    median,
    weekofyear,
    when,
)

from tallyhouse.functions.dates import FIRST_DAY, iso_week_date, iso_year
from tallyhouse.functions.money import REFUNDED, from_cents, total
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import order_within_groups
from tallyhouse.plans.facts import get_dated_facts, last_day, get_purchases
from tallyhouse.sources.scratch import materialize

_CUSTOMER_GROUP_EXPR = "if(orders_in_week = 1, 'new', 'returning') AS customer_group"
_MAX_RFM_SCORE = 5


def classified_sales(f_sales: DataFrame) -> DataFrame:
    """Label each fact with its retention mart period, refund flag and customer class."""
    join_keys = ["customer_id", "period_id"]
    facts = get_dated_facts(f_sales).drop("city_id", "cents")
    facts = facts.withColumn("period_id", weekofyear("order_date"))
    order_counts = facts.groupBy(*join_keys).agg(count("*").alias("orders_in_week"))
    return lookup(facts, order_counts, join_keys, counts="orders_in_week").select(
        "id",
        "date_id",
        "item_id",
        "customer_id",
        "quantity",
        "payment_amount",
        "period_id",
        iso_week_date("order_date").alias("period_name"),
        when(col("payment_amount") < 0, REFUNDED).alias("refund_flag"),
        "orders_in_week",
        F.expr(_CUSTOMER_GROUP_EXPR),
    )


def period_classes(f_sales: DataFrame) -> DataFrame:
    """Classify each customer as new or returning per retention mart period.

    ``returning_by_pooling`` flags customers who count as returning only because the mart groups the
    same week number across years.
    """
    # Count distinct years with a bitmap (one bit per year, two longs) to avoid a second shuffle.
    distinct_years_expr = " + ".join(
        f"bit_count(bit_or(if(year div 64 = {word_index}, shiftleft(1L, year % 64), 0L)))"
        for word_index in (0, 1)
    )
    return (
        get_dated_facts(f_sales)
        .withColumn("year", iso_year("order_date") - FIRST_DAY.year)
        .groupBy("customer_id", weekofyear("order_date").alias("period_id"))
        .agg(
            count("*").alias("orders_in_week"),
            F.expr(distinct_years_expr).alias("years_pooled"),
        )
        .selectExpr(
            "customer_id",
            "period_id",
            "orders_in_week",
            _CUSTOMER_GROUP_EXPR,
            "years_pooled",
            "orders_in_week > 1 AND orders_in_week = years_pooled AS returning_by_pooling",
        )
    )


def revenue_pareto(f_sales: DataFrame) -> DataFrame:
    """Rank customers by net revenue: class A covers the first 80% of revenue, B the next 15%."""
    customer_revenue = (
        get_dated_facts(f_sales)
        .groupBy("customer_id")
        .agg(F.sum("cents").alias("cents"))
        .filter("cents > 0")
        .withColumn("highest_first", -col("cents"))
    )
    ranked = order_within_groups(
        customer_revenue, ["highest_first", "customer_id"]
    ).with_running_sums(customers=lit(1), revenue=col("cents"))
    abc_class = (
        when(F.expr("revenue_so_far - cents < 0.80 * revenue_total"), "A")
        .when(F.expr("revenue_so_far - cents < 0.95 * revenue_total"), "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "customer_id",
        from_cents("cents").alias("total_revenue"),
        col("customers_so_far").alias("revenue_rank"),
        from_cents("revenue_so_far").alias("cumulative_revenue"),
        F.expr("revenue_so_far / revenue_total AS cumulative_share"),
        abc_class.alias("abc_class"),
    )


def purchase_days(f_sales: DataFrame) -> DataFrame:
    """Aggregate spend in ``cents`` per customer and purchase date.

    The calendar bounds each customer's row count, so windows partitioned by customer stay small.
    """
    by_customer_day = get_purchases(f_sales).groupBy("customer_id", "order_date")
    return by_customer_day.agg(F.sum("cents").alias("cents"))


def repurchase_intervals(f_sales: DataFrame) -> DataFrame:
    """Summarize the days between each repeat customer's purchases and flag overdue customers."""
    prev_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        purchase_days(f_sales)
        .withColumn("gap", datediff("order_date", prev_date))
        .filter("gap IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).cast("int").alias("purchase_days"),
            F.min("gap").alias("min_gap"),
            F.max("gap").alias("max_gap"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("order_date").alias("latest"),
        )
        .withColumn(
            "days_since_last", datediff(last_day(get_purchases(f_sales)), "latest")
        )
        .selectExpr("* EXCEPT (latest)", "days_since_last > max_gap AS is_overdue")
    )


def compute_rfm_metrics(f_sales: DataFrame) -> DataFrame:
    """Compute each buyer's days since last purchase, number of purchase days and total spend."""
    return (
        purchase_days(f_sales)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("latest"),
            count("*").cast("int").alias("purchase_days"),
            total().alias("spend"),
        )
        .select(
            "customer_id",
            datediff(last_day(get_purchases(f_sales)), "latest").alias("recency_days"),
            "purchase_days",
            "spend",
        )
    )


def rfm_scores(f_sales: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the share of customers ranked strictly lower per metric.

    Only the minimum value for each score is collected, and customers are compared against these
    thresholds. Ties get the same score, and no global sort of customers is needed.
    """
    rfm_metrics = materialize(compute_rfm_metrics(f_sales))
    metric_exprs = {
        "recency_score": "-recency_days",
        "frequency_score": "purchase_days",
        "spend_score": "spend",
    }
    value_counts = (
        rfm_metrics.selectExpr(
            *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
        )
        .unpivot([], None, "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    # The running sum spans all metrics in sequence, and each metric counts every customer once.
    num_customers = f"(seen_total div {len(metric_exprs)})"
    num_lower = f"(seen_so_far - count) % {num_customers}"
    score_col = F.expr(
        f"int(1 + {_MAX_RFM_SCORE} * ({num_lower}) div {num_customers}) AS score"
    )
    thresholds = (
        order_within_groups(value_counts, ["name", "merit"])
        .with_running_sums(seen=col("count"))
        .rows.groupBy("name", score_col)
        .agg(F.min("merit"))
        .collect()
    )
    scores = dict.fromkeys(metric_exprs, lit(1))
    for name, score, threshold in sorted(thresholds):
        scores[name] = when(F.expr(metric_exprs[name]) >= threshold, score).otherwise(
            scores[name]
        )
    return rfm_metrics.withColumns(scores)
