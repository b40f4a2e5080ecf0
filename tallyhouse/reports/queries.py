"""Entry points that run each report against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.bootstrap import create_temp_warehouse
from tallyhouse.reports import baskets, customers, items, retention, revenue, sketches
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.tables import D_CITY, D_CUSTOMER, D_ITEM, F_SALES, STAGING


def revenue_slice_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue cube over month, city and item."""
    return revenue.slice_cube(*read_inputs(spark, data_dir, F_SALES, D_CITY, D_ITEM))


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and customers from day to year, with period-over-period comparisons."""
    return revenue.calendar_rollup(read_input(spark, data_dir, F_SALES))


def revenue_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with every column of the calendar dimension."""
    return revenue.by_calendar_day(read_input(spark, data_dir, F_SALES))


def revenue_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per city with trailing-week, year-to-date and prior-year figures."""
    return revenue.daily_trend(read_input(spark, data_dir, F_SALES))


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each item's monthly revenue change into volume, price, assortment and refunds."""
    return revenue.change_bridge(read_input(spark, data_dir, F_SALES))


def revenue_by_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue by customer home city, split into sales in and outside that city."""
    return revenue.by_home_city(
        *read_inputs(spark, data_dir, F_SALES, D_CUSTOMER, D_CITY)
    )


def top_items_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling items per city and month."""
    return revenue.top_items_per_city(*read_inputs(spark, data_dir, F_SALES, D_ITEM))


def item_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refund rates per item and month."""
    return items.refund_rates(read_input(spark, data_dir, STAGING))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose unit price is an outlier relative to the item's median."""
    return items.price_outliers(read_input(spark, data_dir, STAGING))


def item_repurchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each item's buyers who purchase again within 90 days."""
    return items.repurchase_rates(*read_inputs(spark, data_dir, F_SALES, D_ITEM))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four items in customers' same-day purchases."""
    return baskets.frequent_item_sets(read_input(spark, data_dir, F_SALES))


def classified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention mart's source facts, labeled with period and customer class."""
    return customers.classified_sales(read_input(spark, data_dir, F_SALES))


def customer_period_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as new or returning per retention mart period."""
    return customers.period_classes(read_input(spark, data_dir, F_SALES))


def customer_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by net revenue and assign ABC classes."""
    return customers.revenue_pareto(read_input(spark, data_dir, F_SALES))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the intervals between each repeat customer's purchases."""
    return customers.repurchase_intervals(read_input(spark, data_dir, F_SALES))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_input(spark, data_dir, F_SALES))


def retention_iso_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention mart at ISO year-week grain."""
    return retention.iso_weekly(read_input(spark, data_dir, F_SALES))


def retention_by_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-time and repeat customers per month and city."""
    return retention.by_purchase_history(read_input(spark, data_dir, F_SALES))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return retention.cohort_matrix(read_input(spark, data_dir, F_SALES))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, first-time, retained, resurrected and lapsed customers per week."""
    return retention.growth_accounting(read_input(spark, data_dir, F_SALES))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active customer counts."""
    return retention.rolling_active(read_input(spark, data_dir, F_SALES))


def second_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for the time from first to second purchase."""
    return retention.second_purchase_survival(read_input(spark, data_dir, F_SALES))


def retention_after_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-month retention for customers with and without a refund."""
    return retention.after_refund(read_input(spark, data_dir, F_SALES))


def approx_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the mart's customer counts by month and across items using stored sketches."""
    warehouse = create_temp_warehouse(spark, data_dir, F_SALES)
    with warehouse.transaction() as tx:
        sketches.write_retention_summaries(tx)
    return sketches.retention_rollup(warehouse.read(sketches.RETENTION_SUMMARIES))


def approx_month_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of months."""
    return sketches.month_overlap(read_input(spark, data_dir, F_SALES))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment and refund quantiles per city and quarter."""
    return sketches.payment_quantiles(read_input(spark, data_dir, F_SALES))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customers, items and cities in the order lines."""
    return sketches.heavy_hitters(read_input(spark, data_dir, STAGING))
