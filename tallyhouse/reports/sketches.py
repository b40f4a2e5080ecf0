"""Approximate reports built on mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
)

from tallyhouse.functions.dates import from_date_id
from tallyhouse.plans.dimensions import DIMENSIONS
from tallyhouse.plans.facts import get_dated_facts, get_purchases
from tallyhouse.reports.customers import classified_sales
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.tables import F_SALES, Table

# 2^14 registers give a standard error of 0.8%, so a 5% tolerance is six standard errors.
_HLL_BITS = 14
# 2^16 retained hashes give a standard error of 0.4%, so 3% is over seven standard errors.
_THETA_BITS = 16
# A quantile's rank error is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000
# A frequent value's count error is at most 0.04% of the total row count.
_MAX_ITEMS_TRACKED = 10_000

_CUSTOMER_SEGMENT_FILTERS = {
    "new_customers": "customer_group = 'new'",
    "returning_customers": "customer_group = 'returning'",
    "refunded_customers": "refund_flag IS NOT NULL",
}
RETENTION_SUMMARIES = Table(
    "mart.retention_summaries",
    {
        "date_id": "int",
        "item_id": "bigint",
        "fact_count": "bigint",
        **dict.fromkeys(_CUSTOMER_SEGMENT_FILTERS, "binary"),
    },
)


def write_retention_summaries(tx: Transaction) -> None:
    """Write HyperLogLog sketches of the new, returning and refunded customers per day and item."""
    sketches = (
        hll_sketch_agg(expr(f"if({condition}, customer_id, NULL)"), _HLL_BITS).alias(
            segment
        )
        for segment, condition in _CUSTOMER_SEGMENT_FILTERS.items()
    )
    grouped_sales = classified_sales(tx.read(F_SALES)).groupBy("date_id", "item_id")
    tx.replace(
        RETENTION_SUMMARIES,
        grouped_sales.agg(count("*").alias("fact_count"), *sketches),
    )


def retention_rollup(summaries: DataFrame) -> DataFrame:
    """Estimate distinct customers per segment, within 5%, for a cube over month and item.

    The mart's distinct counts are not additive, since a customer can appear in many of its rows.
    """
    merge_aggs = [
        F.sum("fact_count").alias("fact_count"),
        *(
            hll_union_agg(segment).alias(segment)
            for segment in _CUSTOMER_SEGMENT_FILTERS
        ),
    ]
    return (
        summaries.groupBy(
            trunc(from_date_id("date_id"), "month").alias("month_start"), "item_id"
        )
        .agg(*merge_aggs)
        .cube("month_start", "item_id")
        .agg(*merge_aggs)
        .select(
            "month_start",
            "item_id",
            "fact_count",
            *(
                hll_sketch_estimate(segment).alias(f"{segment}_estimate")
                for segment in _CUSTOMER_SEGMENT_FILTERS
            ),
        )
    )


def month_overlap(f_sales: DataFrame) -> DataFrame:
    """Estimate the overlap in purchasing customers for each pair of months using theta sketches."""
    monthly_df = (
        get_purchases(f_sales)
        .groupBy(trunc("order_date", "month").alias("month"))
        .agg(theta_sketch_agg("customer_id", _THETA_BITS).alias("sketch"))
        .withColumn("customers", theta_sketch_estimate("sketch"))
        # An unpartitioned window is safe here: the calendar has only 960 months.
        .selectExpr("*", "row_number() OVER (ORDER BY month) AS number")
    )
    earlier_df, later_df = (
        monthly_df.toDF(*(f"{side}_{c}" for c in monthly_df.columns))
        for side in ("earlier", "later")
    )
    overlap = theta_sketch_estimate(
        theta_intersection("earlier_sketch", "later_sketch")
    )
    return (
        later_df.filter("later_number > 1")
        .withColumn("earlier_number", expr("explode(sequence(1, later_number - 1))"))
        .join(earlier_df, "earlier_number")
        .select(
            "earlier_month",
            "later_month",
            "earlier_customers",
            "later_customers",
            least(overlap, "earlier_customers", "later_customers").alias(
                "shared_customers"
            ),
        )
    )


def payment_quantiles(f_sales: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of purchase and refund amounts per quarter and city."""
    quantiles = percentile_approx(
        F.abs("payment_amount"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        get_dated_facts(f_sales.filter("payment_amount != 0"))
        .groupBy(
            trunc("order_date", "quarter").alias("quarter_start"),
            "city_id",
            expr("if(payment_amount > 0, 'purchase', 'refund') AS kind"),
        )
        .agg(count("*").alias("fact_count"), quantiles.alias("at"))
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )


def heavy_hitters(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the cities, customers and items on at least ``share`` of the order lines, in one pass.

    The threshold is lowered by 5% so that an underestimated count can't hide a true heavy hitter.
    """
    threshold = 0.95 * share
    keys = [dimension.key for dimension in DIMENSIONS]
    top_k = int(2 / threshold)
    top_k_exprs = (
        f"approx_top_k({key}, {top_k}, {_MAX_ITEMS_TRACKED}) AS {key}" for key in keys
    )
    return (
        staging.selectExpr("count(*) AS total_lines", *top_k_exprs)
        .unpivot("total_lines", keys, "column_name", "values")
        .selectExpr(
            "column_name",
            "inline(values) AS (member_id, estimated_lines)",
            "total_lines",
        )
        .filter(col("estimated_lines") >= col("total_lines") * threshold)
    )
