"""Daily revenue forecasts per city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    log,
    percentile,
    try_divide,
    when,
)

from tallyhouse.models.holdout import get_cutoff_date
from tallyhouse.reports.revenue import compute_daily_city_revenue
from tallyhouse.sources.scratch import materialize

_RECENT_DAYS = 4 * 7
_MAX_DAILY_GROWTH = 0.01

# Growth tends to slow, so only this fraction of the trend is extrapolated.
_GROWTH_DAMPING = 0.5

# Sampling noise of the recent median, as a fraction of the 10th to 90th percentile range over all
# days. This is 1.5 standard errors for a normal distribution.
_SHIFT_NOISE_LEVEL = 0.73 / _RECENT_DAYS**0.5


def forecast_revenue(
    f_sales: DataFrame, days: int = 28, half_life_days: float = 63
) -> DataFrame:
    """Return each city's actual and predicted daily revenue, holding out the last ``days`` days.

    Weekly seasonality and trend are fitted on total revenue, because a single city is too noisy.
    Only the share of that curve is estimated per city. All history up to the cutoff is used, with
    exponentially decaying weights that halve every ``half_life_days``.
    """
    revenue = materialize(compute_daily_city_revenue(f_sales))
    cutoff = lit(get_cutoff_date(revenue, days))
    revenue = revenue.select(
        "city_id", datediff("order_date", cutoff).alias("ahead"), "revenue"
    )
    weight = F.pow(lit(2.0), col("ahead") / half_life_days)
    dense_revenue = (
        revenue.groupBy("city_id")
        .agg(F.min("ahead").alias("start"))
        .filter("start <= 0")
        .selectExpr("city_id", f"explode(sequence(start, {days})) AS ahead")
        .join(revenue, ["city_id", "ahead"], "left")
        .withColumn("revenue", F.expr("coalesce(revenue, 0)"))
    )

    # The broadcast and city windows stay small: one curve per weekday, one row per city and day.
    curves = broadcast(_fit_weekday_curves(revenue, weight))
    curve = F.expr(f"exp(level + growth * ahead * if(ahead > 0, {_GROWTH_DAMPING}, 1))")
    return (
        dense_revenue.join(curves, F.expr("pmod(ahead, 7) = weekday"), "left")
        .withColumn("curve", curve)
        .withColumn("share", _estimate_city_share(weight))
        .filter("ahead > 0")
        .select(
            "city_id",
            date_add(cutoff, "ahead").alias("order_date"),
            col("revenue").alias("actual_revenue"),
            F.expr("round(coalesce(share * curve, 0), 2) AS predicted_revenue"),
        )
    )


def _estimate_city_share(weight: Column) -> Column:
    """Estimate a city's share of the curve, adjusted for any recent shift beyond sampling noise.

    The baseline and recent shares are both medians, so they are robust to outlier payments.
    """
    city_window = Window.partitionBy("city_id")
    past_share = F.expr("if(ahead <= 0, revenue / curve, NULL)")
    percentiles = percentile(past_share, [0.1, 0.5, 0.9], ceil(1e6 * weight)).over(
        city_window
    )
    p10, median, p90 = (percentiles[i] for i in range(3))
    shift = (
        F.median(when(col("ahead") > -_RECENT_DAYS, past_share)).over(city_window)
        - median
    )
    noise = _SHIFT_NOISE_LEVEL * (p90 - p10)
    return median + when(F.abs(shift) > noise, shift - noise**2 / shift).otherwise(0)


def _fit_weekday_curves(revenue: DataFrame, weight: Column) -> DataFrame:
    """Fit log total revenue by least squares: a ``level`` per weekday and a shared ``growth``."""
    # Adding 1 keeps rounding error from being fitted as a trend when no weekday occurs twice.
    slope = F.expr("sum(covariation) OVER () / (sum(variation) OVER () + 1)")
    growth = greatest(least(slope, lit(_MAX_DAILY_GROWTH)), lit(-_MAX_DAILY_GROWTH))

    def weighted_sum(expr: str) -> Column:
        return F.sum(weight * F.expr(expr))

    mean_y, mean_x = (
        try_divide(weighted_sum(name), weighted_sum("1"))
        for name in ("height", "ahead")
    )
    return (
        revenue.filter("ahead <= 0")
        .groupBy("ahead")
        .agg(log(F.sum("revenue")).alias("height"))
        .filter("height IS NOT NULL")
        .groupBy(F.expr("pmod(ahead, 7) AS weekday"))
        .agg(
            mean_y.alias("mean_height"),
            mean_x.alias("middle"),
            (weighted_sum("height * ahead") - mean_y * weighted_sum("ahead")).alias(
                "covariation"
            ),
            (weighted_sum("pow(ahead, 2)") - mean_x * weighted_sum("ahead")).alias(
                "variation"
            ),
        )
        .withColumn("growth", growth)
        .selectExpr("weekday", "growth", "mean_height - growth * middle AS level")
    )
