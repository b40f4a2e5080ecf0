"""Repeat purchase and customer spend models.

Both models hold out the most recent days of facts and return predictions alongside actuals. They
train on the preceding period of the same length, so no data leaks from after the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
)

from tallyhouse.functions.money import total
from tallyhouse.models.holdout import get_cutoff_date
from tallyhouse.models.regression import fit_correction, to_probability
from tallyhouse.plans.facts import get_purchases
from tallyhouse.reports.customers import purchase_days
from tallyhouse.sources.scratch import materialize

_LOOKBACK_DAYS = (30, 90, 180)

# Cap on log spend, above the log of the largest value a monetary total can hold.
_MAX_LOG_SPEND = 42.0


def return_probability(f_sales: DataFrame, days: int = 60) -> DataFrame:
    """Predict the ``probability`` that each customer buys within ``days`` after the cutoff."""
    training, holdout = _build_customer_histories(f_sales, days)
    prior_log_odds = F.expr(
        f"ln({days} + 1) - ln(recency_days + 1)"
    )  # 50% after ``days`` inactive
    log_odds = fit_correction(
        training, "binomial", col("returned"), prior_log_odds, _activity_features()
    )
    return holdout.select(
        "customer_id",
        "recency_days",
        "returned",
        to_probability(log_odds).alias("probability"),
    )


def spend_forecast(f_sales: DataFrame, days: int = 90) -> DataFrame:
    """Compute each customer's ``predicted_spend`` for the ``days`` after the cutoff.

    The fit is on a log scale, so it predicts a typical spend and a few large buyers can't skew it.
    """
    training, holdout = _build_customer_histories(f_sales, days)
    spend_per_day = F.expr("spend / purchase_days")
    features = [*_activity_features(), log1p("past_spend"), log1p(spend_per_day)]
    prior = log1p("past_spend") * 0.8
    log_spend = fit_correction(
        training, "gaussian", log1p("actual_spend"), prior, features
    )
    clipped = greatest(least(log_spend, lit(_MAX_LOG_SPEND)), lit(0.0))
    return holdout.select(
        "customer_id",
        "past_spend",
        "actual_spend",
        F.round(expm1(clipped), 2).alias("predicted_spend"),
    )


def _build_customer_histories(
    f_sales: DataFrame, days: int
) -> tuple[DataFrame, DataFrame]:
    """Return customer snapshots for training (``days`` before the cutoff) and scoring (at it)."""
    cutoff = get_cutoff_date(get_purchases(f_sales), days)
    snapshots = materialize(
        _build_snapshots(
            purchase_days(f_sales), [cutoff - timedelta(days), cutoff], days
        )
    )
    return snapshots.filter(col("as_of") < cutoff), snapshots.filter(
        col("as_of") == cutoff
    )


def _build_snapshots(
    daily_spend: DataFrame, as_of_dates: list[date], days: int
) -> DataFrame:
    """Compute customer features as of each date, with labels from the following ``days``."""
    return (
        daily_spend.withColumn("as_of", explode(lit(as_of_dates)))
        .withColumn("age", datediff("as_of", "order_date"))
        .filter(col("age") >= -days)
        .groupBy("customer_id", "as_of")
        .agg(
            F.expr("min(if(age >= 0, age, NULL)) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age >= 0) AS purchase_days"),
            *(
                F.expr(f"count_if(age >= 0 AND age < {n}) AS days_in_{n}")
                for n in _LOOKBACK_DAYS
            ),
            total(where="age >= 0").alias("spend"),
            total(where=f"age >= 0 AND age < {days}").alias("past_spend"),
            total(where="age < 0").alias("actual_spend"),
            F.expr("min(age) < 0 AS returned"),
        )
        .filter("purchase_days > 0")
    )


def _activity_features() -> list[Column]:
    lookback_cols = (f"days_in_{n}" for n in _LOOKBACK_DAYS)
    count_cols = ["recency_days", "tenure_days", "purchase_days", *lookback_cols]
    # Purchases expected since the last one, at the customer's historical purchase rate.
    missed_purchases = (
        "recency_days * purchase_days / (tenure_days - recency_days + 30)"
    )
    return [F.expr(f"log1p({expr})") for expr in (*count_cols, missed_purchases)]
