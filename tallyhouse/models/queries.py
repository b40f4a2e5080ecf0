"""Entry points that run each model on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    accounts,
    anomalies,
    city_forecast,
    customer_states,
    customer_value,
    recommendations,
    refund_risk,
    segments,
)
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.tables import D_CUSTOMER, F_SALES, INCREMENTS, STAGING


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids by matching name and city."""
    return accounts.account_groups(read_input(spark, data_dir, STAGING))


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs with the probability that they belong to the same person."""
    return accounts.match_accounts(*read_inputs(spark, data_dir, STAGING, D_CUSTOMER))


def customer_state_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project idle, new and returning customer counts twelve weeks ahead."""
    return customer_states.project_states(read_input(spark, data_dir, F_SALES))


def city_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of each city's daily revenue, alongside actuals."""
    return city_forecast.forecast_revenue(read_input(spark, data_dir, F_SALES))


def customer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 60 days."""
    return customer_value.return_probability(read_input(spark, data_dir, F_SALES))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spend over a 90-day horizon."""
    return customer_value.spend_forecast(read_input(spark, data_dir, F_SALES))


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the refund probability of each order line in the last 90 days."""
    return refund_risk.refund_probability(read_input(spark, data_dir, STAGING))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five segments by recency, frequency and spend."""
    return segments.segment_customers(read_input(spark, data_dir, F_SALES))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items to each customer that they haven't bought yet."""
    return recommendations.recommend_items(read_input(spark, data_dir, F_SALES))


def increment_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pending increments for anomalies and flag those to hold back."""
    return anomalies.score_increments(
        *read_inputs(spark, data_dir, INCREMENTS, STAGING)
    )
