"""The cutoff date between a model's training and holdout periods."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import FIRST_DAY


def get_cutoff_date(df: DataFrame, holdout_days: int) -> date:
    """Return the date ``holdout_days`` before the latest ``order_date``."""
    max_date = df.agg(F.max("order_date")).first()[0]
    return (max_date or FIRST_DAY) - timedelta(holdout_days)
