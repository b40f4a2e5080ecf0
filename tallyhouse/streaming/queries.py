"""Single-call entry points for the streaming jobs. Each streams all available data from an input
directory into a temporary warehouse and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.bootstrap import create_temp_warehouse
from tallyhouse.sources.increments import RawIncrements
from tallyhouse.sources.inputs import stream_input
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import refunds, totals, visits
from tallyhouse.tables import D_CITY, D_CUSTOMER, F_SALES, INCREMENTS, STAGING


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per day and city, using the latest version of each order line."""
    warehouse = create_temp_warehouse(spark, data_dir, D_CITY)
    totals.track_daily_revenue(warehouse, stream_input(spark, data_dir, INCREMENTS))
    return warehouse.read(totals.DAILY_REVENUE)


def stream_retention_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention mart from a stream of sales facts."""
    warehouse = Warehouse.temporary(spark)
    totals.track_retention(warehouse, stream_input(spark, data_dir, F_SALES))
    return warehouse.read(totals.LIVE_RETENTION)


def stream_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund in the feed to its original shipment."""
    warehouse = Warehouse.temporary(spark)
    refunds.track_refund_matches(warehouse, stream_input(spark, data_dir, INCREMENTS))
    return warehouse.read(refunds.REFUND_MATCHES)


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines and refunds per item and 7-day sliding window, flagging high refund rates."""
    warehouse = Warehouse.temporary(spark)
    totals.track_refund_alerts(warehouse, stream_input(spark, data_dir, INCREMENTS))
    return warehouse.read(totals.REFUND_ALERTS)


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize order lines into customer visits."""
    warehouse = Warehouse.temporary(spark)
    visits.track_visits(warehouse, stream_input(spark, data_dir, STAGING))
    return warehouse.read(visits.VISITS)
