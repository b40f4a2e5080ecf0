"""Entry points that run each audit on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import feed, integrity, lineage, mart_bias, star_schema
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import D_CITY, D_CUSTOMER, D_ITEM, F_SALES, INCREMENTS, STAGING

_DIMENSIONS = (D_CITY, D_CUSTOMER, D_ITEM)


def feed_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List increment lines that fail staging constraints, with the violated column and rule."""
    with Warehouse.temporary(spark).transaction() as tx:
        return feed.constraint_violations(tx, read_input(spark, data_dir, INCREMENTS))


def feed_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what keep-first deduplication drops from each increment."""
    return feed.duplicate_report(read_input(spark, data_dir, INCREMENTS))


def feed_line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delivered line's load outcome, superseding line and booked amount."""
    tables = read_inputs(spark, data_dir, INCREMENTS, STAGING, D_CUSTOMER, D_ITEM)
    return lineage.line_lineage(*tables)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each increment to detect drift in the source data."""
    return feed.column_profile(read_input(spark, data_dir, INCREMENTS))


def increment_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing days, redelivered rows, old-format lines and late-arriving orders."""
    return feed.delivery_audit(read_input(spark, data_dir, INCREMENTS))


def refund_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds that a file without a status column would silently overwrite."""
    return feed.refund_overwrites(*read_inputs(spark, data_dir, INCREMENTS, STAGING))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each increment restates prior days' revenue."""
    return feed.revenue_restatement(*read_inputs(spark, data_dir, INCREMENTS, STAGING))


def refund_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refund delay distribution, to estimate when a day's revenue is final."""
    return feed.refund_delays(*read_inputs(spark, data_dir, INCREMENTS, STAGING))


def dimension_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new cities, customers and items that the dimension loads would reject."""
    return star_schema.dimension_rejects(
        *read_inputs(spark, data_dir, STAGING, *_DIMENSIONS)
    )


def mart_load_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each star schema constraint before loading."""
    return star_schema.load_preflight(
        *read_inputs(spark, data_dir, STAGING, *_DIMENSIONS)
    )


def mart_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table and unreferenced dimension members."""
    return star_schema.unmatched_members(
        *read_inputs(spark, data_dir, F_SALES, *_DIMENSIONS)
    )


def dimension_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale names in the insert-only dimensions."""
    return star_schema.name_drift(*read_inputs(spark, data_dir, STAGING, *_DIMENSIONS))


def fact_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that repeated loads may have duplicated."""
    return star_schema.duplicate_facts(read_input(spark, data_dir, F_SALES))


def fact_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the fact table by day and city."""
    return star_schema.staging_reconciliation(
        *read_inputs(spark, data_dir, STAGING, F_SALES)
    )


def retention_class_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers misclassified in the retention mart due to duplicate or missing facts."""
    return mart_bias.class_errors(*read_inputs(spark, data_dir, STAGING, F_SALES))


def second_account_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly count and share of first-time customers that are duplicate accounts."""
    return mart_bias.second_accounts(read_input(spark, data_dir, STAGING))


def warehouse_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every key, width and not-null constraint in the stored tables."""
    return integrity.integrity_report(
        *read_inputs(spark, data_dir, STAGING, *_DIMENSIONS, F_SALES)
    )
