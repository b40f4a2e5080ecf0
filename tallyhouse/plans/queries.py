"""Entry points that run each load job against a directory of input tables.

Each job runs in a temporary warehouse seeded from the inputs, and its result is read back from
there. The inputs are never modified, so these functions serve as dry runs of a load.
"""

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import bootstrap, exports, facts, history
from tallyhouse.plans.bootstrap import create_temp_warehouse
from tallyhouse.plans.fact_repair import repair_facts
from tallyhouse.plans.publishing import publish_mart, read_published
from tallyhouse.plans.release import release_quarantine
from tallyhouse.sources.increments import RawIncrements
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import collect_as_local_relation, new_scratch_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import (
    D_CITY,
    D_CUSTOMER,
    D_ITEM,
    F_SALES,
    INCREMENTS,
    STAGING,
    Table,
)

_RUN_ID = "trial"


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse twice to exercise idempotency, then describe its six core tables."""
    warehouse = Warehouse.temporary(spark)
    for _ in range(2):
        with warehouse.transaction() as tx:
            bootstrap.create_tables(tx, take_over_from=data_dir)
    return bootstrap.describe_tables(warehouse.snapshot(), bootstrap.CORE_TABLES)


def sales_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all of staging to the fact table and return the updated table."""
    warehouse = create_temp_warehouse(
        spark, data_dir, STAGING, D_CUSTOMER, D_ITEM, F_SALES
    )
    with warehouse.transaction() as tx:
        facts.load_facts(tx)
    return warehouse.read(F_SALES)


def sales_fact_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from staging and return each fact with its source order line ID."""
    warehouse = create_temp_warehouse(spark, data_dir, STAGING)
    with warehouse.transaction() as tx:
        facts.rebuild_facts(tx)
    return warehouse.read(F_SALES, "uniq_id").selectExpr("uniq_id", *F_SALES.columns)


def fact_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with staging and return the applied deletes and inserts."""
    with create_temp_warehouse(spark, data_dir, STAGING, F_SALES).transaction() as tx:
        return repair_facts(tx)


def sales_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the facts denormalized with their calendar and dimension attributes."""
    warehouse = create_temp_warehouse(
        spark, data_dir, F_SALES, D_CITY, D_CUSTOMER, D_ITEM
    )
    target_dir = new_scratch_path(spark)
    exports.export_sales_star(warehouse.snapshot(), target_dir)
    return read_published(spark, target_dir, exports.SALES_STAR)


def customer_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all facts for a deterministic 10% sample of customers."""
    warehouse = create_temp_warehouse(spark, data_dir, F_SALES)
    with warehouse.transaction() as tx:
        exports.export_customer_panel(tx)
    return warehouse.read(exports.CUSTOMER_PANEL)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every ingested order line."""
    warehouse = create_temp_warehouse(spark, data_dir, STAGING)
    with warehouse.transaction() as tx:
        history.write_order_versions(tx, read_input(spark, data_dir, INCREMENTS))
    return warehouse.read(history.ORDER_VERSIONS)


def customer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension with validity periods (SCD Type 2)."""
    warehouse = create_temp_warehouse(spark, data_dir, STAGING)
    with warehouse.transaction() as tx:
        history.write_customer_versions(tx)
    return warehouse.read(history.CUSTOMER_VERSIONS)
