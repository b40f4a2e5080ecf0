"""CLI commands. Each function is a command and each parameter is one of its options.

``warehouse`` is the root folder of a warehouse, ``inputs`` a folder of input tables and ``landing``
the folder of raw CSV increments.
"""

import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import feed, integrity, lineage, mart_bias, star_schema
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
from tallyhouse.plans import (
    dimensions,
    exports,
    fact_repair,
    facts,
    history,
    maintenance,
    retention_mart,
    runs,
)
from tallyhouse.plans.backfill import backfill_staging
from tallyhouse.plans.bootstrap import CORE_TABLES, create_tables, describe_tables
from tallyhouse.plans.null_words import COMMON_NULL_WORDS, load_with_null_words
from tallyhouse.plans.publishing import publish_mart
from tallyhouse.plans.release import release_quarantine
from tallyhouse.plans.rollback import standing_lines, withdraw_increments
from tallyhouse.plans.staging import read_csv_increments
from tallyhouse.reports import baskets, customers, items, retention, revenue, sketches
from tallyhouse.sources.increments import RawIncrements
from tallyhouse.sources.inputs import read_input, stream_input
from tallyhouse.sources.landing import land_increments, read_landed
from tallyhouse.sources.views import run_sql
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import ingest, refunds, totals, visits
from tallyhouse.tables import D_CITY, D_CUSTOMER, D_ITEM, F_SALES, INCREMENTS, STAGING


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {
        f"{func.__module__.rpartition('.')[2]}.{func.__name__}": func
        for func in functions
    }


REPORTS = _index_by_name(
    feed.column_profile,
    feed.delivery_audit,
    feed.duplicate_report,
    feed.refund_delays,
    feed.refund_overwrites,
    feed.revenue_restatement,
    lineage.line_lineage,
    star_schema.dimension_rejects,
    star_schema.duplicate_facts,
    star_schema.load_preflight,
    star_schema.name_drift,
    star_schema.staging_reconciliation,
    star_schema.unmatched_members,
    integrity.integrity_report,
    mart_bias.class_errors,
    mart_bias.second_accounts,
    revenue.by_calendar_day,
    revenue.by_home_city,
    revenue.calendar_rollup,
    revenue.change_bridge,
    revenue.daily_trend,
    revenue.slice_cube,
    revenue.top_items_per_city,
    items.price_outliers,
    items.refund_rates,
    items.repurchase_rates,
    baskets.frequent_item_sets,
    customers.classified_sales,
    customers.period_classes,
    customers.repurchase_intervals,
    customers.revenue_pareto,
    customers.rfm_scores,
    retention.after_refund,
    retention.by_purchase_history,
    retention.cohort_matrix,
    retention.growth_accounting,
    retention.iso_weekly,
    retention.rolling_active,
    retention.second_purchase_survival,
    sketches.heavy_hitters,
    sketches.month_overlap,
    sketches.payment_quantiles,
    sketches.retention_rollup,
    accounts.account_groups,
    accounts.match_accounts,
    anomalies.score_increments,
    city_forecast.forecast_revenue,
    customer_states.project_states,
    customer_value.return_probability,
    customer_value.spend_forecast,
    recommendations.recommend_items,
    refund_risk.refund_probability,
    segments.segment_customers,
)

# Maps report parameter names to warehouse tables.
REPORT_TABLES = {
    "staging": STAGING,
    "d_city": D_CITY,
    "d_customer": D_CUSTOMER,
    "d_item": D_ITEM,
    "f_sales": F_SALES,
    "summaries": sketches.RETENTION_SUMMARIES,
}

STREAMS = {
    "feed-landing": (ingest.land_feed, INCREMENTS),
    "staging-upsert": (ingest.upsert_lines, INCREMENTS),
    "new-customers": (ingest.spot_new_customers, INCREMENTS),
    "daily-revenue": (totals.track_daily_revenue, INCREMENTS),
    "refund-alerts": (totals.track_refund_alerts, INCREMENTS),
    "refund-matches": (refunds.track_refund_matches, INCREMENTS),
    "retention": (totals.track_retention, F_SALES),
    "visits": (visits.track_visits, STAGING),
}


class UsageError(ValueError):
    """Raised when a command is given invalid options."""


def bootstrap(warehouse: Warehouse, inputs: str | None = None) -> DataFrame:
    """Create missing tables, optionally seeding them from a previous warehouse's tables."""
    with warehouse.transaction() as tx:
        create_tables(tx, take_over_from=inputs)
    return describe_tables(warehouse.snapshot(), CORE_TABLES)


def land(
    spark: SparkSession, inputs: str, landing: str, day: date | None = None
) -> DataFrame:
    """Write the raw increments to the landing folder, optionally for a single day."""
    raw = RawIncrements.from_inputs(spark, inputs)
    return land_increments(raw.of_day(day) if day else raw, landing)


def nightly(
    warehouse: Warehouse,
    landing: str,
    run_date: date | None = None,
    strict: bool = False,
    replace_facts: bool = False,
    null_words: Sequence[str] = (),
) -> DataFrame:
    """Load yesterday's CSV increment into staging, dimensions, facts and the mart."""
    before = warehouse.snapshot()
    day = runs.day_to_load(run_date or date.today())
    options = {
        "strict": strict,
        "replace_facts": replace_facts,
        "null_words": null_words,
    }
    runs.run_from_csv(warehouse, landing, f"nightly {day}", day=day, **options)
    return runs.summarize_run(before, warehouse.snapshot())


def load_landed(
    warehouse: Warehouse,
    landing: str,
    run_id: str,
    strict: bool = False,
    replace_facts: bool = False,
    null_words: Sequence[str] = (),
) -> DataFrame:
    """Load all landed CSV increments into staging, dimensions, facts and the mart."""
    before = warehouse.snapshot()
    options = {
        "strict": strict,
        "replace_facts": replace_facts,
        "null_words": null_words,
    }
    runs.run_from_csv(warehouse, landing, run_id, **options)
    return runs.summarize_run(before, warehouse.snapshot())


def load_yesterday(
    warehouse: Warehouse,
    landing: str,
    run_date: date | None = None,
    strict: bool = False,
    null_words: Sequence[str] = (),
) -> DataFrame:
    """Load yesterday's CSV increment into staging only."""
    return runs.load_yesterday(
        warehouse, landing, run_date or date.today(), strict, null_words
    )


def read_csv(
    warehouse: Warehouse,
    landing: str,
    day: date | None = None,
    null_words: Sequence[str] = (),
) -> DataFrame:
    """Parse landed CSV increments without loading them, and quarantine malformed lines."""
    with warehouse.transaction() as tx:
        return read_csv_increments(tx, read_landed(tx.spark, landing, day), null_words)


def load_blanked(
    warehouse: Warehouse,
    landing: str,
    day: date | None = None,
    null_words: Sequence[str] = COMMON_NULL_WORDS,
) -> DataFrame:
    """Load landed CSV increments into staging, and list the fields nulled by a null marker."""
    with warehouse.transaction() as tx:
        return load_with_null_words(tx, read_landed(tx.spark, landing, day), null_words)


def daily(
    warehouse: Warehouse,
    inputs: str,
    run_id: str,
    strict: bool = False,
    replace_facts: bool = False,
    stop_after: str | None = None,
    hold_back_unusual: bool = False,
) -> DataFrame:
    """Load the pending typed increments into staging, dimensions and facts."""
    before = warehouse.snapshot()
    runs.run_daily(
        warehouse,
        inputs,
        run_id,
        strict=strict,
        replace_facts=replace_facts,
        stop_after=stop_after,
        screen=anomalies.usual_increments if hold_back_unusual else None,
    )
    return runs.summarize_run(before, warehouse.snapshot())


def backfill(
    warehouse: Warehouse,
    inputs: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill staging from a date range of typed increments and log each one's changes."""
    with warehouse.transaction() as tx:
        return backfill_staging(
            tx, read_input(tx.spark, inputs, INCREMENTS), first_day, last_day
        )


def withdraw(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Roll back increments loaded into staging, restoring the rows they overwrote."""
    with warehouse.transaction() as tx:
        return withdraw_increments(tx, days)


def release(warehouse: Warehouse) -> DataFrame:
    """Load the rejected customers and items, and append their quarantined facts."""
    return release_quarantine(warehouse)


def check_feed(warehouse: Warehouse, inputs: str) -> DataFrame:
    """Quarantine and list the typed increment rows that violate staging constraints."""
    with warehouse.transaction() as tx:
        return feed.constraint_violations(tx, read_input(tx.spark, inputs, INCREMENTS))


def load_dimensions(warehouse: Warehouse, strict: bool = False) -> None:
    """Insert new cities, customers and items from staging into the dimensions."""
    with warehouse.transaction() as tx:
        dimensions.load_dimensions(tx, strict=strict)


def load_facts(
    warehouse: Warehouse, strict: bool = False, replace_facts: bool = False
) -> None:
    """Append a fact for every staging row, even if it has already been loaded."""
    with warehouse.transaction() as tx:
        facts.load_facts(tx, strict, replace_facts)


def rebuild_facts(warehouse: Warehouse, any_ids: bool = False) -> None:
    """Rebuild the fact table with exactly one fact per staging row."""
    with warehouse.transaction() as tx:
        facts.rebuild_facts(tx, repeatable_ids=not any_ids)


def repair_facts(warehouse: Warehouse) -> DataFrame:
    """Reconcile the fact table with staging, preserving the ids of correct rows."""
    with warehouse.transaction() as tx:
        return fact_repair.repair_facts(tx)


def refresh_mart(warehouse: Warehouse) -> None:
    """Create or replace the retention mart."""
    with warehouse.transaction() as tx:
        retention_mart.refresh_mart(tx)


def load_new_days(warehouse: Warehouse) -> DataFrame:
    """Append facts for new days in staging and merge the changes into the mart."""
    return runs.load_new_days(warehouse)


def publish(warehouse: Warehouse, target: str) -> DataFrame:
    """Publish the star schema, calendar and retention mart as ordinary named tables."""
    return publish_mart(warehouse.snapshot(), target)


def export_star(warehouse: Warehouse, target: str, month: date | None = None) -> None:
    """Export the denormalized table for BI tools, for all months or the given date's month."""
    exports.export_sales_star(warehouse.snapshot(), target, [month] if month else None)


def export_panel(warehouse: Warehouse) -> None:
    """Export the facts for a deterministic 10 percent sample of customers."""
    with warehouse.transaction() as tx:
        exports.export_customer_panel(tx)


def write_history(warehouse: Warehouse, inputs: str | None = None) -> None:
    """Write customer version history, plus order line history if pending increments are given."""
    with warehouse.transaction() as tx:
        history.write_customer_versions(tx)
        if inputs:
            history.write_order_versions(tx, read_input(tx.spark, inputs, INCREMENTS))


def write_summaries(warehouse: Warehouse) -> None:
    """Write the sketches used by the sketches.retention_rollup report."""
    with warehouse.transaction() as tx:
        sketches.write_retention_summaries(tx)


def ingest_csv(
    warehouse: Warehouse, landing: str, null_words: Sequence[str] = ()
) -> None:
    """Upsert the CSV increments that have landed since the last run into staging."""
    ingest.ingest_csv(warehouse, landing, null_words)


def stream(
    warehouse: Warehouse, job: str, inputs: str, files_per_batch: int | None = None
) -> None:
    """Run a streaming job over the files that have arrived since it last ran."""
    run_job, table = STREAMS[job]
    run_job(warehouse, stream_input(warehouse.spark, inputs, table, files_per_batch))


def report(warehouse: Warehouse, name: str, inputs: str | None = None) -> DataFrame:
    """Run an audit, report or model on the warehouse tables; feed reports require inputs."""
    report_func = REPORTS[name]
    snapshot = warehouse.snapshot()
    params = inspect.signature(report_func).parameters
    tables = {
        key: snapshot.read(table)
        for key, table in REPORT_TABLES.items()
        if key in params
    }
    if "accepted_lines" in params:
        tables["accepted_lines"] = standing_lines(snapshot)
    if "increments" in params:
        if not inputs:
            raise UsageError(f"{name} reads the waiting increments and needs --inputs")
        tables["increments"] = read_input(warehouse.spark, inputs, INCREMENTS)
    return report_func(**tables)


def sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query on the warehouse tables."""
    return run_sql(warehouse.snapshot(), query)


def compact(warehouse: Warehouse, force: bool = False) -> None:
    """Compact tables fragmented by many writes to keep reads fast."""
    maintenance.compact_tables(warehouse, warehouse.snapshot().tables(), force)


def unused_folders(warehouse: Warehouse) -> None:
    """Print the folders no longer referenced by any table."""
    for folder in maintenance.unused_folders(warehouse.snapshot()):
        print(folder)


COMMANDS = (
    bootstrap,
    land,
    nightly,
    load_landed,
    load_yesterday,
    read_csv,
    load_blanked,
    daily,
    backfill,
    withdraw,
    release,
    check_feed,
    load_dimensions,
    load_facts,
    rebuild_facts,
    repair_facts,
    refresh_mart,
    load_new_days,
    publish,
    export_star,
    export_panel,
    write_history,
    write_summaries,
    ingest_csv,
    stream,
    report,
    sql,
    compact,
    unused_folders,
)
