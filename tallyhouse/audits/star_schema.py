"""Read-only audits of the dimension and fact tables, including reconciliation with staging."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tallyhouse.functions.dates import to_day, is_in_calendar, is_date_id
from tallyhouse.functions.money import from_cents, signed_amount, to_cents, total
from tallyhouse.plans.calendar import D_CALENDAR
from tallyhouse.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    ITEM,
    Dimension,
    candidates,
    stored_members,
    unknown_members,
)
from tallyhouse.plans.facts import get_dated_facts
from tallyhouse.tables import F_SALES, FACT_VALUE_COLUMNS, TOTAL_TYPE


def dimension_rejects(
    staging: DataFrame, d_city: DataFrame, d_customer: DataFrame, d_item: DataFrame
) -> DataFrame:
    """Find new dimension members that would be rejected for conflicting or overlong names."""
    new_members = unknown_members(
        staging, dict(zip(DIMENSIONS, (d_city, d_customer, d_item)))
    )
    return new_members.filter("has_conflict OR too_long").select(
        "dimension",
        "member_id",
        "name_variants",
        "longest_name",
        "has_conflict",
        "too_long",
        "line_count",
    )


def load_preflight(
    staging: DataFrame, d_city: DataFrame, d_customer: DataFrame, d_item: DataFrame
) -> DataFrame:
    """Count violations per target and rule, and flag the loads that would abort in strict mode."""
    count_exprs = {}
    for dimension in DIMENSIONS:
        for rule, flag_column in (
            ("unique_key", "has_conflict"),
            ("name_width", "too_long"),
        ):
            count_exprs[dimension.label, rule] = (
                f"count_if(dimension = '{dimension.label}' AND {flag_column})"
            )
    for rule, table in (
        ("date_reference", D_CALENDAR),
        ("customer_reference", CUSTOMER.table),
        ("item_reference", ITEM.table),
    ):
        affected_lines_expr = (
            f"sum(if(dimension = '{table.short_name}', line_count, 0))"
        )
        count_exprs[F_SALES.short_name, rule] = affected_lines_expr

    members = candidates(staging, dict(zip(DIMENSIONS, (d_city, d_customer, d_item))))
    date_violations = staging.filter(~is_in_calendar("date_time")).selectExpr(
        f"'{D_CALENDAR.short_name}' AS dimension", "count(*) AS line_count"
    )
    check_exprs = ", ".join(
        f"struct('{target}' AS target, '{rule}' AS rule, {count_expr} AS violations)"
        for (target, rule), count_expr in count_exprs.items()
    )
    return (
        members.filter("has_conflict OR too_long")
        .unionByName(date_violations, allowMissingColumns=True)
        .selectExpr(f"array({check_exprs}) AS checks")
        .selectExpr("inline(checks)")
        .selectExpr(
            "*", "max(violations) OVER (PARTITION BY target) > 0 AS target_aborts"
        )
    )


def unmatched_members(
    f_sales: DataFrame, d_city: DataFrame, d_customer: DataFrame, d_item: DataFrame
) -> DataFrame:
    """Find orphaned foreign keys (``missing``) and unreferenced dimension members (``unused``)."""
    member_key = ["dimension", "member_id"]
    foreign_keys = [
        col(dimension.key).alias(dimension.label) for dimension in DIMENSIONS
    ]
    invalid_date_id = when(~is_date_id("date_id"), col("date_id"))
    referenced = (
        f_sales.select(
            to_cents().alias("cents"),
            *foreign_keys,
            invalid_date_id.alias(D_CALENDAR.short_name),
        )
        .unpivot("cents", None, *member_key)
        .filter("member_id IS NOT NULL")
        .groupBy(*member_key)
        .agg(count("*").alias("fact_count"), F.sum("cents").alias("cents"))
    )
    stored = stored_members(dict(zip(DIMENSIONS, (d_city, d_customer, d_item))))
    return (
        referenced.join(stored.withColumn("is_stored", lit(True)), member_key, "full")
        .filter("fact_count IS NULL OR is_stored IS NULL")
        .select(
            *member_key,
            expr("if(is_stored, 'unused', 'missing') AS problem"),
            expr("coalesce(fact_count, 0) AS fact_count"),
            from_cents("cents").alias("amount"),
        )
    )


def name_drift(
    staging: DataFrame, d_city: DataFrame, d_customer: DataFrame, d_item: DataFrame
) -> DataFrame:
    """Find stored names that differ from the member's latest non-null name in staging."""
    lines = staging.filter(is_in_calendar("date_time"))
    dimension_pairs = zip(DIMENSIONS, (d_city, d_customer, d_item))
    return reduce(
        DataFrame.unionByName,
        (_find_dimension_drift(lines, *pair) for pair in dimension_pairs),
    )


def _find_dimension_drift(
    lines: DataFrame, dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    latest_name_exprs = (
        f"max(if({name} IS NULL, NULL, struct(date_time, uniq_id, {name}))) AS latest_{name}"
        for name in dimension.names
    )
    stack_args = ", ".join(
        f"'{name}', {name}, latest_{name}.{name}, latest_{name}.date_time"
        for name in dimension.names
    )
    return (
        lines.groupBy(dimension.key)
        .agg(*map(expr, latest_name_exprs))
        .join(dimension_df, dimension.key)
        .selectExpr(
            f"'{dimension.label}' AS dimension",
            f"{dimension.key} AS member_id",
            f"stack({len(dimension.names)}, {stack_args})"
            " AS (column_name, stored_value, latest_value, seen_at)",
        )
        .filter("latest_value IS NOT NULL AND NOT stored_value <=> latest_value")
    )


def duplicate_facts(f_sales: DataFrame) -> DataFrame:
    """Find groups of duplicate facts, such as from repeated loads, and their excess revenue."""
    return (
        f_sales.groupBy(*FACT_VALUE_COLUMNS)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "first_id",
            "last_id",
            *FACT_VALUE_COLUMNS,
            "copies",
            f"CAST(payment_amount * (copies - 1) AS {TOTAL_TYPE}) AS surplus_amount",
        )
    )


def staging_reconciliation(staging: DataFrame, f_sales: DataFrame) -> DataFrame:
    """Reconcile row counts and net revenue between staging and the fact table by day and city."""
    lines = staging.filter(is_in_calendar("date_time")).select(
        to_day("date_time").alias("order_date"),
        "city_id",
        to_cents(signed_amount()).alias("cents"),
        lit(False).alias("is_fact"),
    )
    facts = get_dated_facts(f_sales).selectExpr(
        "order_date", "city_id", "cents", "true AS is_fact"
    )
    match_status = (
        when(col("fact_count") == 0, "only_staging")
        .when(col("staging_lines") == 0, "only_facts")
        .when(expr("fact_count = staging_lines AND revenue_gap = 0"), "match")
        .otherwise("differs")
    )
    return (
        lines.unionByName(facts)
        .groupBy("order_date", "city_id")
        .agg(
            expr("count_if(NOT is_fact) AS staging_lines"),
            expr("count_if(is_fact) AS fact_count"),
            total(where="NOT is_fact").alias("staging_revenue"),
            total(where="is_fact").alias("fact_revenue"),
        )
        .withColumn(
            "revenue_gap", expr("fact_revenue - staging_revenue").cast(TOTAL_TYPE)
        )
        .withColumn("state", match_status)
    )
