"""Validate stored tables against the constraints a relational database would enforce.

Loads validate the data they write, but tables imported from other systems or written by external
tools bypass that validation.
"""

from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.operators.constraints import (
    Rule,
    max_width,
    not_null,
    find_orphaned_keys,
    find_duplicate_keys,
)
from tallyhouse.plans.calendar import calendar
from tallyhouse.plans.dimensions import CITY, DIMENSIONS
from tallyhouse.plans.staging import STAGING_RULES
from tallyhouse.tables import F_SALES, STAGING, Table


def integrity_report(
    staging: DataFrame,
    d_city: DataFrame,
    d_customer: DataFrame,
    d_item: DataFrame,
    f_sales: DataFrame,
) -> DataFrame:
    """Return the number of violating rows per table, column and rule."""
    checks = [
        _count_rule_violations(STAGING, staging, STAGING_RULES),
        _count_unique_violations(STAGING, staging, "uniq_id"),
    ]

    for dimension, df in zip(DIMENSIONS, (d_city, d_customer, d_item)):
        required_columns = ["id"] if dimension is CITY else ["id", dimension.key]
        width_rules = (max_width(name, dimension.width) for name in dimension.names)
        checks.append(
            _count_rule_violations(
                dimension.table, df, (*map(not_null, required_columns), *width_rules)
            )
        )
        checks += [
            _count_unique_violations(dimension.table, df, column)
            for column in ("id", dimension.key)
        ]

    required_columns = ("id", "date_id", "item_id", "customer_id", "city_id")
    checks.append(
        _count_rule_violations(F_SALES, f_sales, tuple(map(not_null, required_columns)))
    )
    checks.append(_count_unique_violations(F_SALES, f_sales, "id"))
    d_calendar = calendar(f_sales.sparkSession)
    for key, parent in (
        ("date_id", d_calendar),
        ("customer_id", d_customer),
        ("item_id", d_item),
    ):
        checks.append(
            _sum_violations(
                F_SALES, key, "foreign_key", find_orphaned_keys(f_sales, key, parent)
            )
        )
    return reduce(DataFrame.unionByName, checks)


def _count_rule_violations(
    table: Table, df: DataFrame, rules: tuple[Rule, ...]
) -> DataFrame:
    count_exprs = ", ".join(
        f"struct('{rule.column}' AS column_name, '{rule.name}' AS rule,"
        f" count_if({rule.broken_when}) AS violations)"
        for rule in rules
    )
    return df.selectExpr(f"array({count_exprs}) AS counts").selectExpr(
        f"'{table.name}' AS table_name", "inline(counts)"
    )


def _count_unique_violations(table: Table, df: DataFrame, column: str) -> DataFrame:
    return _sum_violations(table, column, "unique", find_duplicate_keys(df, column))


def _sum_violations(
    table: Table, column: str, rule: str, violation_counts: DataFrame
) -> DataFrame:
    return violation_counts.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{column}' AS column_name",
        f"'{rule}' AS rule",
        "coalesce(sum(count), 0) AS violations",
    )
