"""Table constraint checks. Parquet enforces no constraints, so loads validate before writing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

_MAX_ERROR_EXAMPLES = 3


class RefusedDataError(ValueError):
    """Raised when a strict-mode load encounters invalid data. Nothing is written."""


@dataclass(frozen=True)
class Rule:
    """A row-level constraint on one column. ``broken_when`` is a Spark SQL predicate."""

    column: str
    name: str
    broken_when: str

    @property
    def reason(self) -> str:
        return f"{self.column}: {self.name}"


def not_null(column: str) -> Rule:
    return Rule(column, "not_null", f"{column} IS NULL")


def max_width(column: str, width: int) -> Rule:
    """Require at most ``width`` characters, ignoring trailing spaces."""
    # The byte length check is cheap and short-circuits the character count for nearly every row.
    too_long = f"octet_length({column}) > {width} AND length(rtrim({column})) > {width}"
    return Rule(column, "too_long", too_long)


def magnitude_below(column: str, limit: int) -> Rule:
    return Rule(column, "out_of_range", f"abs({column}) >= {limit}")


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return the ``reason`` of the first rule a row violates, or null for a valid row."""
    when_clauses = (f"WHEN {rule.broken_when} THEN '{rule.reason}'" for rule in rules)
    return expr(f"CASE {' '.join(when_clauses)} END")


def all_violations(rules: Sequence[Rule]) -> Column:
    """Return all rules a row violates as an array of ``(column_name, rule)``."""
    checks = (
        f"CASE WHEN {rule.broken_when}"
        f" THEN struct('{rule.column}' AS column_name, '{rule.name}' AS rule) END"
        for rule in rules
    )
    return expr(f"array_compact(array({', '.join(checks)}))")


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return values that violate a unique key, with their ``count``. Nulls are ignored."""
    return (
        df.filter(col(column).isNotNull()).groupBy(column).count().filter("count > 1")
    )


def find_orphaned_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return foreign keys missing from the same column of ``parent_df``, with their ``count``."""
    key_counts_df = df.filter(col(column).isNotNull()).groupBy(column).count()
    return key_counts_df.join(parent_df, column, "left_anti")


def fail_on_rejected_rows(rejected_df: DataFrame, target: str) -> None:
    """Enforce strict mode: raise with example rows if the load of ``target`` rejected any."""
    examples = rejected_df.take(_MAX_ERROR_EXAMPLES)
    if examples:
        details = "; ".join(str(row.asDict()) for row in examples)
        raise RefusedDataError(
            f"the load of {target} refuses data, for example {details}"
        )
