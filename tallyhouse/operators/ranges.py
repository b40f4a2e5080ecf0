"""Literal range predicates that can be pushed down to skip Parquet files and pages."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def in_ranges(column: str, ranges: Iterable[tuple], step: object = 1) -> Column:
    """Test whether ``column`` is in any inclusive range, merging ranges up to ``step`` apart."""
    merged: list[list] = []
    for low, high in sorted(ranges):
        if merged and low - merged[-1][1] <= step:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return _any_of([col(column).between(low, high) for low, high in merged])


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions into a balanced OR tree to limit the optimizer's recursion depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
