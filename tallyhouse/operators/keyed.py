"""Deduplication by key.

Uses aggregates rather than window functions: with map-side partial aggregation, each task shuffles
one row per key regardless of the number of duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key. Null is a regular key value."""
    return _select_row_per_key(df, key_cols, order_by, min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the maximum ``order_by`` per key. Null is a regular key value."""
    return _select_row_per_key(df, key_cols, order_by, max_by)


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = expr(
        f"struct({', '.join(name for name in df.columns if name not in key_cols)})"
    )
    return (
        df.groupBy(*key_cols)
        .agg(agg_func(values, order_by).alias("_row"))
        .select(*key_cols, "_row.*")
    )
