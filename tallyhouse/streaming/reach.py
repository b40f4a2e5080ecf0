"""Range predicates that limit history scans to the rows a micro-batch can affect."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from tallyhouse.operators.ranges import in_ranges


def in_batch_range(column: str, batch_df: DataFrame, margin: int = 0) -> Column:
    """Build a predicate matching ``column`` (a day or week) within ``margin`` of any batch value.

    The bounds are literals, so predicate pushdown skips the Parquet data outside them. A very late
    row adds only the range around its own value, not the gap between it and the other rows.
    """
    values = [
        value for (value,) in batch_df.select(column).dropna().distinct().collect()
    ]
    step = timedelta(days=1) if dict(batch_df.dtypes)[column] == "date" else 1
    return in_ranges(
        column, ((v - margin * step, v + margin * step) for v in values), step
    )
