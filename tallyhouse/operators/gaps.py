"""Gap filling for daily, weekly or monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, datediff, expr, lead, when


def fill_gaps(
    totals_df: DataFrame,
    period_col: str,
    step: int = 1,
    group: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add rows for each group's missing periods, with 0 in all measure columns.

    ``totals_df`` has one row per group and period, so the calendar bounds the size of each series.
    ``period_col`` is a date or integer column that advances by ``step``. A series ends at its last
    row, or at ``until`` if provided.
    """
    period = col(period_col)
    next_period = lead(period_col).over(Window.partitionBy(*group).orderBy(period_col))
    fill_end = coalesce(next_period - step, period if until is None else until)
    is_date = dict(totals_df.dtypes)[period_col] == "date"
    span = datediff(fill_end, period) if is_date else fill_end - period
    measure_cols = [
        name for name in totals_df.columns if name != period_col and name not in group
    ]
    is_original = col("_offset") == 0
    return (
        totals_df.withColumn("_span", span)
        .withColumn("_offset", expr(f"explode(sequence(0, _span, {step}))"))
        .select(
            *group,
            (period + col("_offset")).alias(period_col),
            *(
                when(is_original, col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ),
        )
    )
