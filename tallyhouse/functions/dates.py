"""Date arithmetic that is independent of the session's time zone and locale.

The functions take column names. Jobs use them instead of joining the calendar table when they
need one or two of its columns.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, day, expr, lpad, weekofyear, when

# Date range of the calendar table. Orders outside it can't be loaded as facts.
FIRST_DAY = date(1970, 1, 1)
LAST_DAY = date(2049, 12, 31)


def to_day(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def is_in_calendar(date_col: str) -> Column:
    """Check whether a date or timestamp is within the calendar range."""
    return expr(
        f"CAST({date_col} AS date) BETWEEN DATE'{FIRST_DAY}' AND DATE'{LAST_DAY}'"
    )


def to_date_id(date_col: str) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer, or null outside the calendar range."""
    date_id = expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )
    return when(is_in_calendar(date_col), date_id)


def from_date_id(date_id: str) -> Column:
    """Convert a yyyymmdd integer to a date.

    Invalid months and days roll over instead of raising; use :func:`is_date_id` to detect them.
    """
    months = f"({date_id} div 10000 - 1970) * 12 + {date_id} div 100 % 100 - 1"
    return expr(
        f"add_months(DATE'1970-01-01', CAST({months} AS int)) + ({date_id} % 100 - 1)"
    )


def is_date_id(date_id: str) -> Column:
    """Check whether an integer is a valid yyyymmdd date within the calendar range."""
    in_range = expr(
        f"{date_id} BETWEEN {FIRST_DAY:%Y%m%d} AND {LAST_DAY:%Y%m%d}"
        f" AND {date_id} div 100 % 100 BETWEEN 1 AND 12"
    )
    valid_in_all_months = expr(f"{date_id} % 100 BETWEEN 1 AND 28")
    valid_in_month = day(from_date_id(date_id)) == expr(f"{date_id} % 100")
    return in_range & (valid_in_all_months | valid_in_month)


def month_index(date_col: str) -> Column:
    """Return a sequential month number, where consecutive months differ by one."""
    return expr(f"year({date_col}) * 12 + month({date_col})")


def iso_year(date_col: str) -> Column:
    return expr(f"extract(YEAROFWEEK FROM {date_col})")


def iso_weekday(date_col: str) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return expr(f"weekday({date_col}) + 1")


def is_weekend(date_col: str) -> Column:
    return iso_weekday(date_col).isin(6, 7)


def iso_week(date_col: str) -> Column:
    """Format a date as ISO year and week, such as ``2020-W01`` for 2019-12-30."""
    week = lpad(weekofyear(date_col).cast("string"), 2, "0")
    return concat_ws("-W", iso_year(date_col).cast("string"), week)


def iso_week_date(date_col: str) -> Column:
    """Format a date as ISO year, week and weekday, such as ``2020-W01-1`` for 2019-12-30."""
    return concat_ws("-", iso_week(date_col), iso_weekday(date_col).cast("string"))
