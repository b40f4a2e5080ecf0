"""Tests for the calendar dimension and the date arithmetic used to avoid joining it."""

from calendar import monthrange
from datetime import date, timedelta

from tallyhouse.functions.dates import from_date_id, is_date_id
from tests.support import rows_of

DAYS = [date(1970, 1, 1) + timedelta(offset) for offset in range(29_220)]


def expected_row(day: date) -> tuple:
    year, quarter = day.year, (day.month + 2) // 3
    quarter_start = date(year, 3 * quarter - 2, 1)
    week_start = day - timedelta(day.weekday())
    suffix = (
        "th"
        if 11 <= day.day <= 13
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    return (
        int(f"{day:%Y%m%d}"),
        day,
        (day - DAYS[0]).days * 86_400,
        f"{day.day}{suffix}",
        f"{day:%A}",
        day.isoweekday(),
        day.day,
        (day - quarter_start).days + 1,
        int(f"{day:%j}"),
        (day.day - 1) // 7 + 1,
        day.isocalendar().week,
        f"{day:%G-W%V-%u}",
        day.month,
        f"{day:%B}",
        f"{day:%b}",
        quarter,
        ["First", "Second", "Third", "Fourth"][quarter - 1],
        year,
        week_start,
        week_start + timedelta(6),
        day.replace(day=1),
        day.replace(day=monthrange(year, day.month)[1]),
        quarter_start,
        date(year, 3 * quarter, monthrange(year, 3 * quarter)[1]),
        date(year, 1, 1),
        date(year, 12, 31),
        f"{day:%m%Y}",
        f"{day:%m%d%Y}",
        day.isoweekday() > 5,
    )


def test_valid_date_ids_match_calendar_dates_exactly(spark):
    candidates_df = spark.range(19_600_000, 20_600_000).selectExpr("int(id) AS date_id")
    dates_df = candidates_df.filter(is_date_id("date_id")).select(
        "date_id", from_date_id("date_id")
    )
    assert rows_of(dates_df) == [(int(f"{day:%Y%m%d}"), day) for day in DAYS]
