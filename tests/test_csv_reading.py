"""Tests for parsing CSV increments. All malformed lines are synthetic."""

import csv
import io
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from tallyhouse.sources.increments import parse_lines
from tests.support import (
    NEW_HEADER,
    OLD_HEADER,
    make_csv_line,
    make_raw_increments,
    rows_of,
)

SPECIAL_CHARACTERS = [
    *"\",' \t\\\r\n#a🙂",
    *map(chr, [0x0, 0x1, 0x85, 0x2028, 0xFEFF, 0xFFFF]),
]


def to_csv_record(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_resolves_columns_from_each_file_header(spark):
    reversed_header = ",".join(reversed(NEW_HEADER.split(",")))
    headers = [NEW_HEADER, reversed_header, OLD_HEADER]
    csv_by_day = {
        day: [header, make_csv_line("a", header, status="refunded", quantity="2.0")]
        for day, header in enumerate(headers, start=1)
    }
    parsed_df = parse_lines(make_raw_increments(spark, csv_by_day))
    assert rows_of(parsed_df, "line_id", "date_time", "quantity", "status") == [
        (1, datetime(2021, 3, 1, 12), 2, "refunded"),
        (3, datetime(2021, 3, 1, 12), 2, "refunded"),
        (5, datetime(2021, 3, 1, 12), 2, "shipped"),
    ]


def test_rejects_invalid_headers(spark):
    headers = [
        "",
        NEW_HEADER.removeprefix("id,"),
        NEW_HEADER + ",note",
        NEW_HEADER + ",status",
        OLD_HEADER + ",",
        NEW_HEADER.upper(),
        NEW_HEADER.replace(",status", ", status"),
        '"' + NEW_HEADER,
    ]
    csv_by_day = {
        day: [header, make_csv_line("a")] for day, header in enumerate(headers, start=1)
    }
    parsed_df = parse_lines(make_raw_increments(spark, csv_by_day))
    assert (
        rows_of(parsed_df, "outcome", "uniq_id", "status")
        == [("bad_header", None, None)] * 8
    )


def test_null_markers_parse_as_null_only_when_configured(spark):
    lines = [
        make_csv_line("a", last_name="NA"),
        make_csv_line("b", quantity="N/A", payment_amount='"NA"'),
    ]
    raw_increments = make_raw_increments(spark, {1: [NEW_HEADER, *lines]})
    columns = ("line_id", "outcome", "last_name", "quantity", "payment_amount")

    assert rows_of(parse_lines(raw_increments), *columns) == [
        (1, "ok", "NA", 1, Decimal("10.00")),
        (3, "malformed", None, None, None),
    ]
    assert rows_of(parse_lines(raw_increments, null_words=["NA", "N/A"]), *columns) == [
        (1, "ok", None, 1, Decimal("10.00")),
        (3, "ok", "Holt", None, None),
    ]
