"""Read order lines from the two increment formats: typed rows and raw CSV text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, broadcast, col, expr, when

from tallyhouse.functions import csv_fields
from tallyhouse.functions.money import SHIPPED
from tallyhouse.sources.inputs import read_inputs
from tallyhouse.tables import DELIVERED_LINE_COLUMNS, INCREMENT_FILES, INCREMENT_LINES

OK = "ok"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"

# Every file includes the source system's row ID, which isn't loaded.
_CSV_COLUMNS = ("id", *DELIVERED_LINE_COLUMNS)


@dataclass(frozen=True)
class RawIncrements:
    """CSV text that has been split into records but not yet parsed.

    Attributes:
        files: ``increment_id``, ``increment_date`` and ``header_text``, one row per increment.
        lines: ``line_id``, ``increment_id`` and ``line_text``; ``line_id`` increases within a day.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_inputs(cls, spark: SparkSession, data_dir: str) -> RawIncrements:
        return cls(*read_inputs(spark, data_dir, INCREMENT_FILES, INCREMENT_LINES))

    def of_day(self, day: date) -> RawIncrements:
        """Filter to the increment for the given date."""
        files_df = self.files.filter(col("increment_date") == day)
        lines_df = self.lines.join(broadcast(files_df), "increment_id", "left_semi")
        return RawIncrements(files_df, lines_df)


def normalize_typed_increments(increments_df: DataFrame) -> DataFrame:
    """Default ``status`` to shipped for rows from legacy files that have no status column."""
    return increments_df.withColumn(
        "status", expr(f"if(has_status, status, '{SHIPPED}')")
    )


def check_headers(files_df: DataFrame) -> DataFrame:
    """Parse each file's header into ``names`` and set a rejection ``reason`` if it is invalid.

    Legacy files have no status column, so ``status`` is appended to their column names.
    """
    has_expected_columns = expr(f"sort_array(names) = sort_array(array{_CSV_COLUMNS})")
    is_valid = csv_fields.is_record("header_text") & has_expected_columns
    return (
        files_df.withColumn("names", csv_fields.split_record("header_text"))
        .withColumn("has_status", array_contains("names", "status"))
        .withColumn("names", expr("if(has_status, names, names || array('status'))"))
        .withColumn("reason", when(~is_valid, BAD_HEADER))
    )


def parse_lines(raw: RawIncrements, null_words: Sequence[str] = ()) -> DataFrame:
    """Parse every non-empty line according to its file's header.

    Returns ``line_id``, ``increment_date``, ``outcome``, the order line columns and ``line_text``.
    Rows with outcome ``ok`` have parsed values and null text; ``bad_header`` and ``malformed`` rows
    have the raw text and null values. Empty fields and ``null_words`` such as ``NA`` become null.
    If ``null_words`` is given, ``blanked`` lists the ``column_name`` and ``word`` of each match.
    """
    # There is only one layout per day, so the layouts are small enough to broadcast.
    records_df = (
        raw.lines.filter("line_text != ''")
        .join(broadcast(_build_file_layouts(raw.files, null_words)), "increment_id")
        .withColumn(
            "record", expr(f"if(has_status, line_text, line_text || ',{SHIPPED}')")
        )
        .withColumn(
            "record", expr("if(regexp_instr(record, pattern) > 0, record, NULL)")
        )
    )
    fields_df = csv_fields.with_fields(
        records_df, "record", len(_CSV_COLUMNS)
    ).selectExpr(
        "*",
        *(f"get(fields, at_{name}) AS raw_{name}" for name in DELIVERED_LINE_COLUMNS),
    )
    audit_cols = []
    if null_words:
        structs = (
            f"struct('{name}' AS column_name, raw_{name} AS word)"
            for name in DELIVERED_LINE_COLUMNS
        )
        null_matches = F.filter(
            array(*map(expr, structs)), lambda f: f.word.isin(*null_words)
        )
        fields_df, audit_cols = fields_df.withColumn("blanked", null_matches), [
            "blanked"
        ]
        fields_df = fields_df.replace(
            list(null_words), None, [f"raw_{name}" for name in DELIVERED_LINE_COLUMNS]
        )

    parsed_cols = {
        name: csv_fields.parse_field(f"raw_{name}", sql_type)
        for name, sql_type in DELIVERED_LINE_COLUMNS.items()
    }
    parse_failed = " OR ".join(
        f"{name} IS NULL AND raw_{name} IS NOT NULL" for name in parsed_cols
    )
    outcome = (
        f"coalesce(reason, if(record IS NULL OR {parse_failed}, '{MALFORMED}', '{OK}'))"
    )
    return (
        fields_df.withColumns(parsed_cols)
        .withColumn("outcome", expr(outcome))
        .selectExpr(
            "line_id",
            "increment_date",
            "outcome",
            *(
                f"if(outcome = '{OK}', {name}, NULL) AS {name}"
                for name in [*parsed_cols, *audit_cols]
            ),
            f"if(outcome = '{OK}', NULL, line_text) AS line_text",
        )
    )


def _build_file_layouts(files_df: DataFrame, null_words: Sequence[str]) -> DataFrame:
    """Return each file's column positions and the regex ``pattern`` its lines must match."""
    pattern = csv_fields.record_pattern("names", DELIVERED_LINE_COLUMNS, null_words)
    return (
        check_headers(files_df)
        .withColumn("pattern", when(col("reason").isNull(), pattern))
        .selectExpr(
            "* EXCEPT (header_text, names)",
            *(
                f"int(array_position(names, '{name}')) - 1 AS at_{name}"
                for name in DELIVERED_LINE_COLUMNS
            ),
        )
    )
