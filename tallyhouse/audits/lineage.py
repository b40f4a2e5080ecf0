"""Row-level lineage of delivered lines from the feed to the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallyhouse.functions.dates import is_in_calendar
from tallyhouse.functions.money import signed_amount
from tallyhouse.operators.joins import filter_by_keys, lookup
from tallyhouse.plans.dimensions import CUSTOMER, ITEM, unknown_members
from tallyhouse.plans.staging import check_lines, current_lines, judge_increments
from tallyhouse.sources.increments import normalize_typed_increments
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import AMOUNT_TYPE, ORDER_LINE_COLUMNS


def line_lineage(
    increments: DataFrame, staging: DataFrame, d_customer: DataFrame, d_item: DataFrame
) -> DataFrame:
    """Trace all increments through a dry run of the daily load, using the same load rules.

    Each line gets its first matching outcome (``fate``), the id of the final staged line for its
    key (``winning_line_id``) and, if it is loaded as a fact, that fact's ``booked_amount``.
    """
    normalized = normalize_typed_increments(increments).select(
        "line_id", "increment_date", *ORDER_LINE_COLUMNS
    )
    deduplicated = normalized.groupBy(*normalized.columns).agg(
        count("*").alias("arrivals")
    )
    lines = materialize(check_lines(deduplicated))
    accepted_increments = judge_increments(lines).filter("accepted").collect()
    is_accepted = col("increment_date").isin(
        [row.increment_date for row in accepted_increments]
    )

    accepted_lines = lines.filter(is_accepted)
    dedup_key = ["uniq_id", "increment_date"]
    first_line_ids = accepted_lines.groupBy(*dedup_key).agg(
        F.min("line_id").alias("first_line_id")
    )
    latest_lines = materialize(current_lines(accepted_lines))
    latest_line_ids = latest_lines.selectExpr("uniq_id", "line_id AS winning_line_id")
    lineage = lookup(
        lookup(lines, first_line_ids, dedup_key), latest_line_ids, ["uniq_id"]
    )

    unchanged_lines = filter_by_keys(staging, latest_lines, ["uniq_id"], "left_anti")
    new_members = unknown_members(
        unchanged_lines.unionByName(latest_lines.select(*ORDER_LINE_COLUMNS)),
        {CUSTOMER: d_customer, ITEM: d_item},
    )
    rejected_members = materialize(new_members.filter("has_conflict OR too_long"))
    for dimension, outcome in ((CUSTOMER, "customer_refused"), (ITEM, "item_refused")):
        rejects = rejected_members.filter(col("dimension") == dimension.label)
        reasons = rejects.selectExpr(
            f"member_id AS {dimension.key}", f"'{outcome}' AS {outcome}"
        )
        lineage = lookup(lineage, reasons, [dimension.key])

    outcome = (
        when(~is_accepted, "file_refused")
        .when(expr("line_id > first_line_id"), "repeat_in_file")
        .when(expr("line_id != winning_line_id"), "replaced")
        .when(~is_in_calendar("date_time"), "outside_calendar")
        .otherwise(expr("coalesce(customer_refused, item_refused, 'loaded')"))
    )
    booked_amount = (
        when(outcome == "loaded", signed_amount())
        .cast(AMOUNT_TYPE)
        .alias("booked_amount")
    )
    return lineage.select(
        "line_id",
        "increment_date",
        "arrivals",
        outcome.alias("fate"),
        "winning_line_id",
        booked_amount,
    )
