"""Anomaly detection for increments, so that anomalous ones can be held back before loading."""

import logging
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    max_by,
    nullif,
    percentile,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.dates import to_day, is_in_calendar
from tallyhouse.functions.money import is_refunded
from tallyhouse.sources.scratch import materialize

_log = logging.getLogger(__name__)


class Signal(NamedTuple):
    """A daily metric over order lines. All signals are on a log scale, so 0.05 is about 5%.

    Attributes:
        value, sample: SQL expressions for the metric and its sample size.
        least_spread: a floor on the spread, so a low-variance history doesn't flag small changes.
        allowance: how far a file may exceed a day of staging, since it also contains duplicates,
            corrections and refunds for other days.
        too_low_counts: whether values below the baseline can also be anomalous.
    """

    value: str
    sample: str
    least_spread: float
    allowance: float = 0.0
    too_low_counts: bool = True


SIGNALS = {
    "volume": Signal("ln(line_count)", "line_count", 0.1, allowance=log(5)),
    "mix": Signal(
        "ln(greatest(1 - overlap / sqrt(line_count) / 2, 0.01))",
        "line_count",
        0.1,
        too_low_counts=False,
    ),
    "price": Signal("price", "line_count", 0.02),
    "refunds": Signal(
        "ln(try_divide(refunds + 0.5D, with_status))",
        "refunds + 0.5D",
        0.15,
        allowance=log(1.5),
    ),
}

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
_HALF_LIFE_WEEKS = 4
# An accepted file predicts the next file much better than a day of staging orders does.
_FILE_WEIGHT = 10_000
_ORDER_DAY_WEIGHT = 1000
_LOG_PRICE = "if(quantity > 0 AND payment_amount > 0, ln(double(payment_amount) / quantity), NULL)"


def score_increments(
    increments: DataFrame,
    staging: DataFrame,
    accepted_lines: DataFrame | None = None,
    limit: float = 5.0,
) -> DataFrame:
    """Score each increment and set ``hold_back`` if any absolute score exceeds ``limit``.

    The four signals are line count, distance of the item and city distributions from staging,
    prices relative to each item's average in staging, and refund rate. Each score is a robust
    z-score against all earlier days with the same weekday, weighted by recency.

    The baseline uses a day's file if it is in ``accepted_lines`` and falls back to that day's
    orders in staging. Pending files never affect each other's scores. With no history, the scores
    are null and the file passes.
    """
    orders = staging.filter(is_in_calendar("date_time"))
    observations = _to_observations(
        orders, "orders", to_day("date_time"), is_refunded()
    )
    refunded_or_null = when(col("has_status"), is_refunded())
    observations = observations.union(
        _get_delivered_observations(increments, "waiting", refunded_or_null)
    )
    if accepted_lines is not None:
        observations = observations.union(
            _get_delivered_observations(accepted_lines, "accepted", is_refunded())
        )
    # From here on there is one row per kind, day and signal.
    signals = materialize(_compute_signals(observations, staging))

    anomalous_signal = when(F.abs("score") > limit, col("signal"))
    reason = array_join(sort_array(collect_list(anomalous_signal)), ",")
    return (
        _score_signals(
            signals.filter("kind = 'waiting'"), signals.filter("kind != 'waiting'")
        )
        .groupBy(col("day").alias("increment_date"), "line_count")
        .agg(
            *(
                F.expr(f"max(if(signal = '{s}', score, NULL)) AS {s}_score")
                for s in SIGNALS
            ),
            F.max(F.abs("score")).alias("anomaly_score"),
            (count(anomalous_signal) > 0).alias("hold_back"),
            nullif(reason, lit("")).alias("reason"),
        )
    )


def usual_increments(
    increments: DataFrame, staging: DataFrame, accepted_lines: DataFrame | None = None
) -> DataFrame:
    """Filter out and log the increments flagged by :func:`score_increments`."""
    scores = score_increments(increments, staging, accepted_lines)
    anomalies = sorted(scores.filter("hold_back").collect())
    for row in anomalies:
        _log.warning(
            "holding back the increment of %s: unusual %s",
            row.increment_date,
            row.reason,
        )
    is_anomalous = col("increment_date").isin([row.increment_date for row in anomalies])
    return increments.filter(~is_anomalous)


def _get_delivered_observations(
    lines: DataFrame, kind: str, refunded: Column
) -> DataFrame:
    observations = _to_observations(
        lines, kind, col("increment_date"), refunded, "line_id"
    )
    return observations.distinct().drop("line_id")


def _to_observations(
    lines: DataFrame, kind: str, day: Column, refunded: Column, *extra_cols: str
) -> DataFrame:
    columns = {
        "kind": lit(kind),
        "day": day,
        "refunded": refunded,
        "price": F.expr(_LOG_PRICE),
    }
    return lines.withColumns(columns).select(
        *columns, "item_id", "city_id", *extra_cols
    )


def _compute_signals(observations: DataFrame, staging: DataFrame) -> DataFrame:
    """Compute each signal's daily ``value`` and its sampling noise floor, ``least_spread``."""
    member_keys = ["field", "member_id"]
    unpivot_expr = (
        f"stack(2, 'item', item_id, 'city', city_id) AS ({', '.join(member_keys)})"
    )
    history = (
        staging.selectExpr(unpivot_expr, f"{_LOG_PRICE} AS price")
        .groupBy(*member_keys)
        .agg(count("*").alias("past_lines"), avg("price").alias("past_price"))
    )
    staging_count = staging.agg(count("*")).scalar()
    member_stats = (
        observations.selectExpr("kind", "day", unpivot_expr, "price", "refunded")
        .groupBy("kind", "day", *member_keys)
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(refunded) AS with_status"),
            F.expr("count_if(refunded) AS refunds"),
            F.expr("avg(price) AS price"),
        )
        .join(history, member_keys, "left")
        .withColumn(
            "past_share", coalesce(try_divide("past_lines", staging_count), lit(0))
        )
    )
    daily_stats = member_stats.groupBy("kind", "day").agg(
        F.expr("sum(lines) FILTER (WHERE field = 'item') AS line_count"),
        F.expr("sum(with_status) FILTER (WHERE field = 'item') AS with_status"),
        F.expr("sum(refunds) FILTER (WHERE field = 'item') AS refunds"),
        F.expr(
            "percentile_approx(price - past_price, 0.5) FILTER (WHERE field = 'item') AS price"
        ),
        # Bhattacharyya coefficient summed over both fields, not yet normalized by line count.
        F.expr("sum(sqrt(lines * past_share)) AS overlap"),
    )
    stack_args = ", ".join(
        f"'{name}', {value}, greatest({min_spread}D, 1 / sqrt({sample_size})), {allowance}D, {two_sided}"
        for name, (
            value,
            sample_size,
            min_spread,
            allowance,
            two_sided,
        ) in SIGNALS.items()
    )
    columns = "signal, value, least_spread, allowance, too_low_counts"
    signals_expr = f"stack({len(SIGNALS)}, {stack_args}) AS ({columns})"
    # Legacy-format files are loaded as all shipped, so their refund rate is unknown.
    status_count = F.expr("if(kind = 'accepted' AND refunds = 0, 0, with_status)")
    daily_stats = daily_stats.withColumn("with_status", status_count)
    return daily_stats.selectExpr("kind", "day", "line_count", signals_expr)


def _score_signals(pending: DataFrame, history: DataFrame) -> DataFrame:
    weight = when(col("kind") == "accepted", _FILE_WEIGHT).otherwise(_ORDER_DAY_WEIGHT)
    allowance = F.expr("if(kind = 'accepted', 0, allowance) AS allowance")
    baseline = max_by(struct("value", allowance, weight.alias("weight")), weight).alias(
        "known"
    )
    history = (
        history.groupBy("signal", "day")
        .agg(baseline)
        .toDF("past_signal", "past_day", "known")
    )
    join_condition = (
        "signal = past_signal AND weekday(day) = weekday(past_day) AND past_day < day"
    )

    window = Window.partitionBy("signal", "day")
    weeks_back = row_number().over(window.orderBy(desc("past_day")))
    decay = F.pow(lit(0.5), weeks_back / _HALF_LIFE_WEEKS)

    def weighted_median(expr: str) -> Column:
        return percentile(F.expr(expr), 0.5, col("weight")).over(window)

    deviation = (
        "greatest(value - highest, 0) + if(too_low_counts, least(value - usual, 0), 0)"
    )
    z_score = f"round(({deviation}) / greatest(spread, least_spread), 2)"
    return (
        pending.join(history, F.expr(join_condition), "left")
        .withColumn("weight", ceil(col("known.weight") * decay))
        .withColumn("usual", weighted_median("known.value"))
        .withColumn("highest", weighted_median("known.value + known.allowance"))
        .withColumn(
            "spread", _MAD_TO_SIGMA * weighted_median("abs(known.value - usual)")
        )
        .withColumn(
            "score", F.expr(f"if(value IS NULL OR usual IS NULL, NULL, {z_score})")
        )
        .select("day", "line_count", "signal", "score")
        .distinct()
    )
