"""Refund probability model for order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, log

from tallyhouse.functions.dates import to_day, is_in_calendar
from tallyhouse.functions.money import is_refunded
from tallyhouse.models.holdout import get_cutoff_date
from tallyhouse.models.regression import fit_correction, to_probability
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

# Pseudo-count of lines used to smooth each item's refund rate toward the global rate.
_PRIOR_LINES = 20


def refund_probability(staging: DataFrame, days: int = 90) -> DataFrame:
    """Score the order lines of the last ``days`` with a model trained on all earlier lines.

    The model uses each item's smoothed refund rate as a prior and corrects it for line amount and
    quantity. Both are coarsely binned, so the training set aggregates to a few weighted rows.
    """
    lines = staging.filter(is_in_calendar("date_time")).select(
        "uniq_id",
        "item_id",
        to_day("date_time").alias("order_date"),
        is_refunded().alias("refunded"),
        expr("rint(2 * log1p(abs(double(payment_amount)))) / 2 AS size"),
        expr("rint(4 * ln(greatest(quantity, 1))) / 4 AS units"),
    )
    is_training = col("order_date") <= get_cutoff_date(lines, days)
    bin_counts = materialize(
        lines.filter(is_training)
        .groupBy("item_id", "size", "units")
        .agg(count("*").alias("lines"), count_if("refunded").alias("refunds"))
    )
    global_rate = (
        bin_counts.selectExpr("(sum(refunds) + 0.5D) / (sum(lines) + 1)").first()[0]
        or 0.5
    )
    smoothed_rate = (F.sum("refunds") + _PRIOR_LINES * global_rate) / (
        F.sum("lines") + _PRIOR_LINES
    )
    item_stats = bin_counts.groupBy("item_id").agg(
        smoothed_rate.alias("rate"),
        expr("sum(size * lines) / sum(if(size IS NULL, NULL, lines)) AS usual_size"),
    )

    prior_rate = coalesce("rate", lit(global_rate))
    log_odds = fit_correction(
        lookup(bin_counts, item_stats, ["item_id"]),
        "binomial",
        label=expr("refunds / lines"),
        prior=log(prior_rate / (1 - prior_rate)),
        features=[col("units"), expr("coalesce(size - usual_size, 0)")],
        weight=col("lines"),
    )
    return lookup(lines.filter(~is_training), item_stats, ["item_id"]).select(
        "uniq_id", "refunded", to_probability(log_odds).alias("probability")
    )
