"""Tests for detecting and filtering out anomalous daily increments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from tallyhouse.models.anomalies import score_increments, usual_increments
from tallyhouse.sources.inputs import read_inputs
from tallyhouse.sources.scratch import collect_as_local_relation
from tallyhouse.tables import INCREMENTS, STAGING
from tests.support import rows_of

ANOMALY_DATES = {
    "volume": date(2021, 11, 24),
    "mix": date(2021, 12, 2),
    "price": date(2021, 12, 10),
    "refunds": date(2021, 12, 18),
}


def inject_anomalies(increments_df: DataFrame, downsample_factor: int) -> DataFrame:
    def override_on_date(signal: str, default: str, override: str):
        return expr(
            f"if(increment_date = DATE'{ANOMALY_DATES[signal]}', {override}, {default})"
        )

    # These anomalies are synthetic.
    overrides = {
        "city_id": override_on_date("mix", "city_id", "77"),
        "payment_amount": override_on_date(
            "price", "payment_amount", "payment_amount / 2"
        ),
        "status": override_on_date(
            "refunds", "status", "if(line_id % 2 = 0, 'refunded', status)"
        ),
        "has_status": override_on_date("refunds", "has_status", "true"),
    }
    downsampled_df = increments_df.filter(
        override_on_date("volume", "true", f"line_id % {downsample_factor} = 0")
    )
    return downsampled_df.withColumns(overrides)


def test_detects_each_anomaly_type_and_accepts_normal_days(spark, larger_shop):
    increments_df, staging_df = read_inputs(spark, larger_shop, INCREMENTS, STAGING)
    is_loaded = col("increment_date") < date(2021, 11, 22)
    accepted_df = increments_df.filter(is_loaded)
    anomalous_df = inject_anomalies(increments_df.filter(~is_loaded), 4)
    scores_df = collect_as_local_relation(
        score_increments(anomalous_df, staging_df, accepted_df)
    )

    reasons = dict(rows_of(scores_df.filter("hold_back"), "increment_date", "reason"))
    for signal, day in ANOMALY_DATES.items():
        assert signal in reasons[day].split(",")
    assert len(reasons) - len(ANOMALY_DATES) <= 0.05 * scores_df.count()

    normal_dates_df = (
        usual_increments(anomalous_df, staging_df, accepted_df)
        .select("increment_date")
        .distinct()
    )
    assert rows_of(normal_dates_df) == rows_of(
        scores_df.filter("NOT hold_back"), "increment_date"
    )


def test_score_against_staging_is_same_alone_or_in_batch(spark, larger_shop):
    increments_df, staging_df = read_inputs(spark, larger_shop, INCREMENTS, STAGING)
    anomalous_df = inject_anomalies(increments_df, 10)
    scores_df = collect_as_local_relation(score_increments(anomalous_df, staging_df))

    reasons = dict(rows_of(scores_df.filter("hold_back"), "increment_date", "reason"))
    for signal, day in ANOMALY_DATES.items():
        assert signal in reasons[day].split(",")
    assert len(reasons) - len(ANOMALY_DATES) <= 0.05 * scores_df.count()
    for day in (ANOMALY_DATES["price"], date(2022, 1, 5)):
        date_filter = col("increment_date") == day
        single_day_scores_df = score_increments(
            anomalous_df.filter(date_filter), staging_df
        )
        assert rows_of(single_day_scores_df) == rows_of(scores_df.filter(date_filter))


def test_scores_all_increments_without_history(spark, odd_shop):
    increments_df, staging_df = read_inputs(spark, odd_shop, INCREMENTS, STAGING)
    line_counts_df = increments_df.groupBy("increment_date").agg(
        count_distinct("line_id")
    )
    scores_df = score_increments(increments_df, staging_df.limit(0))
    assert rows_of(scores_df, "increment_date", "line_count") == rows_of(line_counts_df)
