"""Test that the models beat simple baselines on the holdout period without data leakage."""

from collections import Counter
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.functions.dates import to_day, is_in_calendar
from tallyhouse.models import queries
from tallyhouse.models.city_forecast import forecast_revenue
from tallyhouse.models.customer_value import return_probability, spend_forecast
from tallyhouse.models.holdout import get_cutoff_date
from tallyhouse.models.recommendations import recommend_items
from tallyhouse.models.refund_risk import refund_probability
from tallyhouse.models.regression import fit_correction
from tallyhouse.models.segments import segment_customers
from tallyhouse.plans.facts import get_dated_facts
from tallyhouse.sources.inputs import input_path, read_input
from tallyhouse.sources.scratch import collect_as_local_relation
from tallyhouse.tables import F_SALES, STAGING
from tests.support import assert_same_rows, make_fact, make_df, make_order_line, rows_of


def to_pandas(df: DataFrame) -> pd.DataFrame:
    decimal_columns = [
        name for name, sql_type in df.dtypes if sql_type.startswith("decimal")
    ]
    return (
        df.toArrow()
        .to_pandas(date_as_object=False)
        .astype(dict.fromkeys(decimal_columns, float))
    )


def read_facts(data_dir: str) -> pd.DataFrame:
    facts = pd.read_parquet(input_path(data_dir, F_SALES)).query(
        "19700101 <= date_id <= 20491231"
    )
    day = pd.to_datetime(facts.date_id.astype(str), format="%Y%m%d", errors="coerce")
    return facts.assign(day=day, amount=facts.payment_amount.astype(float)).dropna(
        subset="day"
    )


def split_at_cutoff(
    pdf: pd.DataFrame, holdout_days: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split rows into training and holdout sets, adding their ``age`` in days at the cutoff."""
    with_age = pdf.assign(age=(pdf.day.max() - pdf.day).dt.days - holdout_days)
    return with_age.query("age >= 0"), with_age.query("age < 0")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_return_probability_ranks_better_than_recency(spark, larger_shop):
    train, holdout = split_at_cutoff(read_facts(larger_shop).query("amount > 0"), 60)
    scored = to_pandas(queries.customer_return_model(spark, larger_shop)).set_index(
        "customer_id"
    )

    assert (
        scored.recency_days.to_dict()
        == train.groupby("customer_id").age.min().to_dict()
    )
    assert (scored.returned == scored.index.isin(holdout.customer_id)).all()
    recency_auc = area_under_curve(scored.returned, -scored.recency_days)
    assert area_under_curve(scored.returned, scored.probability) > recency_auc
    assert (
        (scored.probability - scored.returned) ** 2
    ).mean() < 0.6 * scored.returned.var()


def test_spend_forecast_beats_past_spend_baseline(spark, larger_shop):
    train, holdout = split_at_cutoff(read_facts(larger_shop).query("amount > 0"), 90)
    scored = to_pandas(queries.customer_spend_forecast(spark, larger_shop)).set_index(
        "customer_id"
    )

    def sum_customer_spend(purchases: pd.DataFrame) -> pd.Series:
        return (
            purchases.groupby("customer_id")
            .amount.sum()
            .reindex(scored.index, fill_value=0)
        )

    def rmsle(predicted: pd.Series) -> float:
        return np.sqrt(
            np.mean((np.log1p(predicted) - np.log1p(scored.actual_spend)) ** 2)
        )

    assert sorted(scored.index) == sorted(set(train.customer_id))
    assert np.allclose(scored.past_spend, sum_customer_spend(train.query("age < 90")))
    assert np.allclose(scored.actual_spend, sum_customer_spend(holdout))
    assert rmsle(scored.predicted_spend) < 0.9 * rmsle(scored.past_spend)


def test_refund_risk_beats_item_refund_rate_baseline(spark, larger_shop):
    lines = pd.read_parquet(input_path(larger_shop, STAGING)).set_index("uniq_id")
    lines = lines.assign(
        day=lines.date_time.dt.floor("D"), refunded=lines.status == "refunded"
    )
    train, holdout = split_at_cutoff(lines[lines.day.dt.year.between(1970, 2049)], 90)
    scored = to_pandas(queries.refund_risk_model(spark, larger_shop)).set_index(
        "uniq_id"
    )

    def log_loss(probability: pd.Series) -> float:
        return -np.log(np.where(holdout.refunded, probability, 1 - probability)).mean()

    overall_rate = train.refunded.mean()
    by_item = train.groupby("item_id").refunded
    item_rates = holdout.item_id.map(
        (by_item.sum() + 20 * overall_rate) / (by_item.size() + 20)
    )
    assert scored.refunded.to_dict() == holdout.refunded.to_dict()
    assert log_loss(scored.probability[holdout.index]) < log_loss(
        item_rates.fillna(overall_rate)
    )


def test_city_forecast_beats_four_week_weekday_average(spark, larger_shop):
    train, holdout = split_at_cutoff(read_facts(larger_shop), 28)
    forecast = to_pandas(queries.city_revenue_forecast(spark, larger_shop))
    recent = train.query("age < 28")
    weekday_means = recent.groupby(["city_id", recent.day.dt.weekday]).amount.sum() / 4
    cities = forecast.city_id
    days = forecast.order_date
    baseline = weekday_means.reindex(
        zip(cities, days.dt.weekday), fill_value=0
    ).to_numpy()
    actual = (
        holdout.groupby(["city_id", "day"])
        .amount.sum()
        .reindex(zip(cities, days), fill_value=0)
    )

    assert cities.value_counts().to_dict() == dict.fromkeys(train.city_id, 28)
    assert np.allclose(forecast.actual_revenue, actual)
    absolute_error = (forecast.predicted_revenue - forecast.actual_revenue).abs().sum()
    assert absolute_error < 0.9 * (baseline - forecast.actual_revenue).abs().sum()


def test_city_forecast_adapts_to_revenue_share_shift(spark):
    date_ids = [
        int(f"{date(2021, 1, 1) + timedelta(offset):%Y%m%d}") for offset in range(210)
    ]
    facts = []
    for offset, date_id in enumerate(date_ids):
        revenue = 100 if offset < 150 else 400
        facts += [
            make_fact(date_id, 1, f"{1000 - revenue}"),
            make_fact(date_id, 1, f"{revenue}", city_id=2),
        ]
    forecast = to_pandas(forecast_revenue(make_df(spark, F_SALES, facts)))
    assert np.allclose(forecast.predicted_revenue, forecast.actual_revenue, rtol=0.03)


def test_segments_are_five_compact_clusters(spark, sample_shop):
    customers = to_pandas(queries.customer_segments(spark, sample_shop))
    log_rfm = np.log1p(customers[["recency_days", "purchase_days", "spend"]].to_numpy())
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = customers.segment.to_numpy()
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert set(labels) == set(range(5))
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.98
    assert ((features - centroids[labels]) ** 2).sum() < 0.35 * (features**2).sum()


@pytest.mark.parametrize(
    "amounts", [["5.00"], ["5.00", "5.00"], ["5.00", "9.00", "5.00"]]
)
def test_identical_customers_share_segment_in_small_datasets(spark, amounts):
    facts = [
        make_fact(20210301, customer, amount) for customer, amount in enumerate(amounts)
    ]
    actual = set(
        rows_of(segment_customers(make_df(spark, F_SALES, facts)), "segment", "spend")
    )
    assert sorted(segment for segment, _ in actual) == list(range(len(set(amounts))))


def items_by_customer(pdf: pd.DataFrame) -> dict[int, set[int]]:
    return pdf.groupby("customer_id").item_id.agg(set).to_dict()


def validate_recommendations(
    result_df: DataFrame, purchased: dict[int, set[int]]
) -> dict[int, set[int]]:
    """Assert that the recommendations are complete and ranked, then return them by customer."""
    rows = to_pandas(result_df).sort_values(["customer_id", "item_rank"])
    by_customer = rows.groupby("customer_id")
    recommendations = items_by_customer(rows)
    assert (rows.item_rank == by_customer.cumcount() + 1).all()
    assert np.isfinite(rows.score).all() and not (by_customer.score.diff() > 0).any()
    assert len(rows) == sum(map(len, recommendations.values()))

    catalogue = set().union(*purchased.values())
    for customer, items in purchased.items():
        recommended = recommendations.get(customer, set())
        candidates = catalogue - items
        assert recommended <= candidates and len(recommended) == min(
            10, len(candidates)
        )
    return recommendations


def count_hits(
    recommendations: dict[int, set[int]], holdout_items: dict[int, set[int]]
) -> int:
    return sum(
        bool(items & holdout_items.get(customer, set()))
        for customer, items in recommendations.items()
    )


def recommend_bestsellers(purchased: dict[int, set[int]]) -> dict[int, set[int]]:
    buyer_counts = Counter(item for items in purchased.values() for item in items)
    ranking = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    return {
        customer: set(islice((item for item in ranking if item not in items), 10))
        for customer, items in purchased.items()
    }


def test_recommendations_beat_bestseller_hit_rate(spark, larger_shop):
    train, holdout = split_at_cutoff(read_facts(larger_shop).query("amount > 0"), 60)
    purchased = items_by_customer(train)
    holdout_items = items_by_customer(holdout)
    recommended = validate_recommendations(
        queries.item_recommendations(spark, larger_shop), purchased
    )
    assert count_hits(recommended, holdout_items) > 1.25 * count_hits(
        recommend_bestsellers(purchased), holdout_items
    )


def test_recommendations_are_independent_of_block_size(spark, odd_shop):
    train, _ = split_at_cutoff(read_facts(odd_shop).query("amount > 0"), 60)
    facts_df = read_input(spark, odd_shop, F_SALES)
    blockwise_df = collect_as_local_relation(
        recommend_items(facts_df, purchases_per_block=40, items_per_block=8)
    )
    assert validate_recommendations(blockwise_df, items_by_customer(train))
    assert_same_rows(rows_of(blockwise_df), rows_of(recommend_items(facts_df)))


def test_single_model_beats_bestsellers_on_large_catalogue(spark):
    # Each synthetic customer buys from one of eight departments, skewed towards its popular items.
    rng = np.random.default_rng(0)
    customers = np.repeat(np.arange(3000), 16)
    items = customers % 8 + 8 * (2000 ** rng.random(len(customers))).astype(int)
    date_ids = np.tile([20210101] * 12 + [20210601] * 4, 3000)
    rows = zip(date_ids.tolist(), customers.tolist(), items.tolist())
    facts = [
        make_fact(date_id, customer, item_id=item) for date_id, customer, item in rows
    ]
    purchased, holdout_items = (
        items_by_customer(group) for _, group in pd.DataFrame(facts).groupby("date_id")
    )

    recommended = validate_recommendations(
        recommend_items(make_df(spark, F_SALES, facts)), purchased
    )
    assert len(set().union(*purchased.values())) > 5000
    assert count_hits(recommended, holdout_items) > 2 * count_hits(
        recommend_bestsellers(purchased), holdout_items
    )


def test_small_training_set_corrects_prior(spark):
    train_df = spark.range(6).selectExpr("double(id) AS x", "id > 2 AS label")
    log_odds = fit_correction(train_df, "binomial", col("label"), lit(0.0), [col("x")])
    predictions = [value for _, value in rows_of(train_df.select("x", log_odds))]
    assert (
        predictions == sorted(set(predictions)) and predictions[0] < 0 < predictions[-1]
    )


def test_city_forecast_uses_history_older_than_six_months(spark):
    date_ids = [
        int(f"{date(2021, 1, 1) + timedelta(offset):%Y%m%d}") for offset in range(260)
    ]
    recent_facts = [make_fact(date_id, 1, "1000") for date_id in date_ids[1:]]
    baseline, altered = (
        rows_of(
            forecast_revenue(
                make_df(
                    spark,
                    F_SALES,
                    [make_fact(date_ids[0], 1, oldest_amount), *recent_facts],
                )
            )
        )
        for oldest_amount in ("1000", "10")
    )
    assert baseline != altered


@pytest.mark.parametrize(
    ("model", "days", "outcomes"),
    [
        (return_probability, 60, ["returned"]),
        (spend_forecast, 90, ["actual_spend"]),
        (forecast_revenue, 28, ["actual_revenue"]),
        (recommend_items, 60, []),
    ],
)
def test_holdout_facts_do_not_leak_into_predictions(
    spark, sample_shop, model, days, outcomes
):
    facts_df = read_input(spark, sample_shop, F_SALES)
    is_holdout = f"date_id > {get_cutoff_date(get_dated_facts(facts_df), days):%Y%m%d}"
    replacements = {"customer_id": "customer_id + 1", "city_id": "-1", "item_id": "-1"}
    altered_df = facts_df.withColumns(
        {
            name: expr(f"if({is_holdout}, {replacement}, {name})")
            for name, replacement in replacements.items()
        }
    )
    assert_same_rows(
        *(rows_of(model(df).drop(*outcomes)) for df in (altered_df, facts_df))
    )


def test_holdout_statuses_do_not_leak_into_refund_risk(spark, sample_shop):
    lines_df = read_input(spark, sample_shop, STAGING)
    dated_df = lines_df.where(is_in_calendar("date_time")).withColumn(
        "order_date", to_day("date_time")
    )
    is_holdout = to_day("date_time") > get_cutoff_date(dated_df, 90)
    altered_df = lines_df.withColumn(
        "status", when(is_holdout, "refunded").otherwise(col("status"))
    )
    risk_dfs = (
        refund_probability(df).drop("refunded") for df in (altered_df, lines_df)
    )
    assert_same_rows(*map(rows_of, risk_dfs))


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_return_model,
        queries.customer_spend_forecast,
        queries.refund_risk_model,
        queries.city_revenue_forecast,
        queries.customer_segments,
    ],
)
def test_predictions_are_finite_on_edge_cases(spark, odd_shop, as_if_large, query):
    predictions = to_pandas(query(spark, odd_shop)).iloc[:, -1]
    assert len(predictions) and np.isfinite(predictions).all()


@pytest.mark.parametrize("history", [[], ["shipped"], ["refunded"] * 50])
def test_refund_risk_is_strictly_between_zero_and_one_with_sparse_history(
    spark, history
):
    latest_line = make_order_line(
        "new", item_id=2, quantity=None, payment_amount=None, status=None
    )
    cutoff_time = latest_line["date_time"] - timedelta(90)
    lines = [
        make_order_line(f"{n}", status=s, date_time=cutoff_time)
        for n, s in enumerate(history)
    ]
    [(_, refunded, risk)] = rows_of(
        refund_probability(make_df(spark, STAGING, [*lines, latest_line]))
    )
    assert refunded is False and 0 < risk < 1
