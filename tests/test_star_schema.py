"""Test loading, repairing, exporting and validating the dimension and fact tables."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from tallyhouse import RefusedDataError
from tallyhouse.audits.integrity import integrity_report
from tallyhouse.plans.bootstrap import LOADED_TABLES
from tallyhouse.plans.exports import (
    SALES_STAR,
    sample_customer_panel,
    export_sales_star,
)
from tallyhouse.plans.fact_repair import repair_facts
from tallyhouse.plans.facts import REJECTED_FACTS, load_facts, rebuild_facts, to_facts
from tallyhouse.tables import AMOUNT_TYPE, D_CITY, D_CUSTOMER, D_ITEM, F_SALES, STAGING
from tests.support import make_fact, make_df, make_order_line, rows_of, seed_table


@pytest.fixture
def shop(warehouse):
    """Return a warehouse with its dimensions seeded with customer 1 and item 1."""
    seed_table(warehouse, D_CUSTOMER, [{"id": 1, "customer_id": 1}])
    seed_table(warehouse, D_ITEM, [{"id": 1, "item_id": 1}])
    return warehouse


def test_repeated_load_duplicates_facts_but_rebuild_is_idempotent(shop):
    lines = [
        make_order_line("b", status="refunded"),
        make_order_line("a", status="refunded", payment_amount="-5.00"),
        make_order_line("c", status="Refunded", date_time=datetime(1970, 1, 1)),
    ]
    seed_table(shop, STAGING, lines)
    for _ in range(2):
        with shop.transaction() as tx:
            load_facts(tx)
    amounts_by_id = dict(rows_of(shop.read(F_SALES), "id", "payment_amount"))
    assert sorted(amounts_by_id.values()) == [-10, -10, 5, 5, 10, 10]

    for _ in range(2):
        with shop.transaction() as tx:
            rebuild_facts(tx)
        rebuilt_rows = rows_of(
            shop.read(F_SALES, "uniq_id"), "id", "uniq_id", "date_id"
        )
        assert rebuilt_rows == [
            (1, "c", 19700101),
            (2, "a", 20210301),
            (3, "b", 20210301),
        ]


def test_foreign_key_violations_are_quarantined(shop):
    lines = [
        make_order_line("far", date_time=datetime(2050, 1, 1)),
        make_order_line("nobody", customer_id=2),
        make_order_line("nothing", item_id=2),
        make_order_line("nowhere", city_id=2),
    ]
    seed_table(shop, STAGING, lines)
    with pytest.raises(
        RefusedDataError, match="mart.f_sales"
    ), shop.transaction() as tx:
        load_facts(tx, strict=True)
    assert not shop.snapshot().exists(F_SALES)

    with shop.transaction() as tx:
        load_facts(tx)
    assert rows_of(shop.read(F_SALES), "city_id") == [(2,)]
    assert rows_of(shop.read(REJECTED_FACTS), "uniq_id", "reason") == [
        ("far", "outside_calendar"),
        ("nobody", "unknown_customer"),
        ("nothing", "unknown_item"),
    ]

    with shop.transaction() as tx:
        rebuild_facts(tx, repeatable_ids=False)
    assert len(set(rows_of(shop.read(F_SALES), "id"))) == 3
    assert rows_of(shop.read(REJECTED_FACTS), "uniq_id") == [("far",)]


def test_repair_keeps_oldest_duplicates_and_is_idempotent(warehouse):
    null_amount_lines = [make_order_line(key, payment_amount=None) for key in "ab"]
    refunds = [make_order_line(key, status="refunded") for key in "cd"]
    seed_table(warehouse, STAGING, null_amount_lines + refunds)
    duplicates = [make_fact(20210301, 1, None, id=fact_id) for fact_id in (8, 3, 5)]
    seed_table(warehouse, F_SALES, [*duplicates, make_fact(20210301, 1, id=90)])

    with warehouse.transaction() as tx:
        changes = rows_of(repair_facts(tx), "action", "deleted_id")
    assert changes == [
        ("delete", 8),
        ("delete", 90),
        ("insert", None),
        ("insert", None),
    ]
    repaired_snapshot = warehouse.snapshot()
    amounts_by_id = dict(
        rows_of(repaired_snapshot.read(F_SALES), "id", "payment_amount")
    )
    assert list(amounts_by_id.values()) == [None, None, -10, -10]
    assert [fact_id for fact_id in amounts_by_id if fact_id <= 90] == [3, 5]

    with warehouse.transaction() as tx:
        assert rows_of(repair_facts(tx)) == []
    assert warehouse.snapshot().folders(F_SALES) == repaired_snapshot.folders(F_SALES)


def test_fact_load_scans_order_lines_once(spark, shop, as_if_large, monkeypatch):
    seed_table(
        shop,
        STAGING,
        [make_order_line(f"{n}", customer_id=1 + n % 2) for n in range(10)],
    )
    rows_read = spark.sparkContext.accumulator(0)

    @arrow_udf(AMOUNT_TYPE)
    def count_rows_read(amounts: pa.Array) -> pa.Array:
        rows_read.add(len(amounts))
        return amounts

    def spy_to_facts(lines_df):
        return to_facts(lines_df).withColumn(
            "payment_amount", count_rows_read("payment_amount")
        )

    monkeypatch.setattr("tallyhouse.plans.facts.to_facts", spy_to_facts)
    with shop.transaction() as tx:
        load_facts(tx)
    assert shop.read(F_SALES).count() == shop.read(REJECTED_FACTS).count() == 5
    assert rows_read.value == 10


def test_reexport_overwrites_only_requested_month_partitions(spark, shop, tmp_path):
    seed_table(
        shop,
        F_SALES,
        [make_fact(date_id, 1, "1.00") for date_id in (20210131, 20210201, 20210301)],
    )
    for _ in range(2):
        export_sales_star(shop.snapshot(), str(tmp_path))
    seed_table(
        shop,
        F_SALES,
        [make_fact(date_id, 1, "2.00") for date_id in (20210131, 20210228)],
    )
    export_sales_star(
        shop.snapshot(), str(tmp_path), [date(2021, 2, 14), date(2021, 3, 1)]
    )

    export_dir = tmp_path / SALES_STAR.folder
    assert rows_of(
        spark.read.parquet(str(export_dir)), "first_day_of_month", "payment_amount"
    ) == [
        (date(2021, 1, 1), 1),
        (date(2021, 2, 1), 2),
    ]
    partitions = sorted(file.parent.name for file in export_dir.rglob("*.parquet"))
    assert partitions == [
        "first_day_of_month=2021-01-01",
        "first_day_of_month=2021-02-01",
    ]


def test_large_month_partition_is_exported_by_multiple_tasks(
    spark, shop, as_if_large, tmp_path
):
    with shop.transaction() as tx:
        facts = [make_fact(20210301, customer) for customer in range(200)]
        tx.replace(F_SALES, make_df(spark, F_SALES, facts))
    export_sales_star(shop.snapshot(), str(tmp_path))
    assert len(list((tmp_path / SALES_STAR.folder).rglob("*.parquet"))) > 2


@pytest.mark.parametrize("spacing", [1, 10, 2**32])
def test_panel_is_deterministic_ten_percent_customer_sample_with_all_their_facts(
    spark, spacing
):
    customer_count = 10_000
    facts_df = spark.range(3 * customer_count).selectExpr(
        "id", f"id div 3 * {spacing} AS customer_id"
    )
    sampled_counts = dict(
        rows_of(sample_customer_panel(facts_df).groupBy("customer_id").count())
    )

    assert abs(len(sampled_counts) - customer_count / 10) <= 1.5 * customer_count**0.5
    assert set(sampled_counts.values()) == {3}
    subset_panel_df = sample_customer_panel(
        facts_df.filter("id % 3 = 0").repartition(3)
    )
    assert [row[0] for row in rows_of(subset_panel_df, "customer_id")] == list(
        sampled_counts
    )


def test_integrity_report_counts_violations_per_constraint(spark):
    table_rows = [
        [
            make_order_line("a"),
            make_order_line("a", status="x" * 11),
            make_order_line("b", city_id=None),
        ],
        [
            {"id": 1, "city_id": None},
            {"id": 2, "city_id": None, "city_name": "x".ljust(60)},
        ],
        [
            {"id": 1, "customer_id": 1, "first_name": "x" * 16},
            {"id": 2, "customer_id": None},
        ],
        [{"id": 1, "item_id": 1}, {"id": 2, "item_id": 1}],
        [
            make_fact(20210229, 1, id=1),
            make_fact(20210301, 5, id=1),
            make_fact(20210301, 5, id=None, item_id=9),
        ],
    ]
    report_df = integrity_report(
        *(make_df(spark, *args) for args in zip(LOADED_TABLES, table_rows))
    )
    assert [row for row in rows_of(report_df) if row[-1]] == [
        ("mart.d_customer", "customer_id", "not_null", 1),
        ("mart.d_customer", "first_name", "too_long", 1),
        ("mart.d_item", "item_id", "unique", 2),
        ("mart.f_sales", "customer_id", "foreign_key", 2),
        ("mart.f_sales", "date_id", "foreign_key", 1),
        ("mart.f_sales", "id", "not_null", 1),
        ("mart.f_sales", "id", "unique", 2),
        ("mart.f_sales", "item_id", "foreign_key", 1),
        ("staging.user_order_log", "city_id", "not_null", 1),
        ("staging.user_order_log", "status", "too_long", 1),
        ("staging.user_order_log", "uniq_id", "unique", 2),
    ]
