"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.inputs import input_path, read_input, stream_input
from tallyhouse.sources.warehouse import Transaction
from tallyhouse.streaming import runner, totals, visits
from tallyhouse.streaming.reach import in_batch_range
from tallyhouse.tables import D_CITY, D_CUSTOMER, F_SALES, INCREMENTS, STAGING, Table
from tests.support import (
    make_fact,
    make_feed_line,
    get_final_plan,
    make_df,
    make_order_line,
    rows_of,
    count_shuffled_rows,
    to_arrow,
)


def write_stream_file(input_dir: Path, table: Table, rows: pa.Table) -> None:
    table_dir = Path(input_path(str(input_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def die(*_) -> None:
    raise OSError("power cut")


def test_batch_range_filter_is_pushed_down_to_file_scan(spark, odd_shop):
    history_df = read_input(spark, odd_shop, F_SALES)
    batch_df = make_df(
        spark, F_SALES, [make_fact(20210301, 1, id=5), make_fact(20210301, 1, id=9)]
    )
    plan = get_final_plan(history_df.filter(in_batch_range("id", batch_df, margin=2)))
    assert "GreaterThanOrEqual(id,3), LessThanOrEqual(id,11)" in plan
    assert rows_of(spark.range(20).filter(in_batch_range("id", batch_df))) == [
        (5,),
        (9,),
    ]
    assert history_df.filter(in_batch_range("id", batch_df.limit(0))).isEmpty()


def test_revenue_lookup_prunes_history_to_dates_of_batch_keys(
    warehouse, tmp_path, monkeypatch
):
    scanned_keys = []

    def spy_lookup(history_df, *args):
        scanned_keys.extend(rows_of(history_df, "uniq_id"))
        return lookup(history_df, *args)

    monkeypatch.setattr("tallyhouse.streaming.revisable.lookup", spy_lookup)
    initial_batch = [make_feed_line(day, day, f"key {day}") for day in range(1, 31)]
    for batch in (
        initial_batch,
        [
            make_feed_line(31, 31, "key 7", status="refunded"),
            make_feed_line(32, 31, "new"),
        ],
    ):
        write_stream_file(tmp_path, INCREMENTS, to_arrow(INCREMENTS, batch))
        stream_df = stream_input(warehouse.spark, str(tmp_path), INCREMENTS)
        totals.track_daily_revenue(warehouse, stream_df)
    assert scanned_keys == [("key 7",)]
    assert rows_of(
        warehouse.read(totals.DAILY_REVENUE), "line_count", "net_revenue"
    ) == [(31, 290)]


def test_continuous_visit_is_updated_incrementally_from_stored_row(warehouse, tmp_path):
    start = datetime(2021, 1, 1)
    step = timedelta(minutes=20)
    lines = [
        make_order_line(f"{n}", date_time=start + n * step, item_id=n % 7)
        for n in range(5000)
    ]
    for batch in (lines[:2000] + lines[2010:], lines[2000:2010]):
        write_stream_file(tmp_path, STAGING, to_arrow(STAGING, batch))
        visits.track_visits(
            warehouse, stream_input(warehouse.spark, str(tmp_path), STAGING)
        )
    end = lines[-1]["date_time"]
    assert rows_of(warehouse.read(visits.VISITS)) == [(1, start, end, 5000, 7, 50_000)]
    assert [table.name for table in warehouse.snapshot().tables()] == [
        visits.VISITS.name
    ]


def test_visits_shuffle_regular_lines_once_and_preaggregate_hot_key(
    warehouse, tmp_path, monkeypatch
):
    shuffled_row_counts = []
    original_upsert = Transaction.upsert

    def spy_upsert(tx, table, rows):
        shuffled_row_counts.append(count_shuffled_rows(rows))
        original_upsert(tx, table, rows)

    monkeypatch.setattr(Transaction, "upsert", spy_upsert)
    lines = [make_order_line(f"{n}", customer_id=min(n, 8000)) for n in range(12_000)]
    write_stream_file(tmp_path, STAGING, to_arrow(STAGING, lines))
    visits.track_visits(
        warehouse, stream_input(warehouse.spark, str(tmp_path), STAGING)
    )
    assert 8000 <= sum(shuffled_row_counts) < 8100
    assert rows_of(warehouse.read(visits.VISITS), "line_count") == [(1,)] * 8000 + [
        (4000,)
    ]


@pytest.mark.parametrize("is_hot", [False, True])
def test_edge_case_visits_match_with_and_without_hot_keys(
    warehouse, tmp_path, monkeypatch, is_hot
):
    def to_time(minutes: int) -> datetime:
        """Return the timestamp ``minutes`` after a midnight that starts a week of time buckets."""
        return datetime(2021, 3, 4) + timedelta(minutes=minutes)

    def make_line(customer_id: int | None, minutes: int, **overrides) -> dict:
        return (
            make_order_line("a", customer_id=customer_id, date_time=to_time(minutes))
            | overrides
        )

    monkeypatch.setattr(visits, "has_hot_key", lambda *_: lit(is_hot))
    lines = [
        *(make_line(None, 0), make_line(None, 0)),
        *(make_line(1, 0, date_time=None), make_line(1, 0, payment_amount=None)),
        *(
            make_line(2, -15, status=None),
            make_line(2, 15, item_id=2),
            make_line(2, 46),
        ),
        *(make_line(3, 20), make_line(3, 45, item_id=None), make_line(3, 70)),
        *(make_line(4, -40), make_line(4, -15, item_id=None), make_line(4, 10)),
    ]
    for batch in (lines, []):
        write_stream_file(tmp_path, STAGING, to_arrow(STAGING, batch))
        visits.track_visits(
            warehouse, stream_input(warehouse.spark, str(tmp_path), STAGING)
        )
    assert rows_of(warehouse.read(visits.VISITS)) == [
        (None, to_time(0), to_time(0), 2, 1, 20),
        (1, None, None, 1, 1, 10),
        (1, to_time(0), to_time(0), 1, 1, 0),
        (2, to_time(-15), to_time(15), 2, 2, 20),
        (2, to_time(46), to_time(46), 1, 1, 10),
        (3, to_time(20), to_time(70), 2, 1, 20),
        (4, to_time(-40), to_time(-40), 1, 1, 10),
        (4, to_time(10), to_time(10), 1, 1, 10),
    ]


def test_stream_restart_fails_when_checkpoint_is_missing(spark, warehouse, odd_shop):
    with warehouse.transaction() as tx:
        tx.record("stream copy", 0)
    with pytest.raises(FileNotFoundError, match="has run before"):
        runner.run_stream(
            warehouse, "copy", stream_input(spark, odd_shop, F_SALES), die
        )
