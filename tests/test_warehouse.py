"""Test warehouse commits, upserts and table maintenance."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession
from tallyhouse.sources.views import run_sql
from tallyhouse.sources.warehouse import ConcurrentWriteError, Warehouse
from tallyhouse.tables import Table
from tests.support import rows_of

STOCK = Table("shop.stock", {"item": "string", "units": "bigint"}, key=["item"])
MOVES = Table("shop.moves", STOCK.columns, sorted_by="units")
SHELVES = Table("shop.shelves", STOCK.columns, partition="item")


def make_stock_df(spark: SparkSession, **units_by_item: int) -> DataFrame:
    values = ", ".join(map(str, units_by_item.items()))
    return spark.sql(f"VALUES {values} AS t(item, units)").coalesce(1)


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(STOCK, make_stock_df(spark, a=1))
        tx.append(MOVES, make_stock_df(spark, b=2))
        tx.record("job", 7)
        assert rows_of(tx.written(STOCK)) == [("a", 1)]
        assert rows_of(tx.read(STOCK)) == rows_of(warehouse.read(STOCK)) == []

    snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert rows_of(snapshot.read(STOCK).union(snapshot.read(MOVES))) == [
        ("a", 1),
        ("b", 2),
    ]
    assert snapshot.progress("job") == 7


def test_upsert_updates_deletes_and_reinserts_rows(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.upsert(STOCK, make_stock_df(spark, a=1, b=1, c=1, d=1))
    initial_snapshot = warehouse.snapshot()
    with warehouse.transaction() as tx:
        tx.upsert(
            STOCK,
            make_stock_df(spark, a=2, e=2),
            removed=make_stock_df(spark, b=0, c=0),
        )
    assert rows_of(tx.written(STOCK)) == [("a", 2), ("e", 2)]
    with warehouse.transaction() as tx:
        tx.upsert(
            STOCK, make_stock_df(spark, a=3, b=3), removed=make_stock_df(spark, e=0)
        )

    assert rows_of(warehouse.read(STOCK)) == [("a", 3), ("b", 3), ("d", 1)]
    assert rows_of(initial_snapshot.read(STOCK), "units") == [(1,)] * 4


def test_partitioned_table_has_one_directory_per_partition_value(spark, warehouse):
    for df in (make_stock_df(spark, a=1, b=1), make_stock_df(spark, a=2)):
        with warehouse.transaction() as tx:
            tx.append(SHELVES, df)
    assert rows_of(warehouse.read(SHELVES)) == [("a", 1), ("a", 2), ("b", 1)]
    assert (warehouse.root / SHELVES.folder).names() == ["item=a", "item=b"]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    other_warehouse = Warehouse(spark, warehouse.root)
    with warehouse.transaction() as slow_tx, other_warehouse.transaction() as fast_tx:
        slow_tx.append(STOCK, make_stock_df(spark, a=1))
        fast_tx.append(MOVES, make_stock_df(spark, a=1))
    with pytest.raises(ConcurrentWriteError, match=STOCK.name):
        with warehouse.transaction() as slow_tx, other_warehouse.transaction() as fast_tx:
            slow_tx.append(STOCK, make_stock_df(spark, slow=2))
            fast_tx.append(STOCK, make_stock_df(spark, fast=2))

    assert rows_of(warehouse.read(STOCK)) == [("a", 1), ("fast", 2)]
    assert rows_of(warehouse.read(MOVES)) == [("a", 1)]


def test_concurrent_commits_are_not_lost(spark, warehouse):
    def commit(job: str) -> None:
        with Warehouse(spark, warehouse.root).transaction() as tx:
            tx.record(job, True)

    jobs = [f"job {n}" for n in range(24)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(commit, jobs))
    assert all(map(warehouse.snapshot().progress, jobs))


def test_sql_supports_schema_qualified_table_names(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(STOCK, make_stock_df(spark, a=1, b=2))
    query = "SELECT 'shop.stock' AS label, sum(stock.units) AS units FROM Shop.Stock"
    for query_variant in (query, query.replace("'", '"')):
        assert rows_of(run_sql(warehouse.snapshot(), query_variant)) == [
            ("shop.stock", 3)
        ]
