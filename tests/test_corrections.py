"""Tests for repeated runs of increment withdrawal, quarantine release and publishing."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.facts import load_facts
from tallyhouse.plans.publishing import publish_mart
from tallyhouse.sources.files import HadoopPath
from tallyhouse.tables import D_CUSTOMER, F_SALES, INCREMENTS, STAGING
from tests.support import (
    make_fact,
    rows_of,
    seed_table,
)


@pytest.fixture
def target(spark, tmp_path) -> Iterator[str]:
    yield str(tmp_path / "published")
    spark.sql("DROP SCHEMA IF EXISTS mart CASCADE")


def test_publish_overwrites_rows_and_keeps_previous_version_on_failure(
    warehouse, target, monkeypatch
):
    def publish(*date_ids: int) -> None:
        seed_table(warehouse, F_SALES, [make_fact(date_id, 1) for date_id in date_ids])
        publish_mart(warehouse.snapshot(), target)

    def read_published_date_ids() -> list[int]:
        catalog_rows = rows_of(
            warehouse.spark.newSession().table(F_SALES.name), "date_id"
        )
        parquet_date_ids = sorted(
            pq.read_table(f"{target}/{F_SALES.folder}")["date_id"].to_pylist()
        )
        assert catalog_rows == [(date_id,) for date_id in parquet_date_ids]
        return parquet_date_ids

    def fail_sales_move(
        src: HadoopPath, dst: HadoopPath, original_move=HadoopPath.move_to
    ) -> None:
        if src.uri.endswith(F_SALES.name):
            raise OSError("power cut")
        original_move(src, dst)

    publish(20210301, 20210302)
    publish(20210303)
    assert read_published_date_ids() == [20210303]
    monkeypatch.setattr(HadoopPath, "move_to", fail_sales_move)
    with pytest.raises(OSError, match="power cut"):
        publish(20210304)
    assert read_published_date_ids() == [20210303]
