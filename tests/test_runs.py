"""Test warehouse bootstrapping and failed or restarted scheduled runs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.bootstrap import CORE_TABLES, create_tables
from tallyhouse.plans.facts import load_facts
from tallyhouse.sources.inputs import SchemaMismatchError
from tallyhouse.tables import D_CUSTOMER, F_SALES, STAGING
from tests.support import (
    make_fact,
    make_feed_line,
    make_order_line,
    seed_table,
    write_inputs,
)


@pytest.fixture
def inputs(tmp_path) -> str:
    """Write an existing fact and order line, plus two pending lines, one with an overlong last name."""
    pending_lines = [
        make_feed_line(1, 1, "b"),
        make_feed_line(2, 1, "c", customer_id=2, last_name="x" * 16),
    ]
    return write_inputs(
        tmp_path / "inputs",
        user_order_log=[make_order_line("a")],
        user_order_log_inc=pending_lines,
        f_sales=[make_fact(20210301, 1)],
    )


@pytest.fixture
def long_history(tmp_path) -> str:
    """Write 50 existing order lines and two pending ones: a new line and a refund of an existing one."""
    return write_inputs(
        tmp_path / "long_history",
        user_order_log=[make_order_line(f"old {n}") for n in range(50)],
        user_order_log_inc=[
            make_feed_line(1, 1, "new"),
            make_feed_line(2, 1, "old 7", status="refunded"),
        ],
    )


def test_bootstrap_creates_missing_tables_and_skips_existing_ones(warehouse, inputs):
    seed_table(warehouse, STAGING, [])
    with warehouse.transaction() as tx:
        create_tables(tx, take_over_from=inputs)
    with warehouse.transaction() as tx:
        create_tables(tx, take_over_from=inputs)

    assert tx.changed_tables() == []
    assert warehouse.root.names() == ["mart", "staging"]
    assert [warehouse.read(table).count() for table in CORE_TABLES] == [
        0,
        0,
        0,
        0,
        1,
        29_220,
    ]
    for table in CORE_TABLES:
        assert warehouse.read(table).dtypes == list(table.columns.items())


def test_bootstrap_allows_missing_input_tables_but_requires_input_directory(
    warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError), warehouse.transaction() as tx:
        create_tables(tx, take_over_from=str(tmp_path / "misspelled"))
    with warehouse.transaction() as tx:
        create_tables(tx, take_over_from=str(tmp_path))
    assert [table.name for table in tx.changed_tables()] == [
        table.name for table in CORE_TABLES
    ]


def test_bootstrap_rejects_schema_mismatch(warehouse, inputs):
    pq.write_table(
        pa.table({"id": [1], "item_id": ["one"]}), f"{inputs}/d_item.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="d_item"
    ), warehouse.transaction() as tx:
        create_tables(tx, take_over_from=inputs)
    assert warehouse.snapshot().tables() == []
