"""Test incremental loads into staging."""

import pytest

from tallyhouse import Warehouse
from tallyhouse.audits.feed import FEED_VIOLATIONS, constraint_violations
from tallyhouse.tables import INCREMENTS, STAGING
from tests.support import (
    make_feed_line,
    make_df,
    rows_of,
)


def read_staged_quantities(warehouse: Warehouse) -> list[tuple]:
    return rows_of(warehouse.read(STAGING), "uniq_id", "quantity")


def test_feed_validation_quarantines_invalid_lines_with_all_columns(spark, warehouse):
    invalid_line = make_feed_line(
        2, 1, "a", has_status=False, status=None, item_name="x" * 2000, item_id=None
    )
    with warehouse.transaction() as tx:
        constraint_violations(
            tx,
            make_df(
                spark,
                INCREMENTS,
                [make_feed_line(1, 1, "a"), invalid_line, invalid_line],
            ),
        )

    quarantined_df = warehouse.read(FEED_VIOLATIONS)
    assert rows_of(quarantined_df, *INCREMENTS.columns) == rows_of(
        make_df(spark, INCREMENTS, [invalid_line])
    )
