"""Tests for order line states and version history, including shuffle volume."""

from datetime import date

import pytest

from tallyhouse.plans.history import get_order_states, build_order_versions
from tallyhouse.sources.inputs import read_inputs
from tallyhouse.tables import INCREMENTS, STAGING
from tests.support import (
    assert_matches_reference_sql,
    make_feed_line,
    make_order_line,
    rows_of,
    count_shuffled_rows,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_shuffles_feed_rows_once_and_skips_unmatched_staging_rows(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        user_order_log=[make_order_line(f"key {n}") for n in range(3000)],
        user_order_log_inc=[
            make_feed_line(n, 1, f"key {n}", quantity=2) for n in range(2990, 3990)
        ],
    )
    versions_df = build_order_versions(
        *read_inputs(spark, data_dir, INCREMENTS, STAGING)
    )
    assert 1010 <= count_shuffled_rows(versions_df, carrying="item_name") < 1100
    assert_matches_reference_sql(versions_df, "order_version_history", data_dir)


def test_hot_key_is_aggregated_before_shuffle(spark, tmp_path):
    hot_key_rows = [make_feed_line(n, 1 + n % 3, "a", quantity=n) for n in range(5000)]
    data_dir = write_inputs(
        tmp_path, user_order_log=[make_order_line("a")], user_order_log_inc=hot_key_rows
    )
    versions_df = build_order_versions(
        *read_inputs(spark, data_dir, INCREMENTS, STAGING)
    )
    assert count_shuffled_rows(versions_df) < 20
    assert_matches_reference_sql(versions_df, "order_version_history", data_dir)


def test_order_states_handle_null_empty_and_duplicate_keys(spark, tmp_path):
    staging_rows = [
        make_order_line(key) for key in (None, "", "twice", "twice", "never delivered")
    ]
    staging_rows.append(make_order_line("twice", status=None))
    duplicate_row = make_feed_line(2, 1, "twice", status=None)
    feed_rows = [
        make_feed_line(1, 1, None),
        make_feed_line(3, 1, "twice", status="refunded"),
        duplicate_row,
        duplicate_row,
        make_feed_line(4, 2, "", status=None, has_status=False),
        make_feed_line(5, 2, "", status="undated", increment_date=None),
    ]
    data_dir = write_inputs(
        tmp_path, user_order_log=staging_rows, user_order_log_inc=feed_rows
    )
    assert rows_of(
        get_order_states(*read_inputs(spark, data_dir, INCREMENTS, STAGING), "status")
    ) == [
        ("", None, None, "shipped"),
        ("", None, True, "undated"),
        ("", date(2021, 3, 2), False, "shipped"),
        ("twice", None, None, None),
        ("twice", None, None, "shipped"),
        ("twice", None, None, "shipped"),
        ("twice", date(2021, 3, 1), True, None),
    ]


def test_empty_feed_produces_no_versions(spark, tmp_path):
    data_dir = write_inputs(tmp_path, user_order_log=[make_order_line("a")])
    assert (
        rows_of(
            build_order_versions(*read_inputs(spark, data_dir, INCREMENTS, STAGING))
        )
        == []
    )
