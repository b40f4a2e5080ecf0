"""Test that sketch estimates stay within their documented error bounds."""

import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.reports import queries, sketches
from tests.support import rows_of, run_duckdb


@pytest.fixture(params=["odd_shop", "larger_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return run_duckdb(data_dir, f"WITH {load_definition('purchases')} {query}")[1]


def is_within_tolerance(estimate: int, exact: int, share: float) -> bool:
    return abs(estimate - exact) <= max(2, share * exact) and (
        exact > 0 or estimate == 0
    )


def test_month_overlap_stays_within_tolerance_above_sketch_capacity(spark):
    facts_df = spark.range(2_000_000).selectExpr(
        "if(id < 1000000, 20210101, 20210201) AS date_id",
        "if(id < 1000000, id, id - 300000) AS customer_id",
        "1.00 AS payment_amount",
    )
    [(_, _, jan_count, feb_count, overlap_count)] = rows_of(
        sketches.month_overlap(facts_df)
    )
    assert is_within_tolerance(
        jan_count, 1_000_000, share=0.03
    ) and is_within_tolerance(feb_count, 1_000_000, share=0.03)
    assert abs(overlap_count - 300_000) <= 0.03 * 1_000_000
