"""Test that the generic operators return correct results and distribute hot keys across tasks."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.copies import replicate_rows
from tallyhouse.operators.gaps import fill_gaps
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import order_within_groups
from tallyhouse.operators.surrogate_keys import with_surrogate_keys, with_row_number
from tallyhouse.session import settings
from tests.support import get_final_plan, largest_task_share, rows_of

ROW_COUNT = 48_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame where half of the rows have key 0 and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 997 END"
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id", f"{key_expr} AS key", "id % 7 AS value"
    )


@pytest.fixture
def names(spark) -> DataFrame:
    return spark.range(0, 900, 3).selectExpr("id AS key", "'name ' || id AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(skewed, names, as_if_large, how):
    assert rows_of(lookup(skewed, names, ["key"], how)) == rows_of(
        skewed.join(names, "key", how)
    )


def test_lookup_distributes_duplicate_hot_key_rows_across_tasks(
    skewed, names, as_if_large
):
    duplicates_df = skewed.select("key")
    assert largest_task_share(duplicates_df.join(names, "key", "left")) > 0.5
    assert largest_task_share(lookup(duplicates_df, names, ["key"])) < 0.3
    assert "Broadcast" not in get_final_plan(lookup(duplicates_df, names, ["key"]))


def test_lookup_avoids_shuffle_for_small_table(skewed, names):
    assert "hashpartitioning" not in get_final_plan(lookup(skewed, names, ["key"]))


def test_lookup_above_broadcast_threshold_uses_shuffled_hash_join_if_partitions_fit(
    skewed, names
):
    for threshold, strategy in (("4k", "ShuffledHashJoin"), ("100b", "SortMergeJoin")):
        with settings(
            skewed.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert strategy in get_final_plan(lookup(skewed, names, ["key"]))


@pytest.mark.parametrize("group", [[], ["key"]])
def test_order_within_groups_matches_window_functions(skewed, as_if_large, group):
    result_df = (
        order_within_groups(skewed, ["value", "id"], group)
        .with_neighbours("id")
        .with_running_sums(sum=col("value"))
        .rows
    )
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy("value", "id")
    expected_df = skewed.select(
        "id",
        lag("id").over(ordered_window),
        lead("id").over(ordered_window),
        F.sum("value").over(ordered_window),
        F.sum("value").over(group_window),
    )
    actual_df = result_df.selectExpr(
        "id", "previous.id AS a", "next.id AS b", "sum_so_far", "sum_total"
    )
    assert rows_of(actual_df) == rows_of(expected_df)
    assert largest_task_share(result_df.filter("sum_so_far >= 0")) < 0.2


def test_surrogate_keys_are_unique_and_above_existing_max(spark, skewed):
    keyed_df = with_surrogate_keys(
        skewed.drop("id"), stored=spark.range(2**40, 2**40 + 5)
    )
    ids = [row[0] for row in rows_of(keyed_df, "id")]
    assert len(set(ids)) == ROW_COUNT
    assert min(ids) == 2**40 + 5


def test_surrogate_keys_start_at_one_for_empty_table(spark):
    keyed_df = with_surrogate_keys(
        spark.range(3, numPartitions=1), stored=spark.range(0)
    )
    assert rows_of(keyed_df) == [(1,), (2,), (3,)]


def test_row_numbers_follow_the_sort_order_without_gaps(skewed, as_if_large):
    numbered_df = with_row_number(skewed.orderBy(desc("id")), "place")
    assert rows_of(numbered_df, "place", "id") == [
        (n, ROW_COUNT - n) for n in range(1, ROW_COUNT + 1)
    ]


def test_replicate_rows_distributes_large_counts_across_tasks(spark, as_if_large):
    counts_df = spark.sql(
        "VALUES ('hot', 20001), ('even', 200), ('one', 1), ('no', 0) AS t(name, n)"
    )
    replicated_df = replicate_rows(counts_df, col("n"), portion=100)
    assert rows_of(replicated_df.groupBy("name").count()) == [
        ("even", 200),
        ("hot", 20001),
        ("one", 1),
    ]
    assert largest_task_share(replicated_df) < 0.25


def test_gaps_are_filled_within_each_group(spark):
    totals_df = spark.sql(
        "VALUES ('a', 1, 5), ('a', 7, 6), ('b', 9, 7) AS t(name, week, sales)"
    )
    assert rows_of(
        fill_gaps(totals_df, "week", step=2, group=["name"], until=lit(9))
    ) == [
        ("a", 1, 5),
        ("a", 3, 0),
        ("a", 5, 0),
        ("a", 7, 6),
        ("a", 9, 0),
        ("b", 9, 7),
    ]


def test_connected_components_handles_long_chains_and_large_star_graph(spark):
    ordered_chain = list(range(300))
    shuffled_chain = Random(1).sample(range(-500, -200), 300)
    star_nodes = list(range(1000, 3000))
    edges = [
        *zip(ordered_chain, ordered_chain[1:]),
        *zip(shuffled_chain, shuffled_chain[1:]),
        *((star_nodes[-1], node) for node in star_nodes),
        (5000, 5000),
    ]
    labels_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )

    components: dict[int, set[int]] = {}
    for node, label in rows_of(labels_df, "node", "label"):
        components.setdefault(label, set()).add(node)
    assert sorted(components.values(), key=min) == [
        set(shuffled_chain),
        set(ordered_chain),
        set(star_nodes),
    ]
    assert all(label in nodes for label, nodes in components.items())
