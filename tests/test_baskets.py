"""Tests for frequent itemset mining with very large baskets, such as those of a shared account."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tallyhouse.reports.baskets import frequent_item_sets
from tallyhouse.tables import F_SALES
from tests.support import make_fact, make_df, rows_of


@pytest.mark.parametrize("large_baskets", [3, 6])
def test_counts_are_exact_with_large_baskets_below_and_above_min_support(
    spark, large_baskets
):
    rng = Random(large_baskets)
    baskets = [rng.sample(range(12), rng.randint(1, 5)) for _ in range(60)]
    baskets += [rng.sample(range(40), 35) for _ in range(large_baskets)]
    baskets += [[item_id] for item_id in range(40)] * 5
    facts = [
        make_fact(20210301, customer_id, item_id=item_id)
        for customer_id, basket in enumerate(baskets)
        for item_id in basket
    ]
    support_counts = Counter(
        ",".join(map(str, item_set))
        for basket in baskets
        for size in (2, 3, 4)
        for item_set in combinations(sorted(basket), size)
    )

    actual = rows_of(
        frequent_item_sets(make_df(spark, F_SALES, facts)), "item_set", "basket_count"
    )
    assert actual == sorted(entry for entry in support_counts.items() if entry[1] >= 5)
