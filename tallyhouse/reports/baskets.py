"""Frequent itemset mining over customers' same-day purchases.

Itemsets are counted level by level using Apriori (Agrawal and Srikant, "Fast algorithms for mining
association rules", VLDB 1994). Spark's FP-growth cannot limit itemset size, so the very large
baskets of a shared account would make it enumerate exponentially many itemsets.

Each intermediate candidate row holds an itemset prefix (``items``), the basket items that sort
after that prefix (``rest``), and the number of identical baskets (``copies``).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    monotonically_increasing_id,
    product,
    size,
    sort_array,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.plans.facts import get_purchases
from tallyhouse.sources.scratch import materialize

_LARGE_BASKET_THRESHOLD = 32
_EMPTY_ITEMS_EXPR = "CAST(array() AS array<bigint>) AS items"


def frequent_item_sets(
    f_sales: DataFrame, max_size: int = 4, min_baskets: int = 5, one_in: int = 1000
) -> DataFrame:
    """Return all frequent itemsets of 2 to ``max_size`` items, with exact counts.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets and in at least
    ``1 / one_in`` of all baskets. A basket is the distinct items that a customer purchased on one
    day, so its size is bounded by the item catalogue. ``lift`` is the ratio of an itemset's support
    to the support expected if its items were bought independently.
    """
    baskets = materialize(
        get_purchases(f_sales)
        .groupBy("customer_id", "date_id")
        .agg(sort_array(collect_set("item_id")).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("copies"))
        .withColumn("basket", monotonically_increasing_id())
    )
    total_baskets = _count_baskets(baskets)
    min_support = max(min_baskets, -(-total_baskets // one_in))

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return materialize(counts.filter(col("basket_count") >= min_support))

    frequent_items = filter_frequent(
        _count_itemset_extensions(baskets.selectExpr(_EMPTY_ITEMS_EXPR, "*"))
    )
    candidates = materialize(_drop_infrequent_items(baskets, frequent_items))
    levels = [filter_frequent(_count_pairs(candidates, min_support))]
    for _ in range(2, max_size):
        candidates = _prune_candidate_items(_extend_itemsets(candidates), levels[-1])
        levels.append(
            filter_frequent(_count_itemset_extensions(_extend_itemsets(candidates)))
        )
    return _with_lift(
        reduce(DataFrame.unionByName, levels), frequent_items, total_baskets
    )


def _count_baskets(baskets: DataFrame) -> int:
    return baskets.agg(F.sum("copies")).first()[0] or 0


def _drop_infrequent_items(baskets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    basket_items = baskets.filter("size(rest) > 1").selectExpr(
        "basket", "copies", "explode(rest) AS item"
    )
    return (
        lookup(basket_items, frequent_items.select("item"), ["item"], "left_semi")
        .groupBy("basket", "copies")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .selectExpr(_EMPTY_ITEMS_EXPR, "rest", "copies")
    )


def _count_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Count all item pairs that can reach ``min_support``.

    There are usually too few large baskets to make a pair frequent on their own. In that case,
    skip enumerating all their pairs and count only those with enough support in the small baskets
    to still reach the threshold.
    """
    is_large = size("rest") > _LARGE_BASKET_THRESHOLD
    small_counts = _count_itemset_extensions(
        _extend_itemsets(baskets.filter(~is_large))
    )
    large_candidates = _extend_itemsets(baskets.filter(is_large))
    min_small_support = min_support - _count_baskets(baskets.filter(is_large))
    if min_small_support > 0:
        small_counts = materialize(
            small_counts.filter(col("basket_count") >= min_small_support)
        )
        large_candidates = _prune_candidate_items(large_candidates, small_counts)
    pair_counts = small_counts.unionByName(_count_itemset_extensions(large_candidates))
    return pair_counts.groupBy("items", "item").agg(
        F.sum("basket_count").alias("basket_count")
    )


def _count_itemset_extensions(candidates: DataFrame) -> DataFrame:
    """Count the baskets containing the ``items`` prefix plus each ``item`` in ``rest``."""
    return (
        candidates.selectExpr("items", "explode(rest) AS item", "copies")
        .groupBy("items", "item")
        .agg(F.sum("copies").alias("basket_count"))
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Generate every one-item extension of the ``items`` prefix from ``rest``."""
    return (
        candidates.filter("size(rest) > 1")
        .selectExpr("*", "posexplode(rest) AS (position, item)")
        .selectExpr(
            "items || array(item) AS items",
            "slice(rest, position + 2, size(rest)) AS rest",
            "copies",
        )
    )


def _prune_candidate_items(candidates: DataFrame, extensions: DataFrame) -> DataFrame:
    """Filter ``rest`` to the items that ``extensions`` lists for the same ``items`` prefix.

    Pruning is lossless because extending the prefix with any other item cannot be frequent.
    """
    allowed_items = extensions.groupBy("items").agg(
        collect_list("item").alias("partners")
    )
    return lookup(candidates, allowed_items, ["items"], "inner").selectExpr(
        "items", "array_intersect(rest, partners) AS rest", "copies"
    )


def _with_lift(
    itemsets: DataFrame, frequent_items: DataFrame, total_baskets: int
) -> DataFrame:
    supports = frequent_items.select(
        "item", (col("basket_count") / total_baskets).alias("share")
    )
    return (
        itemsets.selectExpr("items || array(item) AS items", "basket_count")
        .withColumn("item", explode("items"))
        .join(supports, "item")
        .groupBy("items", "basket_count")
        .agg(product("share").alias("share_if_independent"))
        .selectExpr(
            "array_join(items, ',') AS item_set",
            "size(items) AS set_size",
            "basket_count",
            f"basket_count / {total_baskets} / share_if_independent AS lift",
        )
    )
