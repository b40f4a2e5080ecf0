"""Item recommendations using alternating least squares (ALS) on purchase history.

The model follows Hu, Koren and Volinsky, "Collaborative filtering for implicit feedback datasets"
(ICDM 2008). MLlib's ALS gathers all buyers of an item in one task, so bestsellers cause skew. Here
each task solves one customer block using only the factors of its purchased items, and emits
fixed-size partial sums per item. Downstream tasks merge these and solve for the item factors.
"""

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    xxhash64,
)

from tallyhouse.models import factors
from tallyhouse.models.holdout import get_cutoff_date
from tallyhouse.plans.facts import get_purchases
from tallyhouse.sources.scratch import materialize

_ALS_ITERATIONS = 4


def recommend_items(
    f_sales: DataFrame,
    count: int = 10,
    held_back_days: int = 60,
    purchases_per_block: int = 100_000,
    items_per_block: int = 4096,
) -> DataFrame:
    """Return each customer's top ``count`` items, excluding those they purchased by the cutoff.

    A single model is fitted regardless of catalogue size; block sizes only bound per-task memory.
    """
    purchases = get_purchases(f_sales)
    # The collected set per customer is bounded by the catalogue size.
    customers = materialize(
        purchases.filter(
            col("order_date") <= get_cutoff_date(purchases, held_back_days)
        )
        .groupBy("customer_id")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    num_interactions = customers.agg(F.sum(size("item_ids"))).first()[0]
    if not num_interactions:
        return customers.selectExpr(
            "customer_id", "1 AS item_rank", "0L AS item_id", "0D AS score"
        )
    num_customer_blocks = ceil(num_interactions / purchases_per_block)
    customers = customers.withColumn(
        "block", _hash_bucket("customer_id", num_customer_blocks)
    )
    required_items = materialize(
        customers.selectExpr("block", "explode(item_ids) AS item_id").distinct()
    )
    item_factors = materialize(
        _init_item_factors(required_items.select("item_id").distinct())
    )
    num_item_blocks = ceil(item_factors.count() / items_per_block)

    def with_item_block(df: DataFrame) -> DataFrame:
        return df.withColumn("shelf", _hash_bucket("item_id", num_item_blocks))

    for _ in range(_ALS_ITERATIONS):
        partial_sums = _solve_customer_blocks(
            customers,
            required_items,
            with_item_block(item_factors),
            factors.item_sums,
            "item_id long, sums array<double>",
        )
        item_factors = materialize(
            _solve_item_factors(with_item_block(materialize(partial_sums)))
        )

    customer_schema = (
        "customer_id long, item_ids array<long>, block long, factors array<double>"
    )
    customer_factors = _solve_customer_blocks(
        customers,
        required_items,
        with_item_block(item_factors),
        lambda table: table,
        customer_schema,
    )
    customer_groups = customer_factors.withColumn(
        "shelf", _explode_buckets(num_item_blocks)
    ).groupBy("block", "shelf")
    item_groups = (
        with_item_block(item_factors)
        .withColumn("block", _explode_buckets(num_customer_blocks))
        .groupBy("block", "shelf")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "item_id")
    return (
        customer_groups.cogroup(item_groups)
        .applyInArrow(
            lambda customer_block, item_block: factors.select_top_items(
                customer_block, item_block, count
            ),
            "customer_id long, item_id long, score double",
        )
        .withColumn("item_rank", row_number().over(rank_window))
        .filter(col("item_rank") <= count)
        .select("customer_id", "item_rank", "item_id", "score")
    )


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return expr(f"explode(sequence(0L, {num_buckets - 1}L))")


def _init_item_factors(items: DataFrame) -> DataFrame:
    """Initialize factor vectors of roughly unit length, deterministically from the item id."""
    scale = sqrt(3 / factors.RANK) / 2**63
    values = (xxhash64("item_id", lit(i)) * scale for i in range(factors.RANK))
    return items.withColumn("factors", array(*values))


def _solve_customer_blocks(
    customers: DataFrame,
    required_items: DataFrame,
    item_factors: DataFrame,
    postprocess: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Solve each block's customer factors given the item factors, then apply ``postprocess``."""
    global_sums = _sum_arrays(
        item_factors.groupBy("shelf").applyInArrow(
            factors.total_terms, "sums array<double>"
        )
    )
    cogrouped = customers.groupBy("block").cogroup(
        required_items.join(item_factors, "item_id").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, items: postprocess(
            factors.solve_customers(block, items, global_sums)
        ),
        schema,
    )


def _solve_item_factors(partial_sums: DataFrame) -> DataFrame:
    global_sums = _sum_arrays(partial_sums.filter("item_id IS NULL"))

    def solve_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An item can have a row from every customer block, so merge incrementally to bound memory.
        sums: list[pa.Table] = []
        for batch in batches:
            batch_sums = pa.table({name: batch[name] for name in ("item_id", "sums")})
            sums = [
                factors.merge_partial_sums(
                    pa.concat_tables([*sums, factors.merge_partial_sums(batch_sums)])
                )
            ]
        yield from factors.solve_items(sums[0], global_sums).to_batches()

    item_blocks = partial_sums.filter("item_id IS NOT NULL").groupBy("shelf")
    return item_blocks.applyInArrow(solve_block, "item_id long, factors array<double>")


def _sum_arrays(df: DataFrame) -> np.ndarray:
    """Return the element-wise sum of the fixed-length arrays in the ``sums`` column."""
    totals = df.select(posexplode("sums")).groupBy("pos").sum("col").collect()
    return np.array([value for _, value in sorted(totals)])
