"""Mix sources to target weights by thresholding a hash of the document id.

Each source's target consists of a number of full passes plus a remainder, which is filled by the
documents whose hash is below a threshold. The threshold is found with token histograms by source
and hash bucket, where each level refines only the bucket in which the budget is exhausted.
Documents are never sorted and each task pre-aggregates before the shuffle, so sources can be of
any size.

A document's hash is independent of the budget, so the mix for a smaller budget is a subset of the
mix for a larger one. A null source is treated as a regular source.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.selection import row_struct
from tallyhouse.llm.words import word_count
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import order_within_groups
from tallyhouse.sources.scratch import materialize

_HASH_BITS = 60
_BITS_PER_LEVEL = 12


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order with null last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    numbered = order_within_groups(
        materialize(sources), ["is_null", "source"]
    ).with_running_sums(n=lit(1))
    weight = lit([float(value) for value in cycle])[(col("n_so_far") - 1) % len(cycle)]
    return numbered.rows.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``docs`` (``doc_id``, ``source``) is sampled per budget.

    A budget is a multiple of the corpus size, allocated to sources by ``weights`` (``source``,
    ``weight``). Each source is capped at ``max_passes`` times its size, and the excess is
    redistributed. A source without a positive weight gets no allocation. Documents are never split,
    so each source's total is within half a document of its target. ``size`` defaults to the word
    count of ``text``; null counts as 0.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``budget``, ``target``, ``copies``
    and ``taken``. Within a source, rows with the same id (including null) are all counted and are
    sampled together. Empty input returns an empty DataFrame.
    """
    doc_sizes = _compute_sizes_and_hashes(docs, size, seed)
    rules = _build_sampling_rules(doc_sizes, weights, budgets, max_passes)
    plan = lookup(doc_sizes, rules, ["key"], "inner").withColumn(
        "copies", _copy_count()
    )
    return plan.selectExpr(
        "doc_id",
        "key.source AS source",
        "size",
        "source_size",
        "budget",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_passes: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns."""
    rules = _build_sampling_rules(
        _compute_sizes_and_hashes(docs, size, seed), weights, [budget], max_passes
    )
    rows = docs.select(row_struct(), _source_key(), _sampling_hash(seed))
    rows_with_rules = lookup(
        rows, rules.select("key", "passes", "threshold"), ["key"], "inner"
    )
    repeated = rows_with_rules.select(
        "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
    )
    return repeated.select("row.*")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _HASH_BITS).alias(
        "draw"
    )


def _copy_count() -> Column:
    return expr("passes + if(draw < threshold, 1, 0)")


def _compute_sizes_and_hashes(
    docs: DataFrame, size: Column | None, seed: int
) -> DataFrame:
    token_count = (
        word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    )
    return materialize(
        docs.select(
            "doc_id", _source_key(), token_count.alias("size"), _sampling_hash(seed)
        )
    )


def _build_sampling_rules(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_passes: float,
) -> DataFrame:
    """Compute the target, full ``passes`` and remainder ``threshold`` per source and budget."""
    totals = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize(
        totals.join(source_weights, "key", "left").withColumn(
            "cap", col("source_size") * max_passes
        )
    )
    tokens_per_weight = {
        float(budget): _solve_tokens_per_weight(sources, budget) for budget in budgets
    }
    budget_map = map_from_arrays(
        lit(list(tokens_per_weight)), lit(list(tokens_per_weight.values()))
    )
    targets = (
        sources.select("*", explode(budget_map).alias("budget", "level"))
        .withColumn(
            "target", expr("if(weight IS NULL, 0D, least(cap, level * weight))")
        )
        .withColumn(
            "passes", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
    )
    return _with_thresholds(
        targets.select("key", "budget", "source_size", "target", "passes"), doc_sizes
    )


def _solve_tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the water-filling level (tokens per unit of weight) that exhausts the budget.

    Returns infinity if the budget exceeds the combined caps.
    """
    level = 0.0
    while math.isfinite(level):
        is_capped = col("cap") <= col("weight") * level
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight").cast("double"))),
        ).first()
        next_level = (
            (budget * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        if next_level <= level * (1 + 1e-12):
            break
        level = next_level
    return level


def _with_thresholds(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add each target's ``threshold`` by refining its hash ``prefix`` until one document remains.

    That boundary document is included if at least half of it fits within the target.
    """
    unresolved = targets.selectExpr(
        "*", "0L AS prefix", "target - passes * source_size AS rest"
    )
    resolved = [
        unresolved.filter("rest <= 0").select(
            *targets.columns, lit(0).alias("threshold")
        )
    ]
    bucket_window = Window.partitionBy("key", "budget").orderBy("bucket")

    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        docs_with_prefix = doc_sizes.withColumn(
            "prefix", shiftright("draw", shift + _BITS_PER_LEVEL)
        )
        histogram = (
            lookup(
                docs_with_prefix.drop("doc_id"), unresolved, ["key", "prefix"], "inner"
            )
            .groupBy(
                *targets.columns, "rest", shiftright("draw", shift).alias("bucket")
            )
            .agg(
                *map(
                    expr,
                    ["sum(size) AS tokens", "min(draw) AS low", "max(draw) AS high"],
                )
            )
        )
        preceding_tokens = F.sum("tokens").over(bucket_window) - col("tokens")
        buckets = histogram.withColumn("rest", col("rest") - preceding_tokens)
        boundary = materialize(buckets.filter("0 < rest AND rest <= tokens"))
        threshold = expr("if(2 * rest >= tokens, low + 1, low) AS threshold")
        resolved.append(
            boundary.filter("low = high").select(*targets.columns, threshold)
        )
        unresolved = boundary.filter("low < high").selectExpr(
            *targets.columns, "bucket AS prefix", "rest"
        )
        if unresolved.isEmpty():
            break
    return materialize(reduce(DataFrame.unionByName, resolved).hint("rebalance"))
