"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Only hashes are shuffled for the full corpus. Texts are re-read only for duplicate hashes, and
map-side aggregation collapses copies before the shuffle, so large duplicate groups cause no skew.

``docs`` requires ``doc_id`` and ``text`` columns. Null text is treated as an empty string. A
non-null id always takes precedence over a null id. Empty input returns an empty result.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    sha2,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from tallyhouse.llm.selection import split_by_bitmap, row_struct
from tallyhouse.llm.words import text_or_empty
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]
Transform = Callable[[Column], Column]

_KEEP_AGGREGATE = {"smallest": F.min, "largest": F.max}
_KEEP_SORT_ORDER = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def unchanged(text: Column) -> Column:
    return text


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Transform = unchanged,
    keep: KeepStrategy = "smallest",
    hash_bits: int = 128,
) -> DataFrame:
    """Map each row to the document retained for its group of identical texts.

    Texts are compared byte for byte after ``normalize``. The content hash is the first
    ``hash_bits`` of their SHA-256; a shorter hash needs more comparisons but gives the same result.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Repeated input
    rows are returned and counted once per occurrence, each with the same result.
    """
    texts = docs.select("doc_id", "text")
    hashed = _compute_hashes(texts, normalize, hash_bits)
    duplicate_hashes = _find_duplicate_hashes(hashed)
    candidates, unique_docs = split_by_bitmap(
        hashed, _find_ids_by_hash(hashed, duplicate_hashes)
    )
    contents = _with_content_hash(
        split_by_bitmap(texts, candidates)[0], normalize, hash_bits
    )

    def aggregate_groups(df: DataFrame) -> DataFrame:
        keep_id = _KEEP_AGGREGATE[keep]("doc_id").alias("keep_id")
        return df.groupBy("hash", "content").agg(
            keep_id, count("*").alias("group_size")
        )

    groups = materialize(aggregate_groups(contents).drop("content"))
    collisions = _find_duplicate_hashes(groups)
    resolved = lookup(candidates, groups, ["hash"], "inner")
    if not collisions.isEmpty():
        # On a hash collision the hash doesn't identify the group, so join on the content too.
        colliding = lookup(contents, collisions, ["hash"], "left_semi")
        by_content = lookup(
            colliding, aggregate_groups(colliding), ["hash", "content"], "inner"
        )
        by_hash = lookup(resolved, collisions, ["hash"], "left_anti")
        resolved = by_hash.unionByName(by_content.drop("content"))

    singletons = unique_docs.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return resolved.unionByName(singletons).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Transform = unchanged,
    keep: KeepStrategy = "smallest",
    hash_bits: int = 128,
) -> DataFrame:
    """Return exactly one row per group of identical texts, preserving all columns.

    Repeated rows collapse to one. Ties on both id and text are broken by a hash of the full row.
    """
    hashed = _compute_hashes(docs, normalize, hash_bits)
    candidates, unique_docs = split_by_bitmap(
        docs, _find_ids_by_hash(hashed, _find_duplicate_hashes(hashed))
    )
    contents = _with_content_hash(candidates, normalize, hash_bits, row_struct())
    group_window = Window.partitionBy("hash", "content").orderBy(
        _KEEP_SORT_ORDER[keep]("doc_id"), xxhash64(to_json("row"))
    )
    deduplicated = contents.withColumn("place", row_number().over(group_window)).filter(
        "place = 1"
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def _with_content_hash(
    docs: DataFrame, normalize: Transform, hash_bits: int, *extra_cols: Column
) -> DataFrame:
    content = normalize(text_or_empty("text")).cast("binary")
    return (
        docs.select("doc_id", content.alias("content"), *extra_cols)
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("hash", unhex(substring("text_sha256", 1, hash_bits // 4)))
    )


def _compute_hashes(docs: DataFrame, normalize: Transform, hash_bits: int) -> DataFrame:
    return materialize(_with_content_hash(docs, normalize, hash_bits).drop("content"))


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy("hash").count().filter("count > 1").select("hash"))


def _find_ids_by_hash(hashed: DataFrame, hashes: DataFrame) -> DataFrame:
    return materialize(
        lookup(hashed.select("doc_id", "hash"), hashes, ["hash"], "left_semi")
    )
