"""Exact Jaccard self-join on word shingles, using a pigeonhole join of parity sketches.

1. *Prefilter.* Shuffle the densest blocks of each document's sketch once. Most documents share no
   block and are pruned. Identical sets are deduplicated to one representative.
2. *Group.* Count block frequencies for the remaining documents and keep the rarest blocks, which
   prunes documents that only share boilerplate. Sets that share a block go into the same group.
3. *Verify.* Split groups into bounded chunks and compare two chunks per task. Each task returns a
   spanning forest of its matches instead of all pairs. A large group is first compared with its
   own first chunk; sets connected in that pass aren't compared with each other again.

No step introduces false negatives: see :mod:`tallyhouse.llm.parity_sketch`. Shingles are compared
by 64-bit hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    pmod,
    row_number,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.parity_sketch import Sketcher, run_starts, shingle_set
from tallyhouse.llm.selection import prefilter_by_ids, split_by_bitmap, exclude_ids
from tallyhouse.llm.tasks import map_slices
from tallyhouse.llm.words import to_utf8_bytes
from tallyhouse.operators.components import connected_components, relabel
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

_GROUP_KEYS = ["band", "pivot"]
_SHINGLES_PER_CHUNK = 1 << 19


class _Candidates(NamedTuple):
    """Output of the prefilter and grouping steps, used as input to verification."""

    sketcher: Sketcher
    sketched: DataFrame
    copies: DataFrame
    sets: DataFrame
    members: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_chunk: int = 512,
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) into connected components of near-duplicates.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    For every row, returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its
    connected component.

    Text that is null or has no words has no shingles and no matches. Rows that share an id are
    treated as one document, which can match on any of its texts. A row with a null id has no
    matches and a null component. Empty input returns an empty DataFrame.
    """
    candidates = _generate_candidates(docs, shingle_words, threshold)
    edges = _find_spanning_edges(candidates, sets_per_chunk)
    labels = connected_components(
        edges.union(candidates.copies.select("doc_id", "original"))
    )
    min_ids = materialize(labels.groupBy("label").agg(F.min("node").alias("smallest")))
    components = lookup(labels, min_ids, ["label"]).selectExpr(
        "node AS doc_id", "smallest"
    )
    return lookup(
        candidates.sketched.select("doc_id", "n_shingles"), components, ["doc_id"]
    ).selectExpr("doc_id", "n_shingles", "coalesce(smallest, doc_id) AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows whose id is null or the minimum of its component, preserving all columns."""
    components = find_near_duplicates(docs, shingle_words, threshold)
    return exclude_ids(
        docs, materialize(components.filter("doc_id != component_id").select("doc_id"))
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_chunk: int = 512,
) -> tuple[DataFrame, DataFrame]:
    """Find the individual matching pairs, for when connected components aren't enough.

    Returns pairs ``(a, b, similarity)`` with ``a < b``, and duplicates ``(doc_id, original)``.
    A duplicate has the same shingle set as a document with a smaller id, and only that original
    appears in pairs. A large cluster of near-duplicates can produce a quadratic number of pairs.
    """
    candidates = _generate_candidates(docs, shingle_words, threshold)
    chunked = _assign_chunks(candidates.members, _GROUP_KEYS, sets_per_chunk)
    pairs = _compare_tiles(
        candidates,
        _replicate_to_tiles(chunked, "sequence(0L, chunks - 1)"),
        spanning=False,
    )
    duplicates = candidates.copies.select("doc_id", "original").distinct()
    for id_col in ("a", "b"):
        pairs = lookup(
            pairs, duplicates.selectExpr(f"doc_id AS {id_col}"), [id_col], "left_anti"
        )
    return pairs.filter("a < b").select("a", "b", "similarity").distinct(), duplicates


def _generate_candidates(
    docs: DataFrame, shingle_words: int, threshold: float
) -> _Candidates:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sketcher = Sketcher(Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    sketches = materialize(
        map_slices(
            texts,
            partial(_sketch_documents, sketcher, shingle_words),
            "doc_id long, n_shingles long, fingerprint binary, keys array<long>, matched boolean",
        )
    )
    duplicates = _find_identical_sets(sketches)
    originals = sketches.join(duplicates, ["doc_id", "fingerprint"], "left_anti")
    candidate_docs = originals.join(
        _prefilter_candidates(sketches), "doc_id", "left_semi"
    )
    sets = materialize(
        map_slices(
            prefilter_by_ids(texts, candidate_docs).filter("doc_id IS NOT NULL"),
            lambda rows: (
                (doc_id, shingle_set(text, shingle_words).tobytes())
                for doc_id, text in set(rows)
            ),
            "doc_id long, shingles binary",
        ).filter("length(shingles) > 0")
    )
    return _Candidates(
        sketcher, sketches, duplicates, sets, _build_candidate_groups(sets, sketcher)
    )


def _sketch_documents(
    sketcher: Sketcher, width: int, rows: list[tuple]
) -> Iterator[tuple]:
    """Compute sketches for a batch of documents.

    A key that repeats within the batch marks its documents as ``matched`` and is emitted only
    once, so that a large group of duplicates doesn't cause reducer skew.
    """
    doc_summaries, prefixes = [], []
    for doc_id, text in rows:
        shingles = shingle_set(text, width)
        size = len(shingles)
        doc_summaries.append((doc_id, size, xxh3_128_digest(shingles.tobytes())))
        prefix = [
            sketcher.blocks(shingles, band)[: sketcher.prefix_length(size, band)]
            for band in sketcher.bands(size)
        ]
        prefixes.append(np.concatenate([np.empty(0, np.int64), *prefix]))

    keys = np.concatenate(prefixes)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    is_first = np.empty_like(starts)
    is_unique = np.empty_like(starts)
    is_first[order], is_unique[order] = starts, starts & np.roll(starts, -1)
    end = 0
    for summary, prefix in zip(doc_summaries, prefixes):
        doc_slice = slice(end, end := end + len(prefix))
        yield *summary, prefix[is_first[doc_slice]], not is_unique[doc_slice].all()


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's ``doc_id`` to ``original``, the minimum id with the same shingle set."""
    fingerprints = sketches.filter("n_shingles > 0").select("doc_id", "fingerprint")
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), count("doc_id").alias("copies")
    )
    duplicate_groups = materialize(originals.filter("copies > 1").drop("copies"))
    duplicates = lookup(
        fingerprints, duplicate_groups, ["fingerprint"], "inner"
    ).filter("doc_id != original")
    return materialize(duplicates.select("doc_id", "fingerprint", "original"))


def _prefilter_candidates(sketches: DataFrame) -> DataFrame:
    """Return the ids of documents that share one of their densest blocks with another document."""
    keys = sketches.select("doc_id", explode("keys").alias("key"))
    key_counts = keys.withColumn("holders", count("*").over(Window.partitionBy("key")))
    matched = sketches.filter("matched").select("doc_id")
    return key_counts.filter("holders > 1").select("doc_id").union(matched).distinct()


def _build_candidate_groups(sets: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return ``(band, pivot, doc_id)`` such that any two matching sets share a band and pivot."""

    def generate_blocks(rows: list[tuple]) -> Iterator[tuple]:
        for doc_id, packed in rows:
            shingles = np.frombuffer(packed, np.uint64)
            for band in sketcher.bands(len(shingles)):
                keys = sketcher.blocks(shingles, band)
                yield doc_id, band, len(keys) - sketcher.prefix_length(
                    len(shingles), band
                ), keys

    blocks = materialize(
        map_slices(
            sets, generate_blocks, "doc_id long, band int, spare int, keys array<long>"
        )
    ).select("doc_id", "band", "spare", explode("keys").alias("key"))
    buckets = blocks.groupBy("key").agg(
        count("*").alias("holders"), F.min("doc_id").alias("pivot")
    )
    shared_blocks = lookup(
        blocks, materialize(buckets.filter("holders > 1")), ["key"], "inner"
    )
    frequency_window = Window.partitionBy("band", "doc_id").orderBy(
        desc("holders"), "key"
    )
    members = materialize(
        shared_blocks.withColumn("place", row_number().over(frequency_window))
        .filter("place > spare")
        .select(*_GROUP_KEYS, "doc_id")
        .distinct()
    )
    # Near-duplicates share many buckets. Pointer jumping on pivots merges them into about one group.
    parents = members.groupBy("band", "doc_id").agg(F.min("pivot").alias("parent"))
    pivot_mapping = materialize(
        parents.filter("parent != doc_id").withColumnRenamed("doc_id", "pivot")
    )
    remapped = lookup(members, pivot_mapping, _GROUP_KEYS).withColumn(
        "pivot", coalesce("parent", "pivot")
    )
    return materialize(remapped.drop("parent").distinct())


def _find_spanning_edges(candidates: _Candidates, sets_per_chunk: int) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of matches within the groups."""
    chunked = _assign_chunks(candidates.members, _GROUP_KEYS, sets_per_chunk)
    edges = _compare_tiles(
        candidates,
        _replicate_to_tiles(chunked, "sequence(0L, if(chunk = 0, chunks - 1, 0))"),
    )
    remaining = chunked.filter("chunk > 0").selectExpr(
        *_GROUP_KEYS, "doc_id", "doc_id AS label"
    )
    if remaining.isEmpty():
        return edges

    remaining = materialize(relabel(remaining, "label", connected_components(edges)))
    component_sizes = remaining.groupBy(*_GROUP_KEYS, "label").count()
    largest_components = component_sizes.groupBy(*_GROUP_KEYS).agg(
        expr("max_by(label, (count, label)) AS core")
    )
    core_membership = lookup(
        remaining, materialize(largest_components), _GROUP_KEYS
    ).selectExpr(*_GROUP_KEYS, "doc_id", "label = core AS in_core")
    # Chunks outside the core (the group's largest component) are numbered from -1 downwards and
    # compared with all chunks. Core chunks are already connected, so they skip each other.
    chunked = _assign_chunks(
        materialize(core_membership), [*_GROUP_KEYS, "in_core"], sets_per_chunk
    ).withColumn("chunk", expr("if(in_core, chunk, -1 - chunk)"))
    chunk_bounds = chunked.groupBy(*_GROUP_KEYS).agg(
        F.min("chunk").alias("first"), F.max("chunk").alias("last")
    )
    unresolved = lookup(
        chunked, materialize(chunk_bounds.filter("first < 0")), _GROUP_KEYS, "inner"
    )
    return edges.union(
        _compare_tiles(
            candidates,
            _replicate_to_tiles(unresolved, "sequence(first, if(in_core, -1, last))"),
        )
    )


def _assign_chunks(
    members: DataFrame, group_keys: list[str], sets_per_chunk: int
) -> DataFrame:
    """Hash-partition each group into ``chunks`` chunks, bounded by set and shingle count."""
    capacity = f"greatest(1, least({sets_per_chunk}, shiftright({_SHINGLES_PER_CHUNK}L, band)))"
    chunk_counts = members.groupBy(*group_keys).agg(
        expr(f"ceil(count(*) / {capacity}) AS chunks")
    )
    return (
        lookup(members, materialize(chunk_counts.filter("chunks > 1")), group_keys)
        .fillna({"chunks": 1})
        .withColumn("chunk", pmod(xxhash64("doc_id", *group_keys), "chunks"))
    )


def _replicate_to_tiles(chunked: DataFrame, other_chunks_expr: str) -> DataFrame:
    """Replicate each member to one tile (``low``, ``high``) per chunk in ``other_chunks_expr``."""
    return chunked.selectExpr("*", f"explode({other_chunks_expr}) AS other").selectExpr(
        *_GROUP_KEYS,
        "least(chunk, other) AS low",
        "greatest(chunk, other) AS high",
        "chunk",
        "doc_id",
    )


def _compare_tiles(
    candidates: _Candidates, tiles: DataFrame, spanning: bool = True
) -> DataFrame:
    """Compare each tile's two chunks, and return the matches or a ``spanning`` forest of them."""
    sketcher = candidates.sketcher

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        chunks = tile["chunk"].to_numpy()
        pair_mask = np.outer(
            chunks == tile["low"][0].as_py(), chunks == tile["high"][0].as_py()
        )
        shingles = [
            np.frombuffer(packed.as_buffer(), np.uint64) for packed in tile["shingles"]
        ]
        similarity = sketcher.links(shingles, np.triu(pair_mask | pair_mask.T, 1))
        left, right = np.nonzero(similarity)
        if spanning:
            roots = ids[_find_component_roots(len(ids), left, right)]
            return pa.table({"a": roots, "b": ids}).filter(roots != ids)
        return pa.table(
            {"a": ids[left], "b": ids[right], "similarity": similarity[left, right]}
        )

    required_sets, _ = split_by_bitmap(candidates.sets, tiles)
    # The join and the deduplication share a single shuffle of the sets.
    tiles_with_sets = tiles.join(
        required_sets.repartition("doc_id").distinct(), "doc_id"
    )
    schema = "a long, b long" if spanning else "a long, b long, similarity double"
    return materialize(
        tiles_with_sets.groupBy(*_GROUP_KEYS, "low", "high").applyInArrow(
            compare_tile, schema
        )
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component, for a small graph."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[roots_differ]], roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
