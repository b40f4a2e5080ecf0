"""Test that the parity-sketch join finds the same clusters as an all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.jaccard_join import find_near_duplicates, find_similar_pairs
from tallyhouse.llm.parity_sketch import Sketcher
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_document_table,
    make_documents_df,
    prose,
    split_words,
    write_tables,
)
from tests.support import rows_of, sort_rows


def make_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[n : n + shingle_size]) for n in starts)


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        (doc_id, make_shingles(text, shingle_size)) for doc_id, text in rows
    ]
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        overlap = len(a & b)
        if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            low, high = sorted([component[id_a], component[id_b]])
            component = {
                key: low if label == high else label for key, label in component.items()
            }
    return sort_rows(
        (doc_id, len(shingles), component[doc_id]) for doc_id, shingles in shingle_sets
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.getrandbits(30)}"
    return " ".join(words)


def make_corpus() -> list[tuple]:
    rng = Random(4)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One Two", "one  two", "one two three"]
    for length in (5, 12, 30, 64, 70, 130, 260, 600, 30_000):
        base = prose(rng, length)
        texts += [apply_random_edits(rng, base, length * n // 150) for n in range(5)]
        texts += [" ".join(base.split()[: length * n // 100]) for n in (79, 82, 86, 88)]
    cluster_base = prose(rng, 120)
    shared_prefix = prose(rng, 70)
    edit_chain = [prose(rng, 100)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(150)
    ]
    texts += [f"{shared_prefix} {prose(rng, rng.randint(3, 40))}" for _ in range(60)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    # With 4-word shingles, Jaccard similarity is exactly 85% for the "p" pair, just below for "q".
    for letter, lengths in (("p", (20, 23)), ("q", (19, 22))):
        texts += [" ".join(f"{letter}{n}" for n in range(length)) for length in lengths]
    texts += edit_chain
    rng.shuffle(texts)
    duplicate = prose(rng, 50)
    return [
        *enumerate(texts),
        (-5, duplicate),
        (-5, duplicate),
        (None, duplicate),
        (2**62, duplicate + " end"),
    ]


def test_query_matches_brute_force(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=make_document_table(make_corpus()))
    assert rows_of(
        queries.near_duplicate_classes(spark, data_dir)
    ) == brute_force_clusters(make_corpus(), 4, 85)


def test_finds_matches_across_chunks_of_large_group(spark):
    clusters_df = find_near_duplicates(
        make_documents_df(spark, make_corpus()), sets_per_chunk=6
    )
    assert rows_of(clusters_df) == brute_force_clusters(make_corpus(), 5, 80)


def test_finds_all_similar_pairs_of_distinct_sets_with_saturated_bitmap(
    spark, monkeypatch
):
    rows = sorted(
        row for row in set(make_corpus()) if row[0] is not None and split_words(row[1])
    )
    canonical_ids, expected_duplicates = {}, []
    for doc_id, text in rows:
        if (
            canonical_id := canonical_ids.setdefault(make_shingles(text, 5), doc_id)
        ) != doc_id:
            expected_duplicates.append((doc_id, canonical_id))

    monkeypatch.setattr("tallyhouse.llm.selection._BITMAP_WORDS", 1)
    pairs_df, duplicates_df = find_similar_pairs(
        make_documents_df(spark, make_corpus()), sets_per_chunk=40
    )
    assert rows_of(duplicates_df) == expected_duplicates
    assert rows_of(pairs_df) == [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
    ]


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_share_a_prefix_block(percent):
    sketcher = Sketcher(Fraction(percent, 100))
    rng = np.random.default_rng(percent)

    def get_prefix_keys(shingles: np.ndarray) -> set:
        size = len(shingles)
        return {
            key
            for band in sketcher.bands(size)
            for key in sketcher.blocks(shingles, band)[
                : sketcher.prefix_length(size, band)
            ]
        }

    for union_size in [*range(1, 140)] * 5:
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        diff_size = union_size * (100 - percent) // 100
        num_left_only = rng.integers(diff_size + 1)
        left = shingles[: union_size - diff_size + num_left_only]
        right = shingles[num_left_only:]
        assert get_prefix_keys(left) & get_prefix_keys(right)
        assert sketcher.links([left, right], np.array([[False, True], [False, False]]))[
            0, 1
        ]
