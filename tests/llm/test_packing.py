"""Test that sequence packing preserves all tokens, respects capacity and keeps padding low."""

from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import lit

from tallyhouse.llm.packing import pack_best_fit, pack_documents, training_costs
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, split_words

COSTS = training_costs([32, 64, 128], overhead=4, attention_span=1024)


def packed_bin_capacities(sizes: list[int], costs: dict) -> list[int]:
    return sorted(
        {
            placement[0]: placement[2]
            for placement in pack_best_fit(sorted(sizes), costs)
        }.values()
    )


def test_packs_every_token_exactly_once(spark):
    rng = Random(9)
    lengths = [128, 129, 256, 20_000, *(rng.randint(1, 90) for _ in range(600))]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *("w " * n for n in lengths)]),
        *[(None, "w " * 130)] * 300,
    ]
    chunks = pack_documents(
        make_documents_df(spark, rows), COSTS, pieces_per_shard=400
    ).collect()

    sizes = [(doc_id, len(split_words(text))) for doc_id, text in rows]
    assert Counter(chunk[:3] for chunk in chunks) == Counter(
        (doc_id, start, min(size - start, 128))
        for doc_id, size in sizes
        for start in range(0, size or 1, 128)
    )
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append(chunk)
    assert {chunk.n_tokens for chunk in sequences.pop(None)} == {0}
    for sequence in sequences.values():
        positions = [
            n
            for chunk in sequence
            for n in range(chunk.offset, chunk.offset + chunk.n_tokens)
        ]
        assert sorted(positions) == list(range(sequence[0].filled))
        assert {chunk.capacity for chunk in sequence} == {
            min(n for n in COSTS if n >= len(positions))
        }
    total_capacity = sum(sequence[0].capacity for sequence in sequences.values())
    assert sum(size for _, size in sizes) > 0.98 * total_capacity


def test_duplicate_rows_are_distributed_across_shards(spark):
    docs_df = spark.range(4000).selectExpr("7L AS doc_id")
    chunks = pack_documents(docs_df, COSTS, size=lit(5), pieces_per_shard=500).collect()
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 600


def test_assigns_each_chunk_to_best_fit_sequence():
    sequence_ids = [placement[0] for placement in pack_best_fit([3, 4, 6, 7], {10: 1})]
    assert sequence_ids == [0, 1, 1, 0]


def test_new_sequence_uses_capacity_with_lowest_cost_per_token():
    assert packed_bin_capacities([40] * 6, COSTS) == [128, 128]
    assert packed_bin_capacities([32] * 4, COSTS) == [64, 64]
    assert packed_bin_capacities([32] * 4, {32: 1, 64: 5, 128: 9}) == [32] * 4


def test_sequence_is_downsized_to_fit_contents():
    assert packed_bin_capacities([3, 3, 3, 7, 7, 8], {8: 8, 12: 9}) == [12, 12, 12]
    assert packed_bin_capacities([4, 8, 8], {8: 8, 12: 9}) == [8, 12]
