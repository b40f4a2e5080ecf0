"""Test graph-based nearest neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import neighbours, queries
from tests.llm.support import with_conflicting_columns, write_tables
from tests.support import rows_of


def make_vector_table(rows: list[tuple]) -> pa.Table:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return with_conflicting_columns(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    )


def brute_force_neighbours(rows: list[tuple]) -> list[tuple]:
    results = []
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        candidates = [
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        ]
        scores = np.cumsum(
            np.array([vector for _, vector in candidates]) * query, axis=1
        )[:, -1]
        top_k = sorted(zip(-scores, (vec_id for vec_id, _ in candidates)))[:20]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48)) * rng.lognormal(0, 0.3, size=(6000, 1))
    vectors[::6] = vectors[0]
    vectors[1::6] = vectors[1] + 0.01 * rng.normal(size=(1000, 48))
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    vectors_df = spark.createDataFrame(make_vector_table(rows))

    monkeypatch.setattr(neighbours, "_NODES_PER_BLOCK", 700)
    index = neighbours.build_index(vectors_df, k=20, nodes_per_shard=3000)
    actual = rows_of(
        index.search(vectors_df.filter("vec_id % 20 = 0")),
        "query_id",
        "vec_id",
        "score",
    )
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(rows)
    }
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_recall_with_many_tight_disconnected_clusters(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(250, 64)).repeat(32, axis=0)
    vectors += 0.2 * rng.normal(size=vectors.shape)
    vectors = vectors.astype(np.float32).astype(float)
    data_dir = write_tables(
        tmp_path, embeddings=make_vector_table(list(enumerate(vectors.tolist())))
    )

    actual = np.array(
        rows_of(queries.nearest_neighbours(spark, data_dir), "query_id", "vec_id")
    )
    scores = vectors[::20] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    is_top_k = scores >= np.sort(scores)[:, -20, None]
    assert is_top_k[actual[:, 0] // 20, actual[:, 1]].sum() >= 0.95 * is_top_k.sum()


def test_ties_between_distinct_vectors_are_broken_by_id(spark, tmp_path):
    rows = [(n, [1.0, float(n)]) for n in range(100)]
    data_dir = write_tables(tmp_path, embeddings=make_vector_table(rows))
    assert rows_of(
        queries.nearest_neighbours(spark, data_dir)
    ) == brute_force_neighbours(rows)


def test_query_blocks_limit_graph_replication_and_preserve_results(spark, monkeypatch):
    assert (
        neighbours.choose_query_block_count(queries=2**20, shards=1280, tasks=2000)
        == 64
    )
    assert neighbours.choose_query_block_count(queries=2048, shards=2, tasks=2000) == 4

    rows = list(enumerate(np.random.default_rng(2).normal(size=(400, 8)).tolist()))
    vectors_df = spark.createDataFrame(make_vector_table(rows))
    index = neighbours.build_index(
        vectors_df, k=5, max_iterations=1, nodes_per_shard=200
    )
    baseline = rows_of(index.search(vectors_df, beam=8))
    monkeypatch.setattr(neighbours, "_MOST_QUERIES_PER_BLOCK", 50)
    assert rows_of(index.search(vectors_df, beam=8)) == baseline


def test_small_table_search_is_exact_and_ignores_invalid_rows(spark, tmp_path):
    valid_rows = [(n, [float(n % 3), 1.0, -float(n % 7)]) for n in range(-20, 45)]
    valid_rows += [(100, [1.0, 2.0]), (101, [2.0**100, -1.0])]
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [nan, 1.0, 1.0],
        [-inf, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:3],
        *((200 + 20 * n, v) for n, v in enumerate(invalid_vectors)),
    ]
    data_dir = write_tables(
        tmp_path, embeddings=make_vector_table([*rows, (None, [9.0, 9.0, 9.0])])
    )
    assert rows_of(
        queries.nearest_neighbours(spark, data_dir)
    ) == brute_force_neighbours(valid_rows)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_empty_result_without_candidates(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, embeddings=make_vector_table(rows))
    assert rows_of(queries.nearest_neighbours(spark, data_dir)) == []
