"""Approximate nearest neighbours by inner product: NN-descent graphs and greedy search.

NN-descent (Dong, Charikar and Li, 2011) starts from random edges. In each iteration Spark collects
every node's neighbours, joins them to their vectors, scores them pairwise (the local join) and
keeps the top edges. Nodes are processed in blocks, so that a vector is shuffled once per block
rather than once per edge.

The vectors are hash-partitioned into shards with one graph each. A shard fits in one task, where a
block of queries searches it without any further shuffle, and recall doesn't drop as the table grows.

Input tables have ``vec_id`` and ``embedding``. A row is ignored if its id or vector is null, or the
vector is empty, zero, or contains a null or non-finite value. Only vectors of the same dimension
are compared.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_NODE_KEYS = ["shard", "node"]
_TASK_KEYS = ["shard", "block"]
_NODES_PER_BLOCK = 4096
_MIN_QUERIES_PER_BLOCK = 512
_MOST_QUERIES_PER_BLOCK = 16_384
_NEIGHBOURHOODS_PER_BATCH = 128
_CANDIDATES_PER_LOCAL_JOIN = 4
_EXPANSIONS_PER_STEP = 12


@dataclass(frozen=True)
class NeighbourIndex:
    """A graph index with one ``nodes`` row per distinct vector, its ``vec_ids`` and ``neighbours``."""

    nodes: DataFrame
    k: int

    def search(self, queries: DataFrame, beam: int = 128) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours, excluding rows with its own id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double
        precision; ties go to the smaller id. If an id has several vectors, its highest score is
        used. A wider ``beam`` improves recall. Empty inputs return no rows.
        """
        valid_queries = materialize(_filter_valid_vectors(queries).distinct())
        shards = materialize(self.nodes.select("dims", "shard").distinct())
        num_blocks = choose_query_block_count(
            valid_queries.count(),
            shards.count(),
            get_shuffle_partitions(valid_queries.sparkSession),
        )
        shard_queries = lookup(valid_queries, shards, ["dims"], "inner").withColumn(
            "block", pmod(F.hash("vec_id"), lit(num_blocks))
        )
        graphs = self.nodes.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        num_results = self.k + 1

        def search_shard(block: pa.Table, graph: pa.Table) -> pa.Table:
            return _search_shard(block, graph, num_results, max(beam, num_results))

        candidates = (
            _group_by_task(shard_queries)
            .cogroup(_group_by_task(graphs))
            .applyInArrow(
                search_shard, "query_id long, vec_ids array<long>, score double"
            )
            .select("query_id", explode("vec_ids").alias("vec_id"), "score")
            .filter("query_id != vec_id")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= self.k)
        )


def build_index(
    vectors: DataFrame,
    k: int,
    degree: int = 24,
    max_iterations: int = 4,
    convergence_threshold: float = 0.9,
    nodes_per_shard: int = 16_384,
) -> NeighbourIndex:
    """Build an index for ``k``-nearest-neighbour search.

    Each node keeps ``degree`` edges. NN-descent stops early once the fraction of edges left
    unchanged by an iteration reaches ``convergence_threshold``.
    """
    nodes = _build_nodes(_filter_valid_vectors(vectors), k, nodes_per_shard)
    random_neighbours = f"explode(transform(sequence(1, {degree}), n -> pmod(hash(node, n), nodes))) AS other"
    edges = nodes.selectExpr(
        *_NODE_KEYS, random_neighbours, "double('-inf') AS score", "true AS is_new"
    )
    for _ in range(max_iterations):
        edges = materialize(_run_nn_descent_step(edges, nodes, degree))
        if (
            edges.agg(expr("avg(int(is_new))")).first()[0] or 0
        ) <= 1 - convergence_threshold:
            break
    # Link each shard's nodes in a ring so that all are reachable, even across tight clusters.
    graph = nodes.join(_build_neighbourhoods(edges, degree), _NODE_KEYS).selectExpr(
        *nodes.columns, "array_union(members, array((node + 1) % nodes)) AS neighbours"
    )
    return NeighbourIndex(materialize(graph.drop("nodes")), k)


def choose_query_block_count(queries: int, shards: int, tasks: int) -> int:
    """Return the number of blocks to partition the queries into. This doesn't affect results.

    Every graph is replicated once per block, so use only enough blocks to bound task memory and
    keep all ``tasks`` busy.
    """
    blocks_for_parallelism = min(
        tasks / max(shards, 1), queries / _MIN_QUERIES_PER_BLOCK
    )
    return math.ceil(max(1, blocks_for_parallelism, queries / _MOST_QUERIES_PER_BLOCK))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dims"
    )
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _build_nodes(vectors: DataFrame, k: int, nodes_per_shard: int) -> DataFrame:
    """Deduplicate vectors into nodes, assign them to shards and number each shard's nodes from 0.

    Ties go to the smaller id, so only a node's ``k + 1`` smallest ids can appear in a result.
    """
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    deduplicated = materialize(
        vectors.distinct()
        .withColumn("place", id_rank)
        .filter(col("place") <= k + 1)
        .groupBy("embedding", "dims")
        .agg(sort_array(collect_list("vec_id")).alias("vec_ids"))
    )
    shard_counts = deduplicated.groupBy("dims").agg(
        ceil(count("*") / nodes_per_shard).alias("shards")
    )
    sharded = lookup(deduplicated, materialize(shard_counts), ["dims"]).selectExpr(
        *deduplicated.columns,
        "shiftleft(bigint(dims), 32) + pmod(xxhash64(embedding), shards) AS shard",
    )
    shard_window = Window.partitionBy("shard")
    node_columns = {
        "node": row_number().over(
            shard_window.orderBy(F.hash("embedding"), "embedding")
        )
        - 1,
        "nodes": count("*").over(shard_window).cast("int"),
    }
    return materialize(sharded.withColumns(node_columns))


def _build_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Collect up to ``2 * degree`` ``members`` per node: outgoing neighbours, then incoming ones.

    List sizes are bounded by the shard size, even for nodes with a high in-degree.
    """
    bidirectional_edges = edges.selectExpr(
        "shard",
        "is_new",
        "stack(2, node, other, score, other, node, NULL) AS (node, other, score)",
    )
    outgoing = "sort_array(collect_list(other) FILTER (WHERE score IS NOT NULL))"
    incoming = "sort_array(collect_list(other) FILTER (WHERE score IS NULL))"
    return bidirectional_edges.groupBy(*_NODE_KEYS).agg(
        expr(f"slice(array_union({outgoing}, {incoming}), 1, {2 * degree}) AS members"),
        expr("collect_list(other) FILTER (WHERE is_new) AS newcomers"),
        expr(f"collect_set(int(other div {_NODES_PER_BLOCK})) AS blocks"),
        expr(f"if(count(score) < {degree}, double('-inf'), min(score)) AS to_beat"),
    )


def _run_nn_descent_step(edges: DataFrame, nodes: DataFrame, degree: int) -> DataFrame:
    """Score each node against its neighbours' neighbours and keep its top ``degree`` edges."""
    node_block = f"int(node div {_NODES_PER_BLOCK})"
    members_new_first = "array_union(newcomers, array_append(members, node))"
    local_join_input = (
        _build_neighbourhoods(edges, degree)
        .join(nodes.select(*_NODE_KEYS, "embedding"), _NODE_KEYS)
        .withColumn("newcomers", array_intersect("members", "newcomers"))
        .selectExpr("*", f"explode(array_union(blocks, array({node_block}))) AS block")
        .selectExpr(
            *_TASK_KEYS,
            "node",
            "embedding",
            "to_beat",
            "size(newcomers) AS newcomers",
            f"if(block = {node_block}, {members_new_first}, NULL) AS members",
        )
    )

    def run_local_join(block: pa.Table) -> pa.Table:
        return _generate_candidate_edges(block, degree)

    candidate_edges = _group_by_task(local_join_input).applyInArrow(
        run_local_join, "shard long, node int, other int, score double"
    )
    rank_window = Window.partitionBy(*_NODE_KEYS).orderBy(desc("score"), "other")
    return (
        edges.withColumn("is_new", lit(False))
        .unionByName(candidate_edges.withColumn("is_new", lit(True)))
        .repartition(*_NODE_KEYS)
        .groupBy(*_NODE_KEYS, "other")
        .agg(F.max("score").alias("score"), bool_and("is_new").alias("is_new"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= degree)
        .drop("place")
    )


def _group_by_task(rows: DataFrame):
    """Group by shard and block, using a fixed partition count.

    Blocks are small but compute-heavy, so adaptive execution must not coalesce their partitions.
    """
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *_TASK_KEYS
    ).groupBy(*_TASK_KEYS)


def _generate_candidate_edges(block: pa.Table, degree: int) -> pa.Table:
    """Score the members of each neighbourhood pairwise, skipping pairs already compared."""
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    min_scores = block["to_beat"].to_numpy()
    vectors = _to_matrix(block)
    neighbourhoods = block.filter(block["members"].is_valid())
    members, is_valid = _to_padded_matrix(neighbourhoods["members"])
    members, positions = np.searchsorted(nodes, members), np.arange(members.shape[1])
    is_new = positions < neighbourhoods["newcomers"].to_numpy()[:, None]
    cutoff_index = max(len(positions) - _CANDIDATES_PER_LOCAL_JOIN, 0)

    pairs, pair_scores = [], []
    for start in range(0, len(members), _NEIGHBOURHOODS_PER_BATCH):
        batch = slice(start, start + _NEIGHBOURHOODS_PER_BATCH)
        member_vectors = vectors[members[batch]]
        pair_mask = is_new[batch, :, None] | is_new[batch, None, :]
        pair_mask &= (
            is_valid[batch, :, None]
            & is_valid[batch, None, :]
            & (positions[:, None] != positions)
        )
        scores = np.where(
            pair_mask, member_vectors @ member_vectors.transpose(0, 2, 1), -np.inf
        )
        is_best = (
            scores
            >= np.partition(scores, cutoff_index, axis=2)[:, :, cutoff_index, None]
        )
        row, src, dst = np.nonzero(
            is_best & (scores > min_scores[members[batch], None])
        )
        pairs.append(members[batch][row, src] * len(nodes) + members[batch][row, dst])
        pair_scores.append(scores[row, src, dst])

    unique_pairs, first_indices = np.unique(np.concatenate(pairs), return_index=True)
    (src, dst), scores = (
        np.divmod(unique_pairs, len(nodes)),
        np.concatenate(pair_scores)[first_indices],
    )
    ranks = np.arange(len(src)) - np.searchsorted(src, src)
    best = np.lexsort((-scores, src))[ranks < degree]
    shard = np.full(len(best), block["shard"][0].as_py())
    return pa.table(
        [shard, nodes[src[best]], nodes[dst[best]], scores[best]],
        [*_NODE_KEYS, "other", "score"],
    )


def _search_shard(
    queries: pa.Table, graph: pa.Table, num_results: int, beam: int
) -> pa.Table:
    graph = graph.sort_by("node")
    vectors, (neighbours, _) = _to_matrix(graph), _to_padded_matrix(graph["neighbours"])
    min_ids = _to_padded_matrix(graph["vec_ids"])[0][:, 0]
    num_results = min(num_results, len(vectors))
    entry_points = _select_entry_points(neighbours)
    entry_vectors = vectors[entry_points]
    result_nodes = np.empty((queries.num_rows, num_results), np.int64)
    scores = np.empty(result_nodes.shape)
    for row, query in enumerate(_to_matrix(queries)):
        start_nodes = entry_points[np.argsort(-(entry_vectors @ query))[:beam]]
        candidates = _beam_search(query, start_nodes, vectors, neighbours, beam)
        # Sum from left to right so that a score doesn't depend on the machine or on other rows.
        exact_scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
        nearest = np.lexsort((min_ids[candidates], -exact_scores))[:num_results]
        result_nodes[row], scores[row] = candidates[nearest], exact_scores[nearest]
    query_ids = np.repeat(queries["vec_id"].to_numpy(), num_results)
    return pa.table(
        [query_ids, graph["vec_ids"].take(result_nodes.ravel()), scores.ravel()],
        ["query_id", "vec_ids", "score"],
    )


def _select_entry_points(neighbours: np.ndarray) -> np.ndarray:
    """Select entry points that reach every other node in one hop, so no tight cluster is missed."""
    is_covered = np.zeros(len(neighbours), bool)
    entry_points = []
    for node, adjacent in enumerate(neighbours):
        if not is_covered[node]:
            entry_points.append(node)
            is_covered[adjacent] = True
    return np.array(entry_points)


def _beam_search(
    query: np.ndarray,
    candidates: np.ndarray,
    vectors: np.ndarray,
    neighbours: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Expand the best visited nodes until the top ``beam`` are all expanded; return them by score."""
    is_visited, is_expanded = np.zeros((2, len(vectors)), bool)
    best, scores = np.empty(0, np.int64), np.empty(0)
    while True:
        is_visited[candidates] = True
        best = np.append(best, candidates)
        scores = np.append(scores, vectors[candidates] @ query)
        order = np.argsort(-scores)[:beam]
        best, scores = best[order], scores[order]
        frontier = best[~is_expanded[best]][:_EXPANSIONS_PER_STEP]
        if not len(frontier):
            return best
        is_expanded[frontier] = True
        adjacent = neighbours[frontier].ravel()
        adjacent = np.sort(adjacent[~is_visited[adjacent]])
        candidates = adjacent[np.diff(adjacent, prepend=-1) > 0]


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return values.reshape(rows.num_rows, len(values) // max(rows.num_rows, 1))


def _to_padded_matrix(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists as rows of a zero-padded matrix, and a mask of the non-padding cells."""
    combined = lists.combine_chunks()
    lengths = combined.value_lengths().to_numpy()
    is_valid = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(is_valid.shape, np.int64)
    matrix[is_valid] = combined.flatten().to_numpy()
    return matrix, is_valid
