"""Connected components by iterative graph contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020): every node takes the label of its lowest-ranked neighbour, which shrinks the graph by a
constant factor on average, so even a long chain needs only O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return component labels ``(node, label)`` for the undirected edges ``(a, b)``.

    Two nodes share a label if and only if a path connects them, and the label is a node of their
    component. Nodes without an edge to another node are omitted.
    """
    edges_df = _deduplicate_edges(edges_df)
    mappings: list[DataFrame] = []
    while not edges_df.isEmpty():
        mapping_df = materialize(
            _find_min_rank_neighbours(edges_df, attempt=len(mappings))
        )
        mappings.append(mapping_df)
        edges_df = _deduplicate_edges(
            relabel(relabel(edges_df, "a", mapping_df), "b", mapping_df)
        )

    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "label")
    for mapping_df in reversed(mappings):
        labels_df = materialize(relabel(mapping_df, "label", labels_df))
    return labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping_df = labels_df.selectExpr(f"node AS {column}", "label AS _new")
    labelled_df = lookup(df, mapping_df, [column])
    return labelled_df.withColumn(column, coalesce("_new", column)).drop("_new")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    normalized_df = edges_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized_df.distinct())


def _find_min_rank_neighbours(edges_df: DataFrame, attempt: int) -> DataFrame:
    # Ranking by id contracts a star centred on its smallest node in one step. Ranking by a new hash
    # on alternate iterations shortens chains whose ids happen to be sorted.
    rank = xxhash64("neighbour", lit(attempt)) if attempt % 2 else col("neighbour")
    neighbours_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    return neighbours_df.groupBy("node").agg(min_by("neighbour", rank).alias("label"))
