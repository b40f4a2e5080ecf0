"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each node contains main text. Decoding then selects the nodes
that maximize the sum of log-odds, weighted by character count, subject to every selected node's
parent also being selected. Extraction is a single scan with no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, shiftrightunsigned, sqrt, xxhash64

from tallyhouse.llm.boosting import BoostedTrees, fit_boosted_trees
from tallyhouse.llm.dom import NODE_FLAGS, Forest
from tallyhouse.llm.dom_features import node_features
from tallyhouse.llm.page_layouts import MAIN_WORD, generate_synthetic_page
from tallyhouse.llm.tasks import map_slices
from tallyhouse.llm.words import text_or_empty

_EXAMPLE_SCHEMA = "features binary, label boolean, chars long"


def train_extractor(
    pages: DataFrame,
    num_synthetic_pages: int = 2000,
    max_pages: int = 200,
    max_nodes: int = 40_000,
) -> BoostedTrees:
    """Train the node classifier on synthetic and weakly labeled pages, with no manual labels.

    Generates ``num_synthetic_pages`` pages with known layouts and samples up to ``max_pages`` ids
    from ``pages`` (``page_id``, ``html``). A sampled page is used only if it has exactly one
    ``<article>``, containing a large share of its text. Training uses at most ``max_nodes`` nodes,
    favoring text-heavy ones, where errors cost most. Both samples are hash-based and deterministic.
    """
    sampled_ids = (
        pages.select("page_id").distinct().orderBy(xxhash64("page_id")).limit(max_pages)
    )
    sampled = pages.join(broadcast(sampled_ids), "page_id", "left_semi").select(
        text_or_empty("html")
    )
    seeds = pages.sparkSession.range(num_synthetic_pages)
    examples = map_slices(seeds, _generate_synthetic_examples, _EXAMPLE_SCHEMA).union(
        map_slices(
            sampled.distinct(), _generate_weakly_labeled_examples, _EXAMPLE_SCHEMA
        )
    )
    sampling_key = shiftrightunsigned(xxhash64("features"), 1) / sqrt("chars")
    train_set = (
        examples.distinct().orderBy(sampling_key, "label").limit(max_nodes).toArrow()
    )
    features = np.frombuffer(b"".join(train_set["features"].to_pylist()), np.float32)
    return fit_boosted_trees(
        features.reshape(train_set.num_rows, -1), train_set["label"].to_numpy()
    )


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``passthrough_cols`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. Null HTML or a page with no main text produces an empty string.
    Malformed HTML is parsed on a best-effort basis. Rows are processed independently, so duplicate
    rows and null ids each produce a result. Empty input returns an empty DataFrame.
    """

    def extract_batch(rows: list[tuple]) -> Iterator[tuple]:
        forest = Forest(row[-1] for row in rows)
        log_odds = _pool_log_odds(forest, model.log_odds(node_features(forest)))
        is_selected = decode(forest.parent, log_odds * forest.chars) & (
            forest.own_chars > 0
        )
        for (*passthrough_values, _), root in zip(rows, forest.roots):
            text_nodes = root + np.flatnonzero(is_selected[root : forest.end[root]])
            yield *passthrough_values, " ".join(
                [forest.texts[node] for node in text_nodes]
            )

    inputs = pages.select(*passthrough_cols, text_or_empty("html"))
    passthrough_fields = [f"`{name}` {dtype}" for name, dtype in inputs.dtypes[:-1]]
    return map_slices(
        inputs,
        extract_batch,
        ", ".join([*passthrough_fields, "text string"]),
        slice_bytes=1 << 19,
    )


def decode(parent: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total score while including each selected node's parent.

    Parents must precede their children, and a root is its own parent.
    """
    parents, gain = parent.tolist(), scores.tolist()
    for node in reversed(range(len(parents))):
        if gain[node] > 0 and parents[node] != node:
            gain[parents[node]] += gain[node]
    is_selected = [value > 0 for value in gain]
    for node, parent_node in enumerate(parents):
        is_selected[node] &= is_selected[parent_node]
    return np.array(is_selected, bool)


def _pool_log_odds(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Average log-odds over nested nodes spanning the same text, as they are selected together."""
    char_offsets = np.cumsum(forest.own_chars) - forest.own_chars
    _, span_ids = np.unique(char_offsets << 32 | forest.chars, return_inverse=True)
    return (np.bincount(span_ids, log_odds) / np.bincount(span_ids))[span_ids]


def _generate_synthetic_examples(seeds: list[tuple]) -> Iterator[tuple]:
    forest = Forest(generate_synthetic_page(seed) for (seed,) in seeds)
    return _build_examples(
        forest, np.array([MAIN_WORD in text for text in forest.texts]), True
    )


def _generate_weakly_labeled_examples(pages: list[tuple]) -> Iterator[tuple]:
    forest = Forest(html for (html,) in pages)
    content_chars = forest.own_chars * ~forest.is_marked_clutter()
    article_chars = content_chars * (forest.above & NODE_FLAGS["article"] > 0)
    article_counts = forest.subtree_sum(forest.marks & NODE_FLAGS["article"] > 0)
    has_main_article = (article_counts == 1) & (
        3 * forest.subtree_sum(article_chars) > forest.subtree_sum(content_chars)
    )
    return _build_examples(forest, article_chars > 0, has_main_article[forest.root])


def _build_examples(
    forest: Forest, is_main: np.ndarray, is_usable: np.ndarray | bool
) -> Iterator[tuple]:
    mask = (forest.chars > 0) & is_usable
    labels = forest.subtree_sum(is_main)[mask] > 0
    features = map(np.ndarray.tobytes, node_features(forest)[mask])
    return zip(features, labels.tolist(), forest.chars[mask].tolist())
