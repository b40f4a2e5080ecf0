"""Feature extraction for the DOM node classifier, vectorized over a batch of pages."""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.dom import BOILERPLATE_MASK, NODE_FLAGS, Forest
from tallyhouse.llm.wording import CAPTION_MASK, CUE_FLAGS, MAX_LABEL_CHARS, detect_cues

# Weight of text that resembles comments or teasers when locating a page's main content node.
_AMBIGUOUS_WEIGHT = 0.1


def node_features(forest: Forest) -> np.ndarray:
    """Build one feature row per node: subtree density, position, siblings, flags and text cues."""
    builder = _FeatureBuilder(forest)
    columns = [
        *builder.density(),
        *builder.position(),
        *builder.repetition(),
        *builder.landmarks(),
    ]
    columns += [*builder.headline(), *builder.marks(), *builder.wording()]
    return np.ascontiguousarray(np.array(columns, np.float32).T)


class _FeatureBuilder:
    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.nodes = np.arange(len(forest.end))
        self.is_clutter = forest.is_marked_clutter()
        non_link_chars = np.maximum(forest.own_chars - forest.link_chars, 0)
        self.prose = forest.subtree_sum(non_link_chars)

        # A parent with no additional text adds no signal, so use the nearest ancestor with some.
        self.parent = parent = forest.parent.copy()
        while (
            is_wrapper := (forest.chars[parent] == forest.chars)
            & (parent != forest.root)
        ).any():
            parent[is_wrapper] = parent[parent[is_wrapper]]

        is_text = forest.own_chars > 0
        self.runs = forest.subtree_sum(is_text)
        self.is_heading = is_text & (forest.above & NODE_FLAGS["heading"] > 0)
        next_text = np.minimum.accumulate(
            np.where(is_text, self.nodes, len(is_text))[::-1]
        )[::-1]
        self.first_run = np.where(self.runs > 0, next_text, self.nodes)
        self.cues = detect_cues(forest.texts)
        self.lead = self._lead_headlines()
        excludes_headline = ~self._holds(self.lead)
        self.twins = self._twins()
        self.is_section = (self.twins > 1) & self.is_heading[self.first_run]
        self.is_captioned = forest.is_within(self._has_caption() & excludes_headline)

        # Comments and teasers are similarly structured siblings that start with a name or a date.
        is_byline = (forest.own_chars <= MAX_LABEL_CHARS) & ~self.is_heading
        self.is_in_entry = forest.is_within(
            (self.twins > 1) & is_byline[self.first_run] & excludes_headline
        )

        # The main content node (core) has the most non-boilerplate prose in its child blocks.
        weight = np.where(self.is_captioned | self.is_in_entry, _AMBIGUOUS_WEIGHT, 1)
        grandparent = forest.parent[forest.parent]
        content_scores = np.bincount(
            grandparent, non_link_chars * weight * ~self.is_clutter, len(self.nodes)
        )
        self.core = np.lexsort((-content_scores, forest.root))[forest.root]

    def density(self) -> Iterator[np.ndarray]:
        forest, chars = self.forest, self.forest.chars
        is_in_paragraph = forest.above & NODE_FLAGS["paragraph"] > 0
        paragraph_chars = forest.subtree_sum(forest.own_chars * is_in_paragraph)
        content_chars = forest.subtree_sum(forest.own_chars * ~self.is_clutter)
        page_ratios = [
            _safe_ratio(counts, counts[forest.root])
            for counts in (self.prose, paragraph_chars, content_chars)
        ]
        for values in (
            _safe_ratio(self.prose, chars),
            _safe_ratio(chars, forest.end - self.nodes),
            *page_ratios,
        ):
            yield from (values, values[self.parent])
        yield from (chars, self.runs, _safe_ratio(content_chars, chars))

    def position(self) -> Iterator[np.ndarray]:
        forest = self.forest
        parent = self.parent
        nodes = self.nodes
        yield from (forest.depth, forest.depth - forest.depth[parent])
        for mask in (nodes != forest.root, self._is("headline"), self._is("paragraph")):
            yield np.bincount(forest.parent, mask, len(nodes))[parent]
        is_direct_paragraph = self._is("paragraph") & (forest.parent == parent)
        yield is_direct_paragraph | is_direct_paragraph[forest.parent]

        largest_child = np.zeros_like(self.prose)
        np.maximum.at(largest_child, parent, self.prose * (nodes != forest.root))
        for baseline in (
            self.prose[parent],
            largest_child[parent],
            self.prose[self.core],
        ):
            yield _safe_ratio(self.prose, baseline)

        chars_before = np.cumsum(forest.own_chars) - forest.own_chars
        yield _safe_ratio(
            chars_before - chars_before[forest.root], forest.chars[forest.root]
        )
        yield _safe_ratio(nodes - parent - 1, forest.end[parent] - parent)
        yield forest.end == forest.end[parent]

    def repetition(self) -> Iterator[np.ndarray]:
        entry_ratio = self._share_of_text(self.is_in_entry)
        yield from (
            self.twins,
            self.twins[self.parent],
            entry_ratio,
            entry_ratio[self.parent],
        )
        yield self.forest.own_chars[self.first_run]
        yield self._share_of_text(
            self.forest.is_within(self.is_section) & ~self.is_clutter
        )

    def landmarks(self) -> Iterator[np.ndarray]:
        forest = self.forest
        nodes = self.nodes
        core = self.core
        contains_core = self._holds(core)
        yield from (contains_core, contains_core[self.parent], self._lies_in(core))
        flags = ("article", "main", "content", "headline", "heading")
        for is_landmark in (
            self._is("control"),
            *(self._is(flag) & ~self.is_clutter for flag in flags),
        ):
            inside, before = (
                forest.subtree_sum(is_landmark),
                np.cumsum(is_landmark) - is_landmark,
            )
            yield from (
                inside[scope] > 0 for scope in (nodes, self.parent, core, forest.root)
            )
            yield before > before[forest.root]

    def headline(self) -> Iterator[np.ndarray]:
        """Yield position features relative to the page's headline and its two enclosing elements."""
        root = self.forest.root
        yield from (self.lead != root, self._holds(self.lead), self.nodes > self.lead)
        container = self.parent[self.lead]
        for element in (container, self.parent[container]):
            yield from (
                self._lies_in(element) & (element != root),
                self._holds(self.core)[element],
            )
        yield self.prose[container] - self.prose[self.lead]

        # The parts of a multi-part article are siblings under a single headline.
        is_article = (self.first_run[container] == self.lead) & self._holds(self.core)[
            container
        ]
        is_in_article = self._lies_in(container) & (container != root) & is_article
        is_ambiguous = self.is_clutter | self.is_captioned | self.is_in_entry
        article_ratio = self._share_of_text(is_in_article & ~is_ambiguous)
        has_following_nodes = self.forest.end[container] < self.forest.end[root]
        yield from (
            article_ratio,
            article_ratio[self.parent],
            article_ratio * has_following_nodes,
        )

    def marks(self) -> Iterator[np.ndarray]:
        yield from (self.is_clutter, self.is_clutter[self.parent])
        for bitmask in (BOILERPLATE_MASK, *NODE_FLAGS.values()):
            yield from (
                self.forest.marks & bitmask > 0,
                self.forest.above & bitmask > 0,
            )

    def wording(self) -> Iterator[np.ndarray]:
        captioned_ratio = self._share_of_text(self.is_captioned)
        yield from (captioned_ratio, captioned_ratio[self.parent])
        for bit in CUE_FLAGS.values():
            cue_ratio = _safe_ratio(
                self.forest.subtree_sum(self.cues & bit > 0), self.runs
            )
            yield from (cue_ratio, cue_ratio[self.parent])

    def _lead_headlines(self) -> np.ndarray:
        """Find each node's page headline: a heading in the title, else an ``h1``, else the root."""
        forest = self.forest
        scores = np.zeros(len(self.nodes))
        for node in np.flatnonzero(self.is_heading & ~self.is_clutter):
            text = forest.texts[node]
            title = forest.titles[forest.root[node]]
            matches_title = 3 * len(text) >= len(title) and text in title
            scores[node] = 2 * matches_title + bool(
                forest.above[node] & NODE_FLAGS["headline"]
            )
        return np.lexsort((-forest.own_chars * scores, -scores, forest.root))[
            forest.root
        ]

    def _has_caption(self) -> np.ndarray:
        """Check for a leading boilerplate label, ignoring article sections such as "Discussion"."""
        starts_with_label = self.cues[self.first_run] & CAPTION_MASK > 0
        is_article_section = (
            self.is_section & (self.twins > 2) & self._lies_in(self.parent[self.lead])
        )
        return (
            starts_with_label
            & (self.parent[self.first_run] == self.nodes)
            & ~is_article_section
        )

    def _twins(self) -> np.ndarray:
        """Count siblings with the same leading tags, including self, among multi-run nodes."""
        forest = self.forest
        multi_run = np.flatnonzero(self.runs > 1)
        first_text_parent = forest.parent[self.first_run[multi_run]]
        signatures = [
            forest.parent[multi_run],
            *forest.tag[np.array([multi_run, multi_run + 1, first_text_parent])],
        ]
        _, group_ids, counts = np.unique(
            signatures, axis=1, return_inverse=True, return_counts=True
        )
        sibling_counts = np.zeros_like(self.runs)
        sibling_counts[multi_run] = counts[group_ids.ravel()]
        return sibling_counts

    def _holds(self, descendant: np.ndarray) -> np.ndarray:
        return (self.nodes <= descendant) & (descendant < self.forest.end)

    def _lies_in(self, ancestor: np.ndarray) -> np.ndarray:
        return (ancestor <= self.nodes) & (self.nodes < self.forest.end[ancestor])

    def _share_of_text(self, mask: np.ndarray) -> np.ndarray:
        forest = self.forest
        return _safe_ratio(forest.subtree_sum(forest.own_chars * mask), forest.chars)

    def _is(self, flag: str) -> np.ndarray:
        return self.forest.marks & NODE_FLAGS[flag] > 0


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
