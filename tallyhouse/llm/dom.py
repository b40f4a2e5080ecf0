"""Parse HTML pages into trees of block elements with text runs as leaves."""

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

from tallyhouse.llm import markup

# Node flags and the tags that set them.
_TAG_FLAGS = {
    "article": "article",
    "main": "main",
    "headline": "h1",
    "heading": "h1 h2 h3 h4 h5 h6",
    "paragraph": "p blockquote pre",
    "list": "ul ol dl li dt dd",
    "table": "table tr td th",
    "figure": "figure figcaption",
    "header_tag": "header",
    "footer": "footer",
    "menu": "nav menu",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form",
    "control": "button select label input",
    "text": "#text",
}
# Node flags and the class, id and role tokens that set them.
_TOKEN_FLAGS = {
    "content": "article body content entry main post story text prose",
    "header": "header hdr masthead topbar logo brand",
    "footer": "footer foot ftr contentinfo copyright legal colophon",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar",
    "sidebar": "sidebar side aside widget rail complementary related recommended popular trending",
    "notice": "cookie cookies consent gdpr notice alert banner modal popup overlay dialog paywall",
    "advert": "ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments cmt reply replies respond responses discussion feedback reviews",
    "sharing": "share sharing social tags",
}
NODE_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate({**_TAG_FLAGS, **_TOKEN_FLAGS, "hidden": None})
}
_BOILERPLATE_FLAG_NAMES = (
    "header footer menu sidebar notice advert form control comments sharing hidden"
)
BOILERPLATE_MASK = sum(NODE_FLAGS[name] for name in _BOILERPLATE_FLAG_NAMES.split())
_ARTICLE_MASK = sum(
    NODE_FLAGS[name] for name in ("article", "main", "content", "headline")
)

_IGNORED_TAGS = {"html", "head", "body", "meta", "link", "base"}
_VOID_TAGS = {
    "area",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "param",
    "source",
    "track",
    "wbr",
}
_HEADINGS = set(_TAG_FLAGS["heading"].split())
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}
_PHRASING_TAGS = markup.INLINE_TAGS | set(_TAG_FLAGS["control"].split())
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "category-reviews", "has-comments" or "text-sm" describe an element's topic,
# state or font rather than its role.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|tag|topic|has|no|with|without)[-_]\S*|text-)"
)
_FLAG_ATTRIBUTE_PATTERN = re.compile(r"(?i)class|id\s*=|role|hidden|style")
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


def _index_flags_by_word(words_by_flag: dict[str, str]) -> Counter:
    flags = Counter()
    for name, words in words_by_flag.items():
        flags.update(dict.fromkeys(words.split(), NODE_FLAGS[name]))
    return flags


_OF_TAG, _OF_TOKEN = _index_flags_by_word(_TAG_FLAGS), _index_flags_by_word(
    _TOKEN_FLAGS
)


class Forest:
    """DOM nodes for a batch of pages in document order; the subtree of ``n`` is ``[n, end[n])``."""

    def __init__(self, pages: Iterable[str]) -> None:
        self.texts: list[str] = []
        self.titles: dict[int, str] = {}
        self._nodes: list[list[int]] = []
        self._known_attributes: dict[str, int] = {"": 0}
        self._tag_numbers: dict[str, int] = {"": 0}
        self.roots = np.array([self._add_page(html) for html in pages])
        *columns, self.tag = np.array(self._nodes).T
        self.parent, self.end, self.depth, self.marks, self.above, self.link_chars = (
            columns
        )
        self.root = np.repeat(self.roots, self.end[self.roots] - self.roots)
        self.own_chars = np.fromiter(map(len, self.texts), np.int64)
        self.chars = self.subtree_sum(self.own_chars)

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def is_within(self, mask: np.ndarray) -> np.ndarray:
        """Check whether ``mask`` selects each node or any of its ancestors."""
        return np.maximum.accumulate(self.end * mask) > np.arange(len(self.end))

    def is_marked_clutter(self) -> np.ndarray:
        """Check whether each node is in an element flagged as boilerplate, excluding wrappers.

        A layout wrapper such as ``sidebar-left`` contains much of the text and an article marker.
        """
        is_comment = (self.marks | self.above) & NODE_FLAGS["comments"] > 0
        text_chars = self.subtree_sum(self.own_chars * ~is_comment)
        is_article_marker = (
            (self.marks & _ARTICLE_MASK > 0)
            & (self.marks & BOILERPLATE_MASK == 0)
            & ~is_comment
        )
        is_wrapper = (self.subtree_sum(is_article_marker) > 0) & (
            3 * text_chars > text_chars[self.root]
        )
        return self.is_within((self.marks & BOILERPLATE_MASK > 0) & ~is_wrapper)

    def _add_page(self, html: str) -> int:
        nodes, root = self._nodes, len(self._nodes)
        nodes.append([root, 0, 0, 0, 0, 0, 0])
        self.texts.append("")
        self.titles[root] = markup.title(html) or ""
        stack, open_tags = [("", root)], Counter()
        text_buffer: list[str] = []
        link_chars = link_depth = 0

        def add_node(flags: int, text: str = "", tag: str = "") -> int:
            parent = stack[-1][1]
            ancestor_flags = nodes[parent][3] | nodes[parent][4]
            tag_id = self._tag_numbers.setdefault(tag, len(self._tag_numbers))
            nodes.append(
                [
                    parent,
                    len(nodes) + 1,
                    len(stack),
                    flags,
                    ancestor_flags,
                    link_chars,
                    tag_id,
                ]
            )
            self.texts.append(text)
            return len(nodes) - 1

        def flush_text() -> None:
            nonlocal link_chars
            if text_buffer and (text := markup.normalize_text("".join(text_buffer))):
                add_node(NODE_FLAGS["text"], text)
            text_buffer.clear()
            link_chars = 0

        def close_element() -> str:
            nonlocal link_depth
            tag, node = stack.pop()
            nodes[node][1] = len(nodes)
            open_tags[tag] -= 1
            if len(stack) < link_depth:
                link_depth = 0
            return tag

        for name, raw_attributes, text in markup.iter_tags(html):
            tag = name and name.lstrip("/").lower()
            if not tag or tag in _IGNORED_TAGS:
                pass
            elif tag == "br":
                text_buffer.append(" ")
            elif name[0] == "/":
                if tag not in markup.INLINE_TAGS or stack[-1][0] == tag:
                    flush_text()
                    while open_tags[tag] and close_element() != tag:
                        pass
                if tag == "a":
                    link_depth = 0
            else:
                flags = self._attribute_marks(raw_attributes)
                if tag not in markup.INLINE_TAGS or flags & (
                    NODE_FLAGS["hidden"] | NODE_FLAGS["advert"]
                ):
                    flush_text()
                    while tag not in _PHRASING_TAGS and (
                        stack[-1][0] == "p"
                        or stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
                    ):
                        close_element()
                    node = add_node(flags | _OF_TAG[tag], tag=tag)
                    if tag not in _VOID_TAGS:
                        stack.append((tag, node))
                        open_tags[tag] += 1
                if tag == "a":
                    link_depth = len(stack)
            if text:
                text_buffer.append(text)
                link_chars += len(text) if link_depth else 0
        flush_text()
        while stack:
            close_element()
        return root

    def _attribute_marks(self, raw: str) -> int:
        if raw not in self._known_attributes:
            self._known_attributes[raw] = (
                _parse_attribute_flags(raw)
                if _FLAG_ATTRIBUTE_PATTERN.search(raw)
                else 0
            )
        return self._known_attributes[raw]


def _parse_attribute_flags(raw_attributes: str) -> int:
    attributes = markup.parse_attributes(raw_attributes)
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    flags = NODE_FLAGS["hidden"] if is_hidden else 0
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    for token in _TOKEN.findall(_IGNORED_CLASS_PATTERN.sub("", attribute_text)):
        flags |= _OF_TOKEN[token.lower()]
    return flags
