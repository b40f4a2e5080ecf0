"""Lenient, linear-time parsing of HTML tags and text."""

import re
from collections.abc import Iterator
from html import unescape

# Inline elements, which don't start a new block of text.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | ({_NON_RENDERED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>(?:[^<]++|<(?!/\1\s*>))*+(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_TITLE = re.compile(r"(?i)<title(?:\s[^<>]*+)?>([^<]*+)")


def iter_tags(html: str) -> Iterator[tuple[str | None, str | None, str]]:
    """Iterate over each tag's name, its raw attributes and the raw text that follows it.

    End tag names start with a slash. The name is ``None`` for comments, scripts and other
    non-rendered content, and for the start of the page.
    """
    parts = [None, None, None, *_MARKUP.split(html)]
    return zip(parts[1::4], parts[2::4], parts[3::4])


def title(html: str) -> str | None:
    """Return the text of the page's ``<title>``, or ``None`` if it has none."""
    match = _TITLE.search(html)
    return match and normalize_text(match[1])


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): decode_references("".join(values)) for name, *values in matches
    }


def normalize_text(raw_text: str) -> str:
    """Decode character references, then trim and collapse whitespace."""
    text = decode_references(raw_text)
    if "  " in text or not text.isprintable():
        return " ".join(text.split())
    return text.strip()


def decode_references(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Python won't parse integers with thousands of digits, which aren't valid code points anyway.
        return unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text)
        )
