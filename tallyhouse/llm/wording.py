"""Keyword cues for detecting boilerplate sections in pages without semantic markup."""

import re
from collections.abc import Sequence

import numpy as np

# Text runs up to this length may be a label, a name or a date rather than prose.
MAX_LABEL_CHARS = 48

# Keywords that label boilerplate sections, in English, French, German and Spanish.
_LABEL_WORDS = {
    "comments": """comment comments discussion replies responses thoughts commentaire commentaires
        kommentar kommentare comentario comentarios""",
    "advert": """advert advertisement advertising promoted sponsored publicité anzeige werbung
        publicidad""",
    "teasers": """archives categories newsletter popular recommended related share subscribe
        trending""",
    "signature": "ago permalink reply says wrote répondre antworten responder",
}
# Phrases that indicate a legal notice, matched in text of any length.
_LEGAL_NOTICE_PHRASES = ("©", "Copyright", "rights reserved", "cookies", "Cookies")

CUE_FLAGS = {name: 1 << bit for bit, name in enumerate([*_LABEL_WORDS, "small_print"])}
# Cues that appear as the heading of the section they describe.
CAPTION_MASK = CUE_FLAGS["comments"] | CUE_FLAGS["advert"] | CUE_FLAGS["teasers"]

_CUE_BY_WORD = {
    word: CUE_FLAGS[name]
    for name, words in _LABEL_WORDS.items()
    for word in words.split()
}
_WORD = re.compile(r"\w+")


def detect_cues(texts: Sequence[str]) -> np.ndarray:
    """Return a bitmask of the :data:`CUE_FLAGS` detected in each text."""
    return np.array(
        [_detect_text_cues(text) if text else 0 for text in texts], np.int64
    )


def _detect_text_cues(text: str) -> int:
    cues = (
        CUE_FLAGS["small_print"]
        if any(map(text.__contains__, _LEGAL_NOTICE_PHRASES))
        else 0
    )
    if len(text) <= MAX_LABEL_CHARS:
        for word in _WORD.findall(text.lower()):
            cues |= _CUE_BY_WORD.get(word, 0)
    return cues
