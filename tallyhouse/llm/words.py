"""Text, word and n-gram helpers. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)
from xxhash import xxh3_64_intdigest

_WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(column: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(column), lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Fast path: lower() is equivalent to translate() on ASCII text and many times faster.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def word_count(column: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(_WORD)).cast("long")


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash for each word n-gram, in text order."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        hashes = mix_bits(hashes) + word_hashes[offset : offset + num_ngrams]
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(29))
