"""Normalization and fuzzy matching of personal names. The functions take column names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    levenshtein,
    lower,
    regexp_replace,
    translate,
    when,
)

# Russian and Ukrainian transliteration, as in machine-readable passports (ICAO Doc 9303).
_CYRILLIC_TO_LATIN = (
    "а=a б=b в=v г=g ґ=g д=d е=e ё=e є=ie ж=zh з=z и=i і=i ї=i й=i к=k л=l м=m н=n о=o п=p р=r с=s "
    "т=t у=u ф=f х=kh ц=ts ч=ch ш=sh щ=shch ъ=ie ы=y ь= э=e ю=iu я=ia"
)
# Latin letters that Unicode doesn't decompose into a base letter and an accent.
_SPECIAL_LATIN = "æ=ae đ=d ð=d ı=i ł=l ø=o œ=oe ß=ss þ=th"
# Unicode blocks containing accented Latin letters.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def _build_transliteration_map() -> dict[str, str]:
    letters = filter(
        str.islower, (chr(code) for block in _LATIN_BLOCKS for code in block)
    )
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    overrides = dict(
        pair.split("=") for pair in f"{_CYRILLIC_TO_LATIN} {_SPECIAL_LATIN}".split()
    )
    return {
        letter: base for letter, base in bases.items() if base.isascii()
    } | overrides


_TRANSLITERATION_MAP = _build_transliteration_map()


def normalize_name(name_col: str) -> Column:
    """Lowercase, transliterate Cyrillic and strip accents and non-letters; return null if empty."""
    char_map = {
        letter: latin
        for letter, latin in _TRANSLITERATION_MAP.items()
        if len(latin) == 1
    }
    expr = f"translate(lower({name_col}), '{''.join(char_map)}', '{''.join(char_map.values())}')"
    for letter, latin in _TRANSLITERATION_MAP.items():
        if letter not in char_map:
            expr = f"replace({expr}, '{letter}', '{latin}')"
    normalized = F.expr(rf"nullif(regexp_replace({expr}, r'\P{{L}}', ''), '')")
    # Fast path: most names contain only ASCII letters and just need lowercasing.
    return when(col(name_col).rlike(r"\A[A-Za-z]+\z"), lower(name_col)).otherwise(
        normalized
    )


def phonetic_key(normalized_col: str) -> Column:
    """Build a phonetic key shared by common transliterations: Alexei and Aleksey both give alks."""
    respelled = regexp_replace(regexp_replace(normalized_col, "x", "ks"), "ph", "f")
    prefix_normalized = regexp_replace(respelled, "^[aeijouy]+", "a")
    consonants = regexp_replace(prefix_normalized, r"\B[aehijouy]", "")
    return regexp_replace(translate(consonants, "cqwz", "kkvs"), r"(.)\1++", "$1")


def edit_similarity(left: str, right: str, sound_alike: Column) -> Column:
    """Return 1 - Levenshtein distance / length of the longer name, or null if either is null.

    The distance is halved where ``sound_alike`` is true.
    """
    distance = levenshtein(left, right) / greatest(length(left), length(right))
    return 1 - distance * when(sound_alike, 0.5).otherwise(1.0)
