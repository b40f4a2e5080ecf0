"""PII type definitions and heuristic labeling functions that vote on candidate spans.

Each candidate has a ``kind``, a ``value`` and short ``before`` and ``after`` context windows.
Patterns repeat groups only possessively and do not restart inside a run that just failed to match,
which avoids recursion and quadratic time in Java's regex engine for any input length.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

# Common given names and surnames in English, French, German and Spanish.
_GIVEN_NAMES = """alice ana anna antonio barbara bob carlos carmen charles claire daniel david elena
    elizabeth emily emma hans james jane javier jean jennifer jessica john jose joseph juan julia
    karen klaus laura linda lucas maria marie mark mary michael paul peter pierre richard robert
    sarah sofia sophie stefan susan thomas ursula william"""
_SURNAMES = """anderson becker bernard brown davis doe dubois dupont fernandez fischer garcia
    gonzalez hernandez jackson johnson jones lopez martin martinez meyer miller moore moreau müller
    perez rodriguez sanchez schmidt schneider smith taylor thompson wagner weber williams wilson"""
# Words that mark a capitalised phrase as a place, an organisation or a document.
_NON_PERSON_WORDS = """act avenue bank city college company corporation county foundation hospital inc
    institute licence license ltd museum road school states street university"""
# Words that directly precede a person's name.
_SALUTATIONS = (
    "dear mr mrs ms miss dr prof herr frau monsieur madame señor señora contact regards"
)
# Words that mark the following number as a non-personal identifier.
_NON_PII_CUES = """build firmware invoice isbn order part ref release section serial sku tracking v
    version"""
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo"
_IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
_STREET_TYPES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Way"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "regexp_replace(value, '[^0-9]', '')"
# Luhn checksum: from the right, replace every second digit with the digit sum of its double.
_PASSES_LUHN = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''),
        (d, i) -> int(if(i % 2 = 0, d, translate(d, '0123456789', '0246813579')))),
    0, (total, d) -> total + d) % 10 = 0"""
# IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97.
_PASSES_MOD_97 = """aggregate(
    split(replace(substr(value, 5) || left(value, 4), ' '), ''),
    0, (rest, c) -> int(rest || conv(c, 36, 10)) % 97) = 1"""


def _build_word_pattern(words: str) -> str:
    return rf"\b(?:{'|'.join(words.split())})\b"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII type.

    ``needs`` is a prefilter regex: only texts that match it are searched for ``pattern``.
    ``is_well_formed`` is a SQL predicate on ``value``, null when the format is inconclusive.
    ``known`` is the gazetteer pattern and ``cues`` are context keywords that precede a value.
    Well-formed matches of a base kind are always treated as PII.
    """

    name: str
    pattern: str
    cues: str
    needs: str = "[0-9]"
    is_well_formed: str = "NULL"
    known: str | None = None
    is_base: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="email mail contact write",
        needs="@",
        is_well_formed="true",
        known=f"@{_build_word_pattern(_MAIL_PROVIDERS)}",
        is_base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="ip address host client login",
        is_well_formed=f"value RLIKE '^({_OCTET}[.]){{3}}{_OCTET}$'",
        is_base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        cues="card visa mastercard credit debit",
        is_well_formed=f"if(length({_DIGITS}) IN (16, 17, 18, 19), {_PASSES_LUHN}, false)",
        known="^(4|5[1-5]|6011)[0-9 -]{12}",
        is_base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues="phone telephone tel call mobile fax",
        is_well_formed=f"{_DIGITS} RLIKE '^.{{8,15}}$'",
        known=r"^\+(1|33|34|44|49)\b",
        is_base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        cues="phone telephone tel call mobile fax",
        is_well_formed="value RLIKE '^[(]?[2-9]..[^0-9]+[2-9]'",
    ),
    PiiKind(
        "account",
        r"(?<![0-9])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{8,19})(?![0-9])",
        cues="account acct card passport konto compte cuenta",
        is_well_formed=f"if(length({_DIGITS}) = 16, true, NULL)",
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        cues="ssn social security taxpayer",
        is_well_formed="NOT value RLIKE '^(000|666|9)|-00-|-0000'",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        cues="iban account bank transfer",
        is_well_formed=_PASSES_MOD_97,
        known=f"^({'|'.join(_IBAN_COUNTRIES.split())})",
    ),
    PiiKind(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        cues="born birth birthday dob geboren",
    ),
    PiiKind(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_build_word_pattern(_STREET_TYPES)}",
        cues="address lives live resides home",
        is_well_formed="true",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?i){_build_word_pattern(_SALUTATIONS)})"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++",
        cues=f"{_SALUTATIONS} name signed",
        needs=" ",
        known=f"{_build_word_pattern(_GIVEN_NAMES)} | {_build_word_pattern(_SURNAMES)}$",
    ),
)
BASE_PII_KINDS = [kind.name for kind in PII_KINDS if kind.is_base]

# Prior accuracy of each labeling function, before it is re-estimated from the corpus.
PRIOR_RELIABILITY = {
    "regex_format": 0.8,
    "regex_placeholder": 0.9,
    "gazetteer": 0.85,
    "context_cue": 0.8,
    "context_thing": 0.9,
    "context_glued": 0.9,
}


def build_labelers() -> dict[str, Column]:
    """Build a vote column per labeling function: 1 for PII, -1 for not PII, 0 to abstain."""
    value = col("value")
    before = col("before")
    after = col("after")
    is_well_formed = _case_by_kind(
        {kind: expr(kind.is_well_formed) for kind in PII_KINDS}
    )
    is_known = _case_by_kind(
        {kind: value.rlike(f"(?iu){kind.known}") for kind in PII_KINDS if kind.known}
    )
    cue_patterns = {
        kind: f"(?iu){_build_word_pattern(kind.cues)}.{{0,16}}$" for kind in PII_KINDS
    }
    has_cue = _case_by_kind(
        {kind: before.rlike(pattern) for kind, pattern in cue_patterns.items()}
    )
    is_non_person = (col("kind") == "name") & value.rlike(
        f"(?i){_build_word_pattern(_NON_PERSON_WORDS)}"
    )
    is_placeholder = value.rlike(r"^(?:[0 .-]++$|127\.0\.0\.1$|1234.?5678|no-?reply@)")
    is_partial_token = before.rlike(r"[\p{L}\p{N}_/]\z") | after.rlike(
        r"^[\p{L}\p{N}_]"
    )
    has_non_pii_cue = before.rlike(
        rf"(?i){_build_word_pattern(_NON_PII_CUES)}(?: (?:id|no|number))?\W{{0,3}}\z"
    )
    votes = {
        "regex_format": is_well_formed.cast("int") * 2 - 1,
        "regex_placeholder": when(is_placeholder, -1),
        "gazetteer": when(is_non_person, -1).when(is_known, 1),
        "context_cue": when(has_cue, 1),
        "context_thing": when(has_non_pii_cue, -1),
        "context_glued": when(is_partial_token, -1),
    }
    return {name: coalesce(vote, lit(0)) for name, vote in votes.items()}


def _case_by_kind(conditions: dict[PiiKind, Column]) -> Column:
    cases = (
        when(col("kind") == kind.name, condition)
        for kind, condition in conditions.items()
    )
    return coalesce(*cases)
