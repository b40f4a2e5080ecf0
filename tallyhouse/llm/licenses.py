"""License detection using an exact set-containment join of text blocks with notice templates.

Tokens are word bigrams. Blocks overlap by half, so a notice always fits within one block regardless
of line wrapping. With tokens sorted by ascending corpus frequency, length, prefix and positional
filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) prune most
candidates with no false negatives. The texts are read once and never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import compress, count, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    element_at,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from tallyhouse.llm.tasks import map_slices
from tallyhouse.llm.words import to_utf8_bytes
from tallyhouse.sources.scratch import materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else ord(" ") for b in range(256)
).lower()
_SCAN_SCHEMA = """doc_id long, n_words long, mentions array<struct<word: long, label: string>>,
    blocks array<struct<word: long, tokens: array<int>>>"""
_INDEX_SCHEMA = "token int, tokens_left int, needed int, template array<int>, label string, family string"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find license notices in every row of ``docs`` (``doc_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, indexed from 0. Returns ``doc_id``,
    ``n_words`` and two arrays sorted by word offset:

    - ``mentions`` (``word``, ``label``): the start offset of every occurrence of ``phrases``;
    - ``notices`` (``word``, ``label``, ``containment``): the start offset of every block containing
      at least a ``threshold`` fraction of a template's tokens. A block is four times as long as the
      longest template. Only the best matches per block and family are kept, including ties.

    Null text has no words. Duplicate rows and null ids each produce a result. Empty input returns
    an empty DataFrame. Templates are broadcast, since their size is independent of the corpus.
    """
    template_words = [_tokenize(template.text.encode()) for template in templates]
    if not 0 < threshold <= 1 or min(map(len, template_words), default=0) < 2:
        raise ValueError(
            "templates of two or more words and a threshold in (0, 1] are needed"
        )
    bigrams = sorted({bigram for words in template_words for bigram in pairwise(words)})
    vocabulary = dict(zip(bigrams, count(1)))
    stride = 2 * max(map(len, template_words))
    padded_phrases = {
        _join_and_pad(_tokenize(phrase.encode())): label
        for phrase, label in phrases.items()
    }

    def scan_batch(rows: list[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = _tokenize(text)
            mentions = sorted(_find_mentions(_join_and_pad(words), padded_phrases))
            yield doc_id, len(words), mentions, _build_blocks(words, vocabulary, stride)

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text"))
    scanned = materialize(
        map_slices(texts, scan_batch, _SCAN_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    token_sets = [
        {vocabulary[bigram] for bigram in pairwise(words)} for words in template_words
    ]
    matches = _containment_join(
        scanned.select("row", inline("blocks")),
        dict(zip(templates, token_sets)),
        threshold,
    )
    max_containment = F.max("containment").over(
        Window.partitionBy("row", "word", "family")
    )
    notices = (
        matches.withColumn("closest", max_containment)
        .filter("containment = closest")
        .groupBy("row")
        .agg(
            expr("sort_array(collect_set(struct(word, label, containment))) AS notices")
        )
    )
    return scanned.join(notices, "row", "left").selectExpr(
        "doc_id", "n_words", "mentions", "coalesce(notices, array()) AS notices"
    )


def _containment_join(
    blocks: DataFrame, templates: Mapping[LicenseTemplate, set[int]], threshold: float
) -> DataFrame:
    token_counts = (
        blocks.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(token_counts.collect())
    tokens_by_frequency = sorted(
        set().union(*templates.values()), key=lambda t: (frequency.get(t, 0), t)
    )
    rank = dict(zip(tokens_by_frequency, count()))

    # Prefix filter: a block that meets the threshold must contain one of the template's rarest tokens.
    entries = []
    for template, tokens in templates.items():
        ranks = sorted(rank[token] for token in tokens)
        required_overlap = math.ceil(
            Fraction(threshold).limit_denominator(10**6) * len(ranks)
        )
        for position, token in enumerate(ranks[: len(ranks) - required_overlap + 1]):
            family = template.family or template.label
            entries.append(
                (
                    token,
                    len(ranks) - position,
                    required_overlap,
                    ranks,
                    template.label,
                    family,
                )
            )
    index = blocks.sparkSession.createDataFrame(entries, _INDEX_SCHEMA)
    min_overlap = min(required_overlap for _, _, required_overlap, *_ in entries)

    ranks = lit([rank[token] for token in sorted(rank)])
    ranked_tokens = sort_array(
        transform("tokens", lambda token: element_at(ranks, token))
    )
    prefix = F.slice("tokens", 1, size("tokens") - min_overlap + 1)
    probes = (
        blocks.filter(size("tokens") >= min_overlap)
        .withColumn("tokens", ranked_tokens)
        .select("*", posexplode(prefix).alias("place", "token"))
    )
    return (
        probes.join(broadcast(index), "token")
        .filter(
            "size(tokens) >= needed AND least(size(tokens) - place, tokens_left) >= needed"
        )
        .withColumn("common", array_intersect("template", "tokens"))
        # The join emits a pair once per shared prefix token. Deduplicate by keeping the rarest.
        .filter("size(common) >= needed AND array_min(common) = token")
        .selectExpr(
            "row",
            "word",
            "label",
            "family",
            "size(common) / size(template) containment",
        )
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def _find_mentions(
    padded_text: bytes, phrases: Mapping[bytes, str]
) -> Iterator[tuple[int, str]]:
    for phrase, label in phrases.items():
        word_offset, position = -1, 0
        while (match_start := padded_text.find(phrase, position)) >= 0:
            word_offset += padded_text.count(b" ", position, match_start + 1)
            position = match_start + 1
            yield word_offset, label


def _build_blocks(
    words: list[bytes], vocabulary: Mapping[tuple, int], stride: int
) -> list[tuple]:
    """Return each block's starting word offset and its tokens that occur in any template."""
    tokens = list(map(vocabulary.get, pairwise(words)))
    blocks = defaultdict(set)
    for position in compress(count(), tokens):
        start = position - position % stride
        blocks[start].add(tokens[position])
        blocks[max(start - stride, 0)].add(tokens[position])
    return [(start, list(block_tokens)) for start, block_tokens in blocks.items()]
