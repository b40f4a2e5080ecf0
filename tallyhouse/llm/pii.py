"""PII detection by weak supervision, using only built-in Spark functions.

Broad patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. No
ground truth is needed: expectation-maximisation estimates each labeler's reliability and jointly
trains a classifier on span features (Raykar et al., "Learning From Crowds", 2010). Spark counts the
candidates of the whole corpus by votes and features. These counts are sufficient statistics for
the fit, and there are at most about 50,000 of them regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    expr,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.pii_labelers import (
    BASE_PII_KINDS,
    PII_KINDS,
    PRIOR_RELIABILITY,
    build_labelers,
)
from tallyhouse.llm.words import text_or_empty
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

_CONTEXT_WINDOW_CHARS = 40
# Per kind: a bias, four length buckets, with or without separators, four types of left context.
_FEATURES_PER_KIND = 11
# Strength of the prior, as a pseudo-count of spans.
_PRIOR_SPANS = 20


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted model: each labeler's vote accuracy (``reliability``) and the feature ``weights``."""

    reliability: dict[str, float]
    weights: list[float]

    def probability(self) -> Column:
        """Return the probability that a row from :func:`apply_labelers` is PII."""
        weights = lit(self.weights)
        log_odds = aggregate(
            "looks", lit(0.0), lambda acc, feature: acc + weights[feature]
        )
        for labeler, accuracy in self.reliability.items():
            log_odds += col(labeler) * float(_logit(accuracy))
        return 1 / (1 + exp(-log_odds))


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for every row of ``docs``.

    A span has ``kind``, ``start`` and exclusive ``end`` in code points, ``probability`` and
    ``is_base``; spans are ordered by kind, then start. Base spans (well-formed e-mail and IP
    addresses, card and phone numbers) are always reported. Any other span is reported if a labeler
    votes for it, its probability is above ``threshold`` and it overlaps no base span.

    A null text has no spans. Duplicate rows each get their spans but count once in training, and a
    null id is treated like any other. Empty input returns an empty result.
    """
    candidates = materialize(apply_labelers(docs))
    is_base_kind = col("kind").isin(BASE_PII_KINDS)
    scored = candidates.withColumns(
        {
            "probability": fit_span_classifier(candidates).probability(),
            "is_base": is_base_kind,
        }
    )
    is_likely = (greatest(*PRIOR_RELIABILITY) > 0) & (col("probability") > threshold)
    accepted = scored.filter(
        when(is_base_kind, col("regex_format") > 0).otherwise(is_likely)
    )

    span = struct("kind", "start", "end", "probability", "is_base").alias("span")
    sorted_spans = sort_array(collect_list(struct("kind_number", span)))["span"]
    doc_spans = (
        _drop_base_span_overlaps(accepted)
        .groupBy("document")
        .agg(sorted_spans.alias("spans"))
    )
    return lookup(
        docs.select(_document_key()), materialize(doc_spans), ["document"]
    ).select("document.doc_id", coalesce("spans", array()).alias("spans"))


def apply_labelers(docs: DataFrame) -> DataFrame:
    """Return the votes and feature indices (``looks``) of each candidate with at least one vote."""
    votes = build_labelers()
    candidates = _extract_candidates(docs).withColumns(
        votes | {"looks": _feature_indices()}
    )
    has_vote = greatest(*map(F.abs, votes)) > 0
    return candidates.filter(has_vote).drop("value", "before", "after")


def fit_span_classifier(
    candidates: DataFrame, iterations: int = 50, shrinkage: float = 0.5
) -> SpanClassifier:
    """Estimate labeler reliabilities and feature weights from the votes, without ground truth.

    ``shrinkage`` is the L2 penalty on a kind's weights per candidate of that kind. It keeps features
    from outweighing the labelers in a corpus where nearly all candidates of a kind agree.
    """
    groups = sorted(candidates.groupBy("looks", *PRIOR_RELIABILITY).count().collect())
    counts = np.array([group["count"] for group in groups], float)
    features = np.zeros((len(groups), len(PII_KINDS) * _FEATURES_PER_KIND))
    votes = np.zeros((len(groups), len(PRIOR_RELIABILITY)))
    for row, group in enumerate(groups):
        features[row, group.looks] = 1
        votes[row] = [group[labeler] for labeler in PRIOR_RELIABILITY]

    prior = np.array(list(PRIOR_RELIABILITY.values()))
    kind_counts = (counts @ features)[::_FEATURES_PER_KIND].repeat(_FEATURES_PER_KIND)
    penalty = _PRIOR_SPANS + shrinkage * kind_counts
    # A single vote only confirms itself, so estimate reliability from spans with multiple votes.
    multi_vote_counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliability = prior
    weights = np.zeros(features.shape[1])
    for _ in range(iterations):
        posterior = _sigmoid(features @ weights + votes @ _logit(reliability))
        correct_votes = (multi_vote_counts * posterior) @ (votes > 0) + (
            multi_vote_counts * (1 - posterior)
        ) @ (votes < 0)
        reliability = (correct_votes + _PRIOR_SPANS * prior) / (
            multi_vote_counts @ np.abs(votes) + _PRIOR_SPANS
        )
        reliability = reliability.clip(0.6, 0.99)
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.diag(penalty)
        gradient = features.T @ (counts * (posterior - predicted)) - penalty * weights
        weights = weights + np.linalg.solve(hessian, gradient)
    return SpanClassifier(
        dict(zip(PRIOR_RELIABILITY, reliability.tolist())), weights.tolist()
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64(text_or_empty("text")).alias("text_hash")).alias(
        "document"
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Extract each kind's leftmost non-overlapping matches, with offsets from cumulative lengths."""
    text = col("text")
    prefilter_columns = {
        pattern: f"has_{n}"
        for n, pattern in enumerate(sorted({k.needs for k in PII_KINDS}))
    }
    match_exprs = [
        when(
            col(prefilter_columns[kind.needs]) & text.rlike(kind.pattern),
            struct(
                lit(kind_number).alias("kind_number"),
                lit(kind.name).alias("kind"),
                regexp_extract_all(text, lit(kind.pattern), 0).alias("value"),
                split(text, kind.pattern).alias("gap"),
            ),
        )
        for kind_number, kind in enumerate(PII_KINDS)
    ]
    next_gap = F.slice("gap", 2, size("gap")).alias("next_gap")
    partition_keys = ["document", "kind_number", "kind"]
    matches = (
        docs.select(
            _document_key(),
            text,
            *(text.rlike(p).alias(name) for p, name in prefilter_columns.items()),
        )
        .select("document", inline(array(*match_exprs)))
        .select(
            *partition_keys,
            posexplode(arrays_zip("value", "gap", next_gap)).alias("nth", "hit"),
        )
        .filter("hit.value IS NOT NULL")
        .selectExpr(
            *partition_keys,
            "nth",
            "hit.value AS value",
            "length(hit.gap) + length(hit.value) AS advance",
            f"right(hit.gap, {_CONTEXT_WINDOW_CHARS}) AS before",
            f"left(hit.next_gap, {_CONTEXT_WINDOW_CHARS}) AS after",
        )
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy(*partition_keys).orderBy("nth"))
    offsets = {"start": end - length("value"), "end": end}
    return matches.withColumns(offsets).drop("nth", "advance")


def _feature_indices() -> Column:
    """Return the indices of a candidate's active features. No labeler uses these features."""
    left_context_type = r"""CASE WHEN before RLIKE '[:=] *$' THEN 0 WHEN before RLIKE '["(<]$' THEN 1
        WHEN before RLIKE '(^|[.!?\\n]) *$' THEN 2 ELSE 3 END"""
    feature_offsets = [
        "0",
        "1 + least(int(length(value) / 8), 3)",
        "5 + int(value RLIKE '[ -]')",
        f"7 + {left_context_type}",
    ]
    return array(
        *(
            expr(f"kind_number * {_FEATURES_PER_KIND} + {offset}")
            for offset in feature_offsets
        )
    )


def _drop_base_span_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("document")
    is_base = col("is_base")
    last_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (last_end > col("start")) | (next_start < col("end"))
    return spans.withColumn("overlaps", overlaps).filter(
        "is_base OR `overlaps` IS NOT TRUE"
    )


def _sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def _logit(probability):
    return np.log(probability / (1 - probability))
