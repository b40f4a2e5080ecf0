"""Document quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013), whose L1 penalty keeps the weights sparse. In each epoch, every shard updates a local copy
of the optimizer state and the updates are averaged. Scoring is a single scan with no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tallyhouse.llm.selection import row_struct
from tallyhouse.llm.words import hash_ngrams, hash_words, to_utf8_bytes
from tallyhouse.sources.scratch import materialize

_PUNCTUATION = [bytes([mark]) for mark in string.punctuation.encode()]
_REPETITION_THRESHOLDS = np.array([0.5, 0.7, 0.9])


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes text into a sparse vector of ``2 ** bits`` features."""

    bits: int = 18
    longest_ngram: int = 2

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique feature indices and their values for the full text.

        Punctuation marks are separate tokens. Each n-gram's value is the square root of its
        relative frequency, which normalizes for length. A few reserved features hold the bias
        and n-gram repetition flags, since no individual n-gram captures overall repetitiveness.
        """
        for mark in _PUNCTUATION:
            if mark in text:
                text = text.replace(mark, b" %b " % mark)
        word_hashes = hash_words(text.split())
        reserved = np.zeros(1 + self.longest_ngram * len(_REPETITION_THRESHOLDS))
        reserved[0] = 1.0
        num_buckets = (2**self.bits - len(reserved)) // self.longest_ngram
        indices = [np.arange(len(reserved))]
        values = [reserved]
        for order, repetition_flags in enumerate(
            reserved[1:].reshape(self.longest_ngram, -1)
        ):
            ngrams = hash_ngrams(word_hashes, order + 1)
            if len(ngrams):
                buckets, counts = np.unique(
                    ngrams % np.uint64(num_buckets), return_counts=True
                )
                # Expected number of occupied buckets if all n-grams were distinct.
                expected_buckets = -num_buckets * np.expm1(-len(ngrams) / num_buckets)
                repetition_flags[:] = (
                    1 - len(buckets) / expected_buckets >= _REPETITION_THRESHOLDS
                )
                indices.append(
                    buckets.astype(np.int64) + len(reserved) + order * num_buckets
                )
                values.append(np.sqrt(counts / len(ngrams)))
        return np.concatenate(indices), np.concatenate(values)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer. Its two state rows hold adjusted and squared gradient sums."""

    alpha: float = 10.0
    beta: float = 0.5
    l1: float = 0.3
    l2: float = 0.005

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, squared_grad_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )

    def step(self, state: np.ndarray, values: np.ndarray, label: float) -> np.ndarray:
        """Return the state update for one example's active features."""
        weights = self.weights(state)
        gradient = (_sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(state[1] + gradient**2) - np.sqrt(state[1])) / self.alpha
        return np.array([gradient - sigma * weights, gradient**2])


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, stored as its non-zero weights. An empty model always scores 0.5."""

    hashing: FeatureHasher
    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, P(label = 1), per row. Null text is treated as empty."""
        return docs.select(
            "doc_id", self._scorer()(to_utf8_bytes("text")).alias("score")
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        scored = docs.select(
            row_struct(), self._scorer()(to_utf8_bytes("text")).alias("score")
        )
        return scored.filter(col("score") >= threshold).select("row.*")

    def _scorer(self):
        @arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            dense_weights = np.zeros(2**self.hashing.bits)
            dense_weights[self.features] = self.weights
            vectors = (self.hashing.vector(text.as_py()) for text in texts)
            return pa.array(
                _sigmoid(
                    np.array(
                        [dense_weights[indices] @ values for indices, values in vectors]
                    )
                )
            )

        return score_batch


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 3,
    examples_per_shard: int = 2_500,
    hasher: FeatureHasher = FeatureHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``label``) from document ``text`` alone.

    Samples up to ``max_examples`` labelled ids, taking those with the smallest hashes. Null ids
    and labels other than 0 or 1 are ignored. Duplicate ids use the mean label and the
    lexicographically smallest text. The model is independent of the input partitioning.
    """
    sampled_labels = materialize(
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    num_shards = max(1, sampled_labels.count() // examples_per_shard)
    examples = materialize(
        docs.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
    )
    state = np.zeros((2, 2**hasher.bits))
    for epoch in range(epochs):
        shuffled = examples.withColumn("turn", xxhash64(lit(epoch), "doc_id"))
        state += (
            _compute_epoch_updates(shuffled, num_shards, state, hasher, optimizer)
            / num_shards
        )
    weights = optimizer.weights(state)
    return QualityModel(hasher, np.flatnonzero(weights), weights[weights != 0])


def _compute_epoch_updates(
    examples: DataFrame,
    num_shards: int,
    initial_state: np.ndarray,
    hasher: FeatureHasher,
    optimizer: FtrlOptimizer,
) -> np.ndarray:
    """Run one epoch and return the state updates summed across shards.

    Only optimizer state, at most one row per feature, is transferred between tasks and the driver.
    """
    broadcast_state = examples.sparkSession.sparkContext.broadcast(initial_state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        state = broadcast_state.value.copy()
        for text, label in zip(shard["text"], shard["label"].to_pylist()):
            indices, values = hasher.vector(text.as_py())
            state[:, indices] += optimizer.step(state[:, indices], values, label)
        delta = state - broadcast_state.value
        updated = np.flatnonzero(delta[1])
        return pa.table(
            {
                "feature": updated,
                "sums": delta[0, updated],
                "squares": delta[1, updated],
            }
        )

    # Sum as decimals so the result does not depend on shard order.
    sum_exprs = [
        f"double(sum(cast({name} AS decimal(28, 12)))) {name}"
        for name in ("sums", "squares")
    ]
    updates = (
        examples.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "feature long, sums double, squares double")
        .groupBy("feature")
        .agg(*map(expr, sum_exprs))
        .toArrow()
    )
    broadcast_state.destroy()
    total_delta = np.zeros_like(initial_state)
    total_delta[:, updates["feature"].to_numpy()] = updates["sums"], updates["squares"]
    return total_delta


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
