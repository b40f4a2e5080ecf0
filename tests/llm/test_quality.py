"""Test the quality classifier for held-out accuracy and label leakage."""

from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import FtrlOptimizer, FeatureHasher, train_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    make_label_table,
    prose,
    write_tables,
)
from tests.support import rows_of


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = Random(8)
    texts = [prose(rng, 40) for _ in range(300)]
    rows = [
        (n, text if n % 3 else text.replace(" ", " | ")) for n, text in enumerate(texts)
    ]
    return rows, [(n, int(n % 3 > 0)) for n, _ in rows]


def test_classifies_held_out_documents_accurately(spark, larger_shop):
    scores = queries.quality_scores(spark, larger_shop).toArrow().to_pandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{larger_shop}/labels.parquet")
    )
    docs = pd.read_parquet(f"{larger_shop}/documents.parquet")

    assert sorted(scores.doc_id) == sorted(docs.doc_id)
    assert (scores.held_out == scores.doc_id.map(is_held_out)).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    assert held_out.predicted[held_out.quality == 1].mean() > 0.99
    assert held_out.predicted[held_out.quality == 0].mean() < 0.1


def test_held_out_labels_do_not_leak_and_edge_cases_are_scored(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    rows += [
        *((1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "no id"),
        rows[1],
    ]
    flipped_labels = [
        (n, 1 - label if is_held_out(n) else label) for n, label in labels
    ]
    edge_case_labels = [(1001, None), (None, 1), (5001, 0), labels[1]]
    results = []
    for label_rows in (labels + edge_case_labels, flipped_labels + edge_case_labels):
        data_dir = write_tables(
            tmp_path,
            documents=make_document_table(rows),
            labels=make_label_table(label_rows),
        )
        results.append(rows_of(queries.quality_scores(spark, data_dir)))
    assert results[0] == results[1]
    assert len(results[0]) == len(rows) and all(0 <= row[2] <= 1 for row in results[0])


def test_sharded_training_produces_sparse_model_that_scores_full_text(spark):
    rows, labels = make_labelled_corpus()
    labels_df = spark.createDataFrame(make_label_table(labels)).toDF("doc_id", "label")
    model = train_quality_model(
        make_documents_df(spark, rows), labels_df, examples_per_shard=75
    )
    clean_text = prose(Random(1), 3000)
    docs_df = make_documents_df(
        spark, [(1, rows[1][1]), (2, clean_text + clean_text.replace(" ", " | ") * 9)]
    )

    assert 0 < len(model.features) < 2000
    assert rows_of(model.keep_good(docs_df, 0.5)) == rows_of(
        docs_df.where("doc_id = 1")
    )


def test_ftrl_without_regularization_matches_adagrad():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0, l2=0)
    state = np.zeros((2, 3))
    weights, squared_grad_sum = np.zeros((2, 3))
    for features in np.random.default_rng(0).normal(size=(20, 3)):
        label = float(features[0] > 0)
        state += optimizer.step(state, features, label)
        gradient = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / (1 + np.sqrt(squared_grad_sum))
    assert optimizer.weights(state) == pytest.approx(weights)


def test_features_are_unique_and_sensitive_to_word_order():
    forward, backward = (
        FeatureHasher().vector(text)[0] for text in (b"a b, b c", b"c b, b a")
    )
    assert len(set(forward)) == len(forward) and set(forward) != set(backward)
