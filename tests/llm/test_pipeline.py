"""Test that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    make_label_table,
    prose,
    split_words,
    write_tables,
)
from tests.support import rows_of


def test_injected_documents_are_dropped_at_expected_stage(spark, tmp_path):
    rng = Random(11)
    clean = [(n, prose(rng, 150), ("a", "b", None)[n % 3]) for n in range(200)]
    low_quality = [
        (200 + n, prose(rng, 80).replace(" ", " ### "), "a") for n in range(60)
    ]
    duplicates = [(300 + n, text.capitalize(), "b") for n, text, _ in clean[:20]]
    near_duplicates = [(400 + n, f"{text} ka", "b") for n, text, _ in clean[10:40]]
    edge_cases = [
        (500 + n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(rng, 6000)])
    ]
    rows = [
        *clean,
        *low_quality,
        *duplicates,
        *near_duplicates,
        *edge_cases,
        clean[50],
        (None, prose(rng, 99), "a"),
    ]
    labels = make_label_table(
        (row[0], int(row[0] < 200)) for row in clean + low_quality
    )
    data_dir = write_tables(
        tmp_path, documents=make_document_table(rows), labels=labels
    )

    results = [make_documents_df(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    *doc_dfs, packed_df = results
    assert all(df.dtypes == doc_dfs[0].dtypes for df in doc_dfs)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(rows_of(df, "doc_id", "text")) for df in doc_dfs
    )

    def get_ids(docs) -> set:
        return {row[0] for row in docs}

    def count_words(docs: Counter) -> int:
        return sum(len(split_words(text)) for _, text in docs.elements())

    assert get_ids(raw - filtered) - get_ids(edge_cases) == get_ids(low_quality)
    assert get_ids(filtered - exact_deduped) - get_ids(edge_cases) == get_ids(
        duplicates
    ) | {50}
    assert get_ids(exact_deduped - near_deduped) == get_ids(near_duplicates)
    assert get_ids(near_deduped) >= get_ids(clean) | {None}
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(near_deduped), rel=0.06
    )
    assert sum(
        n_tokens for (n_tokens,) in rows_of(packed_df, "n_tokens")
    ) == count_words(mixed)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=make_document_table([]), labels=make_label_table([])
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
