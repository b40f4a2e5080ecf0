"""Test exact deduplication against SQL and pure-Python reference implementations."""

from collections import defaultdict

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    write_tables,
)
from tests.support import assert_matches_reference_sql, rows_of, sort_rows

LONG_TEXT = "x" * 300_000
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "Élan Élan",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT.upper() + "A",
        ]
    ),
    *((100 + n, "the hot text" if n % 3 else f"text {n % 50}") for n in range(300)),
    (900, "repeated row"),
    (900, "repeated row"),
    (900, "text 3"),
    (None, "text 6"),
    (None, "no id"),
]


@pytest.mark.parametrize("rows", [None, ROWS, []], ids=["sample", "odd", "empty"])
def test_duplicate_groups_match_reference_sql(spark, sample_shop, tmp_path, rows):
    data_dir = (
        sample_shop
        if rows is None
        else write_tables(tmp_path, documents=make_document_table(rows))
    )
    groups_df = queries.exact_duplicate_groups(spark, data_dir)
    assert_matches_reference_sql(groups_df, "exact_duplicate_groups", data_dir)


def test_hash_collisions_do_not_merge_distinct_texts(spark, as_if_large):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: min(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    docs_df = make_documents_df(spark, ROWS)

    groups_df = find_exact_duplicates(docs_df, hash_bits=4)
    assert rows_of(groups_df, "doc_id", "keep_id", "group_size") == sort_rows(
        (doc_id, keep_ids[text], len(ids))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
    deduped_df = drop_exact_duplicates(docs_df, hash_bits=4)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows_of(deduped_df.fillna(""), "text", "doc_id") == sort_rows(
        keep_ids.items()
    )
