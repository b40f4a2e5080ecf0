"""Test that source mixing meets the targets set by weighted budget allocation."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    prose,
    split_words,
    write_tables,
)
from tests.support import rows_of


def make_corpus() -> list[tuple]:
    rng = Random(10)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", None], [9, 1, 4, 3, 1, 2, 2], k=900
    )
    return [
        *(
            (n, prose(rng, rng.randint(1, 60)), source)
            for n, source in enumerate(sources)
        ),
        *((1000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
        (2000, None, "wordless"),
        (2001, "long " * 30_000, "one document"),
        (None, "no id", "hot"),
        *[(2002, "repeated row", "hot")] * 2,
    ]


def expected_budget_allocation(sizes: dict, budget: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path):
    sizes = Counter()
    for _, text, source in make_corpus():
        sizes[source] += len(split_words(text))
    mix_df = queries.source_mix(
        spark, write_tables(tmp_path, documents=make_document_table(make_corpus()))
    )
    rows = mix_df.collect()

    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in make_corpus()
    )
    for source, target in expected_budget_allocation(
        sizes, 1.5 * sizes.total()
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_boundary_buckets_are_refined_and_samples_nest_across_budgets(
    spark, as_if_large
):
    docs_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 'b', 'a') AS source"
    )
    weights_df = spark.sql(
        "VALUES ('a', 1.0D), ('b', NULL), ('absent', 5.0D) AS t(source, weight)"
    )
    plan = (
        plan_mix(docs_df, weights_df, budgets=[0.12345, 0.5, 3], size=lit(1))
        .toArrow()
        .to_pandas()
    )
    sampled_sizes = plan.pivot(index="doc_id", columns="budget", values="taken")

    assert list(sampled_sizes.sum()) == [12_345, 50_000, 90_000]
    assert (sampled_sizes[0.12345] <= sampled_sizes[0.5]).all()


def test_mixed_row_counts_match_plan(spark, as_if_large):
    docs_df = make_documents_df(spark, make_corpus()).withColumn(
        "meta.data", expr("map('lang', 'en')")
    )
    weights_df = spark.sql(
        "VALUES ('hot', 1), (NULL, 2), ('a', 1) AS t(source, weight)"
    )
    planned_counts = Counter()
    for doc_id, copies in rows_of(
        plan_mix(docs_df, weights_df, [0.4], 2.5), "doc_id", "copies"
    ):
        planned_counts[(doc_id,)] += copies
    mixed_df = mix_sources(docs_df, weights_df, 0.4, 2.5)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(rows_of(mixed_df, "doc_id")) == planned_counts
