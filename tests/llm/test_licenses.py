"""Test license scanning against a brute-force comparison of every block with every template."""

import re
from itertools import pairwise
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_document_table,
    make_documents_df,
    prose,
    write_tables,
)
from tests.support import rows_of, sort_rows


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.mark.parametrize("percent", [50, 80])
def test_prefilters_do_not_drop_matching_blocks(spark, percent):
    rng = Random(percent)
    templates = [
        LicenseTemplate(f"t{n}", template.text)
        for n, template in enumerate(LICENSE_TEMPLATES)
    ]

    def make_noisy_notice() -> str:
        notice = rng.choice(templates).text.split()
        return " ".join(word if rng.random() > 0.1 else "zzz" for word in notice)

    texts = [
        " ".join(
            f"{prose(rng, rng.randint(0, 70))} {make_noisy_notice()}" for _ in range(3)
        )
        for _ in range(150)
    ]
    notices_by_doc = dict(
        scan_licenses(
            make_documents_df(spark, enumerate(texts)),
            templates,
            threshold=percent / 100,
        )
        .select("doc_id", "notices")
        .collect()
    )

    stride = 2 * max(len(words(template.text)) for template in templates)
    for doc_id, text in enumerate(texts):
        expected = []
        for start in range(0, len(words(text)), stride):
            block_bigrams = set(pairwise(words(text)[start : start + 2 * stride + 1]))
            for label, notice, _ in templates:
                template_bigrams = set(pairwise(words(notice)))
                if 100 * len(block_bigrams & template_bigrams) >= percent * len(
                    template_bigrams
                ):
                    expected.append(
                        (
                            start,
                            label,
                            len(block_bigrams & template_bigrams)
                            / len(template_bigrams),
                        )
                    )
        assert [tuple(notice) for notice in notices_by_doc[doc_id]] == sorted(expected)
    assert sum(map(len, notices_by_doc.values())) > 300


def test_reports_phrase_positions_and_notice_labels(spark, tmp_path):
    lgpl_notice = next(
        t.text
        for t in LICENSE_TEMPLATES
        if t.label == "lgpl" and "redistribute" in t.text
    )
    labels = {
        **dict.fromkeys(EDGE_CASE_TEXTS, ""),
        "MIT\nLicense; mit_license, submit license, mit licenseé": "mit",
        "cc cc by-NC 4.0": "cc-by,cc-by-nc",
        lgpl_notice: "lgpl",
        lgpl_notice.replace("Lesser ", "").replace(" ", "\n# "): "gpl",
        "filler " * 100_000
        + "All Rights Reserved. Apache License": "all-rights-reserved,apache",
    }
    rows = [*enumerate(labels), (None, "cc cc by-NC 4.0"), (1, "")]
    expected = []
    for doc_id, text in rows:
        tokens = words(text)
        matches = [
            (n, label)
            for phrase, label in LICENSE_PHRASES.items()
            for n in range(len(tokens))
            if tokens[n : n + phrase.count(" ") + 1] == phrase.split()
        ]
        bounds = (agg((n for n, _ in matches), default=None) for agg in (min, max))
        phrase_labels = ",".join(sorted({label for _, label in matches}))
        score = float(bool(labels[text]))
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matches),
                *bounds,
                phrase_labels,
                labels[text],
                score,
            )
        )

    data_dir = write_tables(tmp_path, documents=make_document_table(rows))
    assert rows_of(queries.license_labels(spark, data_dir)) == sort_rows(expected)


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
