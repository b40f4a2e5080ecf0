"""Test PII detection. All names, addresses and numbers here are fictitious."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.pii import find_personal_data, fit_span_classifier
from tallyhouse.llm.pii_labelers import build_labelers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    write_tables,
)
from tests.support import rows_of, sort_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_baseline_spans_match_regex_reference(spark, tmp_path):
    rng = Random(2)
    fragments = "a@b.cc x.y @ . - + ( ) 😀 é 1 25 256 0000255 1.2.3.4 4111111111111111 +44 5550123 _"
    texts = [
        "".join(rng.choices([*fragments.split(), " ", "\n"], k=25)) for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c+d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "4111 1111-1111 1111",
    ]
    rows = [
        *enumerate(texts),
        (None, "x@y.zz"),
        (0, texts[0]),
        (0, "other@text.example"),
    ]
    data_dir = write_tables(tmp_path, documents=make_document_table(rows))
    results = rows_of(queries.personal_data(spark, data_dir))

    expected = []
    for doc_id, text in rows:
        spans = find_baseline_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in BASELINE_DETECTORS
        )
        expected.append(
            (doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), spans)
        )
    actual = [
        (
            *r[:-1],
            [s for s in r[-1].split(",") if s.split(":")[0] in BASELINE_DETECTORS],
        )
        for r in results
    ]
    assert actual == sort_rows(expected)


def test_labelers_detect_pii_without_false_positives_on_lookalikes_or_long_runs(spark):
    cases = {
        "Dear Zorvan Quillet, thank you.": [("name", "Zorvan Quillet")],
        "we met Alice Johnson there": [("name", "Alice Johnson")],
        "call me on (415) 555-0134 today": [("local_phone", "(415) 555-0134")],
        "call +1 (415) 555-0134 today": [("phone", "+1 (415) 555-0134")],
        "SSN: 219-09-9999": [("ssn", "219-09-9999")],
        "pay to GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "born on 1984-02-29 in town": [("birth_date", "1984-02-29")],
        "lives at 12 Juniper Lane now": [("address", "12 Juniper Lane")],
        "my account no. 55501234987": [("account", "55501234987")],
        "published on 1984-02-29 under the General Public License": [],
        "order number 5550123498765431 and part 219-09-9999": [],
        "the John Smith Foundation, Quiet Words": [],
        "7" * 200_000 + " and " + "a" * 200_000 + " @ x@y.zz": [("email", "x@y.zz")],
        "1 " * 100_000 + "Aa " * 100_000: [],
        "10.0.0.1, " * 5000: [("ip", "10.0.0.1")] * 5000,
    }
    spans_by_doc = dict(
        find_personal_data(make_documents_df(spark, enumerate(cases))).collect()
    )
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans_by_doc[doc_id]
        ] == expected


def test_estimates_labeler_reliability_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = dict(zip(build_labelers(), [0.95, 0.9, 0.8, 0.7, 0.6, 0.85]))
    true_labels = rng.choice([-1, 1], 20_000)
    votes = {
        name: true_labels
        * rng.choice(
            [1, -1, 0], len(true_labels), p=[accuracy / 2, (1 - accuracy) / 2, 0.5]
        )
        for name, accuracy in accuracies.items()
    }
    features = [[0, 1 if label > 0 else 2] for label in true_labels]
    model = fit_span_classifier(
        spark.createDataFrame(pa.table(votes | {"looks": features}))
    )

    for name, reliability in model.reliability.items():
        assert reliability == pytest.approx(accuracies[name], abs=0.04)
    assert model.weights[1] > 0 > model.weights[2]


def test_empty_input_returns_empty_result(spark):
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()
