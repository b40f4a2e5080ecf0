"""Test main text extraction on synthetic pages held out from training."""

import html
import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.boosting import fit_boosted_trees
from tallyhouse.llm.html_extraction import decode, extract_main_text, train_extractor
from tallyhouse.llm.page_layouts import MAIN_WORD, generate_synthetic_page
from tests.llm.sites import SITE_KINDS, generate_site_page
from tests.llm.support import prose, with_conflicting_columns
from tests.support import rows_of

A, B, C, X = (prose(Random(seed), 45) for seed in range(4))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
PAGES = {
    f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article><h1>Title</h1>
    <p>{A}<p>Short.<aside>{X}</aside><p>{B}</article><section id=comments><article><p>{X}</article>
    </section></main><footer>{X}</footer>""": f"Title {A} Short. {B}",
    f"""<div id="cookieBanner">{X}<button>OK</button></div><div class="wrap has-sidebar">
    <div class="entry-content"><h2>Title</h2><div>{A}</div><div class="ad-slot">{X}</div>
    <ul><li>one<li>two</ul><div>{B}</div></div><div class="sidebar"><p>{X}</p></div></div>
    <div class="comments">{f"<div><p>{X} {X}</p></div>" * 9}</div>""": f"Title {A} one two {B}",
    f"""<div class=c1><ul>{LINKS}</ul></div><div class=c2><h1>Title</h1><p>{A}</p><p>{B}</p>
    <p>{C}</p></div><div class=c3>© 2024 <a href=/>Imprint</a></div>""": f"Title {A} {B} {C}",
    f"""<table><tr><td colspan=2><b>Site</b> <a href=/>Home</a><tr><td><ul>{LINKS}</ul>
    <td><h1>Title</h1>{A}<br><br>{B}<tr><td>© 2024 Site</table>""": f"Title {A} {B}",
    f"""<ARTICLE><P title="a > b">{A} un<b>bro</b>ken&nbsp;&amp;lt; &#x1F600; 1 < 2<br>next
    <script>document.write("</article><p>no")</script><!-- <p>no --><style>p {{}}</style>
    <span style="display: none">no</span><form><label>Mail</label><input></form>
    <p>{B}""": f"{A} unbroken &lt; 😀 1 < 2 next {B}",
    f"<article>{f'<p>{A}</p>' * 3000}<p>{B}</p></article>": " ".join([A] * 3000 + [B]),
    f"{'<div>' * 3000}<article><p>{A} &#{'9' * 5000};</p></article><a href='": f"{A} �",
    f"<nav><ul>{LINKS}</ul></nav><footer>{X}</footer>": "",
    "": "",
    None: "",
}


def make_pages_df(spark, pages):
    columns = {"page_id": np.arange(len(pages)), "html": pa.array(pages, pa.string())}
    return spark.createDataFrame(with_conflicting_columns(pa.table(columns)))


def extract_texts(spark, model, pages) -> list[str]:
    return [
        text
        for _, text in rows_of(
            extract_main_text(make_pages_df(spark, pages), model, ["page_id"])
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_pages_df(spark, []))


def test_extracts_main_text_from_handwritten_pages(spark, model):
    assert extract_texts(spark, model, list(PAGES)) == list(PAGES.values())
    assert extract_texts(spark, model, []) == []


def test_precision_and_recall_on_held_out_layouts(spark, model):
    pages = [generate_synthetic_page(seed) for seed in range(50_000, 50_400)]
    extracted_text = " ".join(extract_texts(spark, model, pages))
    true_positives = extracted_text.count(MAIN_WORD)
    assert true_positives > 0.97 * len(extracted_text.split())
    assert true_positives > 0.97 * sum(
        re.sub("<[^>]*>", " ", page).count(MAIN_WORD) for page in pages
    )


@pytest.mark.parametrize("kind", SITE_KINDS)
def test_precision_and_recall_on_common_site_layouts(spark, model, kind):
    pages, articles = zip(
        *(generate_site_page(kind, seed) for seed in range(1000, 1100))
    )
    actual = [Counter(text.split()) for text in extract_texts(spark, model, pages)]
    expected = [Counter(text.split()) for text in articles]
    true_positives = sum((a & b).total() for a, b in zip(actual, expected))
    assert true_positives > 0.98 * sum(map(Counter.total, actual))
    assert true_positives > 0.98 * sum(map(Counter.total, expected))


def test_extracts_articles_from_sample_pages(spark, larger_shop):
    expected = []
    for page in pq.read_table(f"{larger_shop}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows_of(queries.main_texts(spark, larger_shop)) == sorted(expected)


def test_decode_finds_highest_scoring_rooted_subtree():
    rng = np.random.default_rng(7)
    for _ in range(30):
        parent = np.array([0, *(rng.integers(node) for node in range(1, 9))])
        scores = rng.normal(size=9)
        masks = map(np.array, product([False, True], repeat=9))
        best_mask = max(
            (mask for mask in masks if (mask <= mask[parent]).all()), key=scores.dot
        )
        assert list(decode(parent, scores)) == list(best_mask)


def test_boosted_trees_learn_feature_interaction():
    samples = np.random.default_rng(0).integers(0, 4, size=(3000, 5)).astype(np.float32)
    labels = (samples[:, 0] > 0) ^ (samples[:, 3] > 2)
    trees = fit_boosted_trees(samples[:2000], labels[:2000], trees=10, depth=3)
    assert ((trees.log_odds(samples[2000:]) > 0) == labels[2000:]).all()
