"""Tests for HTML block parsing, LSTM gradients, and labeller accuracy on held-out pages."""

import html
import re

import numpy as np
import pytest

from meterlake.llm import extraction, lstm
from meterlake.llm.html_blocks import parse_leaves
from meterlake.llm.page_labels import generate_page, labels_from_markup
from meterlake.session import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns, words

# Synthetic pages with markup styles that don't appear in the sample data.
HTML_TEMPLATES = {
    "tags": """<body><header><h1>Gazette</h1></header><nav>{links}</nav><main><article>
        <h1>{title}</h1><p>{a}<aside><p>{x}</aside><p>{b}<p>{c}</article>
        <section id="comments"><h3>Replies</h3><article><b>Kim</b><p>{y}</article></section>
        </main><form><p>{x}</p></form><footer><p>{x}</footer>""",
    "classes": """<body><div class="cookieBar"><p>{x}</div><div id="top-menu">{links}</div>
        <div class="k7 post-body"><h2>{title}</h2><div>{a}</div><div class="advert">{x}</div>
        <div>{b}</div><div>{c}</div></div><div class="sidebar_left"><p>{y}</div>
        <div class="user-comments"><p>{y}<p>{x}</div><div class="site-footer">{x}</div>""",
    "bare": """<body><div>{links}</div><div><div><h1>{title}</h1><p>{a}<p>{b}<p>{c}</div>
        <div><h3>Comments</h3><div><span>Kim</span><p>{y}</div><div><span>Sam</span><p>{x}</div>
        </div></div><div>{links}<p>{x}</div>""",
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return extraction.train_labeller(spark.read.parquet(f"{small_dir}/pages.parquet"))


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p> a\n&amp;amp; <b>b</b>c<br>d&#233;<p>e<br> <br>f",
            ["a &amp; bc dé", "e", "f"],
        ),
        ('<title>t</title><script>"</p>"</script><!-- c -->x<style>p{}</style>', ["x"]),
        (
            "<div>a<div hidden><p>b</div><p style='display: none'>c<p>d</div></span>e",
            list("ade"),
        ),
        (
            "<b><p>a</b>b<ul><li>c<li>d</ul><noscript><p>e</noscript>f",
            ["ab", "c", "d", "f"],
        ),
        ("1 < 2 <![odd[ ]]>", ["1 < 2"]),
    ],
)
def test_blocks_contain_only_visible_text(page, texts):
    assert [leaf.text for leaf in parse_leaves(page)] == texts


def test_markup_labels_ignore_wrapper_and_require_unambiguous_article():
    page = "<form><nav>a</nav><article><header>b</header><p>c<p class=ad>d</article>e</form>"
    assert labels_from_markup(parse_leaves(page)) == [False, True, True, False, False]
    for ambiguous_page in (
        "<p>a",
        "<article>a</article><article>b",
        "<p>long text<article>a",
    ):
        assert labels_from_markup(parse_leaves(ambiguous_page)) is None


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = lstm.Sequences(
        np.array([2, 0, 4, 1]),
        rng.normal(size=(7, 3)),
        np.full(7, 2),
        rng.integers(5, size=14),
    )
    weights = {
        name: w.astype(float) for name, w in lstm.init_weights(5, 3, rng).items()
    }
    logit_grads = rng.normal(size=7)
    for name, gradient in (
        lstm.ForwardPass(weights, sequences).gradients(logit_grads).items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            lstm.ForwardPass(weights | {name: weights[name] + d}, sequences)
            for d in (delta, -delta)
        )
        central_diff = (plus.logits - minus.logits) @ logit_grads / 2
        assert (gradient * delta).sum() == pytest.approx(central_diff, rel=1e-5), name


def test_block_label_accuracy_on_held_out_layouts(labeller):
    pages, labels = zip(
        *(generate_page(words(0, 9_000), seed + 10**6) for seed in range(200))
    )
    predictions = (
        lstm.ForwardPass(labeller, extraction.extract_features(pages)).logits > 0
    )
    assert (predictions == np.concatenate(labels)).mean() > 0.96


@pytest.mark.parametrize("style", HTML_TEMPLATES)
def test_extracts_article_with_and_without_semantic_markup(labeller, style):
    article = {
        "title": generate_text(1, 6),
        "a": generate_text(2, 70),
        "b": generate_text(3, 3),
        "c": generate_text(4, 90),
    }
    links = "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>"
    page = HTML_TEMPLATES[style].format(
        **article, x=generate_text(5, 25), y=generate_text(6, 60), links=links
    )
    assert extraction.predict_main_texts([parse_leaves(page)], labeller) == [
        "\n".join(article.values())
    ]


def test_extracts_articles_from_held_out_sample_pages(spark, sample_dir, labeller):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    exact_matches = []
    for row in extraction.extract_main_text(pages, labeller, keep=["html"]).collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        exact_matches.append(row.text == "\n".join(filter(None, lines)))
    assert np.mean(exact_matches) >= 0.99


def test_extraction_handles_edge_case_pages(spark, labeller):
    lines = [generate_text(seed, 30) for seed in range(5_000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(lines)}</article>"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", "<div>" * 50_000),
        *[(4, "u", long_page)] * 2,
    ]
    pages = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    result = extraction.extract_main_text(
        with_conflicting_columns(pages, "text"), labeller
    )
    expected = [(1, ""), (None, ""), (3, ""), *[(4, "\n".join(lines))] * 2]
    assert_same_rows(result.select("page_id", "text"), expected)
    minimal_labeller = extraction.train_labeller(
        pages.limit(0), generated_pages=5, steps=2
    )
    assert (
        extraction.extract_main_text(pages.limit(0), minimal_labeller).collect() == []
    )
