"""Tests for main text extraction. The hand-written HTML pages are synthetic test data."""

import html
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    random_text,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)
from viewledger.llm import lstm, queries
from viewledger.llm.block_vectors import PageFeatures
from viewledger.llm.html_blocks import extract_blocks
from viewledger.llm.main_text import BlockLabeller, _sample_pages
from viewledger.llm.page_examples import SyntheticPageGenerator

FIRST_PARAGRAPH = "The river rose for three days, and the town moved its market up to the old school yard."
SECOND_PARAGRAPH = "By Friday the water had gone back, leaving mud & reeds on every step of the low streets."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{html.escape(SECOND_PARAGRAPH)}</p>"
)
COMMENT_HTML = "<p>I was there on the first day and it was far worse than this report makes it sound.</p>"
NAV_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>Sport</a><li><a href=/b>Weather</a></ul>"
)

LAYOUTS = {
    "tags": f"<header><h1>Gazette</h1></header><main><article>{ARTICLE_HTML}</article><aside>{COMMENT_HTML}",
    "names": f"<div id=cookieNotice>{COMMENT_HTML}</div><div class=post-body>{ARTICLE_HTML}</div>"
    f"<footer>{COMMENT_HTML}",
    "nested": f"<article>{ARTICLE_HTML}<div class=ad>Buy boots</div><section id=comments>{COMMENT_HTML}",
    "comment as article": f"<article>{ARTICLE_HTML}</article><div class=comment><article>{COMMENT_HTML}",
    "bare": f"<div>{NAV_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_HTML}</div><div>© All rights reserved.",
    "all in a form": f"<form id=aspnetForm><nav>{NAV_HTML}</nav><div id=content>{ARTICLE_HTML}</div></form>",
    "thread": f"<div class=post>{ARTICLE_HTML}</div><div id=thread>{COMMENT_HTML}{COMMENT_HTML}</div>",
    "unknown": f"<article>{ARTICLE_HTML}</article><div id=chatter>{COMMENT_HTML}</div><p class=plug>Buy it",
    "layout names": f"<div class='page sidebar-left'><div class=story>{ARTICLE_HTML}</div></div>{NAV_HTML}",
}
# Markup edits to the sample pages that do not change the expected article text.
MARKUP_MUTATIONS = {
    "wrapper": {
        "<article>": "<div class=has-sidebar><article>",
        "</article>": "</article></div>",
    },
    "category": {"<article>": "<article class='post category-social'>"},
    "state": {"<article>": "<article class='post comments-open'>"},
    "utility classes": {
        "<article>": "<article class='mx-auto max-w-prose lg:flex px-4 hentry'>"
    },
    "form": {"<body>": "<body><form method=post>"},
    "table layout": {"<article>": "<table><tr><td class=nav-offset><center><article>"},
    "custom element": {"<article>": "<app-side-by-side><article>"},
    "inner wrapper": {"</h1>": "</h1><div class='richtext no-ads'>"},
    "comments": {
        "</article>": f"</article><div id=thread>{COMMENT_HTML}{COMMENT_HTML}</div>"
    },
    "obscure": {
        "</article>": f"</article><ol class=talkback><li>{COMMENT_HTML}<li>{COMMENT_HTML}</ol>"
    },
    "teaser": {
        "</article>": f"</article><aside><article><h3>More</h3>{COMMENT_HTML}</article></aside>"
    },
    "state of the body": {"</h1>": "</h1><div class='entry-content social-ready'>"},
    "compound name": {
        "</article>": f"<div class=post-comments>{COMMENT_HTML}</div></article>"
    },
    "advert": {
        "</h1>": "</h1><div class=adsense>Boots at half price, this week only.</div>"
    },
}


@pytest.fixture(scope="module")
def labeller(spark, test_data) -> BlockLabeller:
    return BlockLabeller.fit(
        queries.read_corpus_table(spark, test_data / "sf0.001", "pages")
    )


def extract_article_text(page: str) -> str:
    blocks = re.split("</?(?:p|h1)>", page.split("<article>")[1].split("</article>")[0])
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


def test_extracts_articles_from_sample_pages(spark, test_data):
    pages = sample_rows(test_data, "pages", "page_id", "url", "html", scale="sf0.1")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert sorted_rows(queries.page_texts(spark, test_data / "sf0.1")) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_from_other_layouts(labeller, page):
    assert labeller.main_texts([page]) == [
        f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


def apply_mutation(page: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        assert old in page
        page = page.replace(old, new, 1)
    return page


@pytest.mark.parametrize("change", MARKUP_MUTATIONS.values(), ids=MARKUP_MUTATIONS)
def test_extraction_is_robust_to_markup_mutations(labeller, test_data, change):
    pages = [page for (page,) in sample_rows(test_data, "pages", "html")]
    texts = labeller.main_texts([apply_mutation(page, change) for page in pages])
    assert (
        np.mean(
            [text == extract_article_text(page) for text, page in zip(texts, pages)]
        )
        >= 0.95
    )


def test_page_sampling_respects_size_budget(spark):
    large_pages = [(f"<article><p>{random_text(n, 50_000)}",) for n in range(5)]
    pages_df = spark.createDataFrame(
        [*large_pages, *large_pages, (None,)], "html string"
    )
    assert [
        _sample_pages(pages_df, 4, budget).count() for budget in (1, 500_000, 10**9)
    ] == [1, 2, 4]


def test_unseen_class_name_affects_feature_vectors(labeller):
    without_class, with_class = (
        PageFeatures.of(extract_blocks(f"<p {attr}>x<p>y"))
        for attr in ("", "class=zyzzyva")
    )
    assert np.any(
        np.array(labeller.encoder.vectors(without_class))
        != labeller.encoder.vectors(with_class)
    )


def test_generalizes_to_held_out_layouts(labeller):
    generator = SyntheticPageGenerator(
        [random_text(n, 20 + n) for n in range(100)], seed=1
    )
    pages, articles = zip(*(generator.example() for _ in range(300)))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(labeller.main_texts(pages), articles)
            ]
        )
        >= 0.9
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, labeller):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_HTML}</nav>", ""),
        *[(f"<article><p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH)] * 2,
        (
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 15_000,
            "\n".join([FIRST_PARAGRAPH] * 15_000),
        ),
        ("<div>" * 5000 + f"<article><p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(cases, "html string, text string")
    )
    assert sorted_rows(
        labeller.extract(pages_df).select("html", "text")
    ) == sorted_rows(cases)
    assert (
        BlockLabeller.fit(pages_df.limit(0), composed_pages=1)
        .extract(pages_df.limit(0))
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>&lt;e&#x3e;&nbsp;&amp;lt;", ["ab c d", "<e> &lt;"]),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><p>a<style>b</style>c",
            ["ac"],
        ),
        (
            "a<div hidden><p>b</div><div style='display: none'>c</div><hr>d < e",
            ["a", "d < e"],
        ),
        ("</b></p><![if x]><p title='>'>a</span><svg><text>b</text></svg>", ["a"]),
        (
            "<p>If <math><mi>x</mi><mo>=</mo>1</math>, <x-term>stop</x-term>.",
            ["If x=1, stop."],
        ),
    ],
)
def test_extracts_visible_text_blocks(page, texts):
    assert [block.text for block in extract_blocks(page)] == texts


def test_omitted_end_tags_do_not_extend_block_paths():
    blocks = extract_blocks(
        "<body class=x><div id=mainText><p><b>a<p>b<ul><li><a>c<li>d"
    )
    paths = [block.path - {"div", ".main", ".text"} for block in blocks]
    assert paths == [{"p", "b"}, {"p"}, {"ul", "li", "a"}, {"ul", "li"}]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in lstm.init_weights(4, 3, rng).items()
    }
    features = rng.normal(size=(8, 4))
    lengths = np.array([2, 0, 5, 1])
    labels = np.arange(8) % 2

    def loss(name: str, delta: np.ndarray) -> float:
        probabilities = lstm.predict_proba(
            weights | {name: weights[name] + delta}, features, lengths
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in lstm.compute_gradients(
        weights, features, lengths, labels
    ).items():
        step = rng.normal(scale=1e-6, size=gradient.shape)
        central_difference = (loss(name, step) - loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_lstm_learns_bidirectional_dependencies():
    def make_example(first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        return np.eye(5, dtype="f")[[first, 4, 4, 4, 4, 2 + last]], np.full(
            6, first & last, "f"
        )

    examples = [make_example(first, last) for first in (0, 1) for last in (0, 1)]
    weights = lstm.train(examples, hidden=8, updates=300, seed=0)
    for features, labels in examples:
        assert (
            lstm.predict_proba(weights, features, np.array([6])).round() == labels
        ).all()
