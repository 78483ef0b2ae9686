"""Tests for sum-product inference against enumeration, and for text extraction on unseen synthetic layouts."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.builders import column, create_df
from tests.llm.layouts import generate_random_page
from tests.llm.texts import LONG_TEXT, generate_text
from tests.support import assert_rows_equal
from wagelens.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from wagelens.llm.page_tree import PageTree
from wagelens.llm.queries import page_main_texts
from wagelens.llm.tree_model import Forest, compute_marginals
from wagelens.queries.tables import table

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 90)
OTHER = generate_text(3, 70)
SHORT = generate_text(4, 8)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
TEXT = f"Title {FIRST} Yes. {SECOND}"
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"

LAYOUTS = {
    "furniture inside the article": (
        f"<header><h1>Site</h1></header><article>{BODY}<aside><p>{OTHER}</p></aside><span class=ad>Buy</span>"
        f"<form><p>{SHORT}</p></form>"
        f"<section id=comments>{f'<article><p>{OTHER}</p></article>' * 5}</section></article>"
    ),
    "only class names": (
        f"<div class=topMenu>{NAV_LINKS_HTML}</div><div class=cookie-notice><p>{OTHER}</p></div><div class=content>{BODY}</div>"
        f"<div class=sidebar><p>{OTHER}</p></div><div class='comment-list'>{f'<p>{OTHER}</p>' * 6}</div>"
    ),
    "no hints at all": (
        f"<div><div>{NAV_LINKS_HTML}</div><div>{SHORT}</div><div><div>{BODY}</div>"
        f"<div>{f'<div><b>Jo</b><p>{OTHER}</p></div>' * 3}</div></div><div>{SHORT}</div></div>"
    ),
    "a layout table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY}<td>{SHORT}<tr><td>{SHORT}</table>",
    "all in one form": f"<form><div class=has-sidebar><nav>{NAV_LINKS_HTML}</nav><main>{BODY}</main></div></form>",
    "sections and lists": (
        f"<main><article><header><h1>Title</h1></header><section><div><p>{FIRST}</div></section>"
        f"<ul><li><a href=/x>Yes.</a></ul><blockquote>{SECOND}</blockquote></article><div>{NAV_LINKS_HTML}</div></main>"
    ),
    "comments as articles": f"<article>{BODY}<article>{OTHER}</article></article><article><p>{OTHER}</article>",
    "comments in main": f"<main><div>{BODY}<a class=ad>Buy</a></div><div>{f'<div><p>Jo<p>{OTHER}</div>' * 4}</div>",
    "a bare body": f"<html><head><title>Tab</title></head><body>{BODY}",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_content_model(label_by_markup(table(spark, sample_dir, "pages")))


def test_marginals_match_brute_force_enumeration():
    parents = np.array([0, 0, 0, 1, 1, 3, 6, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    potentials = np.random.default_rng(0).normal(scale=2, size=(8, 3))
    states = np.array(list(product([False, True], repeat=8)))
    indicators = np.stack(
        [states, states & ~states[:, parents], ~states & states[:, parents]], axis=2
    )
    expected = np.average(
        indicators, axis=0, weights=np.exp((indicators * potentials).sum(axis=(1, 2)))
    )
    assert compute_marginals(Forest(parents, depths), potentials) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a&amp;b &#233;&nbsp;\n<b>c</b>d<br>e &am</p>", ["a&b é cd", "e &am"]),
        ("<p><b>open<p>next</b></div>rest", ["open", "next", "rest"]),
        (
            '<script>x="</p>"</script><!-- <p>no --><style>p{}</style><svg><svg></svg>no</svg>yes',
            ["yes"],
        ),
        ("<![if x]>a<![unknown[ b ]]> 1 < 2 &lt;p&gt;", ["a 1 < 2 <p>"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert PageTree(markup).texts == blocks


def test_extracts_article_from_unseen_layouts(spark, model):
    extracted_df = extract_main_text(
        create_df(spark, LAYOUTS.items(), "layout string, html string"), model
    )
    assert dict(extracted_df.select("layout", "text").collect()) == dict.fromkeys(
        LAYOUTS, TEXT
    )


@pytest.mark.parametrize(
    ("style", "share"), [("semantic", 1.0), ("named", 0.97), ("bare", 0.8)]
)
def test_random_layouts_meet_minimum_exact_match_rate(spark, model, style, share):
    pages_df = create_df(
        spark,
        [generate_random_page(seed, style) for seed in range(200)],
        "html string, article string",
    )
    assert (
        extract_main_text(pages_df, model).filter("text = article").count()
        >= share * 200
    )


def test_training_labels_determine_extracted_content(spark):
    labelled_rows = [
        (
            f"<article><h1>Top {n}</h1><p>{generate_text(n)}</p></article>",
            generate_text(n),
        )
        for n in range(100)
    ]
    body_only_model = fit_content_model(
        create_df(
            spark,
            [*labelled_rows, (None, "x"), ("<p>", None)],
            "html string, main_text string",
        )
    )
    page_df = column(
        spark, [f"<article><h1>Title</h1><p>{FIRST}</p></article>"], "html string"
    )
    assert extract_main_text(page_df, body_only_model).first().text == FIRST


def test_handles_edge_case_pages(spark, model):
    expected = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        ("plain words", "plain words"),
        *[("<article>twice</article>", "twice")] * 2,
        (f"<article><p>{LONG_TEXT}</p></article>", LONG_TEXT),
        (f"<article>{'<div>' * 3000}deep", "deep"),
    ]
    pages_df = column(
        spark, [markup for markup, _ in expected], "html string"
    ).selectExpr("*", "1 AS text", "2 AS result")
    assert_rows_equal(
        extract_main_text(pages_df, model),
        [(markup, 2, text) for markup, text in expected],
    )


def test_falls_back_to_prior_without_training_data(spark):
    pages_df = column(spark, [LAYOUTS["furniture inside the article"]], "html string")
    untrained_model = fit_content_model(label_by_markup(pages_df.limit(0)))
    assert extract_main_text(pages_df, untrained_model).first().text == TEXT
    assert extract_main_text(pages_df.limit(0), untrained_model).collect() == []


def test_main_text_matches_article_element_on_sample_data(spark, data_root):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]+>", " ", inner_html)).split())

    data_dir = str(data_root / "sf0.1")
    expected = [
        (row.page_id, row.url, extract_article_text(row.html))
        for row in table(spark, data_dir, "pages").collect()
    ]
    assert_rows_equal(
        page_main_texts(spark, data_dir), [(*row, len(row[-1])) for row in expected]
    )
