"""Tests for main-text extraction on held-out and handwritten layouts. All pages are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.corpus import read_table
from factorloom.llm.html_extraction import (
    fit_extractor,
    extract_main_text,
    generate_synthetic_pages,
)
from factorloom.llm.kernels.boosted_trees import BoostedTrees
from factorloom.llm.kernels.dom import Forest
from factorloom.llm.kernels.dom_features import extract_node_features
from factorloom.llm.kernels.main_text import select_content_nodes
from factorloom.llm.queries import page_texts
from tests.llm.texts import BLANK_TEXTS, make_documents_df, prose
from tests.support import rows_of

TITLE = prose(1, 6)
FIRST = prose(2, 70)
SECOND = prose(3, 4)
THIRD = prose(4, 45)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS = "".join(f'<li><a href="/{i}">{prose(i, 2)}</a>' for i in range(10, 16))
BLURB, REMARK = prose(20, 25), prose(21, 90)

PAGES = {
    "elements": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<footer>{BLURB}</footer></article>
        <section id=comments><article><p>{REMARK}</p></article></section></main>
        <aside><p>{BLURB}</p></aside><footer>{BLURB}</footer>""",
    "classes": f"""<body class="single has-sidebar"><div id=cookieConsent><p>{BLURB}</p></div>
        <div class=navbar><ul>{LINKS}</ul></div><div class=content-sidebar-wrap>
        <div class="post has-comments"><h1 class=entry-title>{TITLE}</h1><div class=entry-content>
        {BODY}</div></div><div class=sidebar><h3>More</h3><p>{REMARK}</p></div></div>""",
    "inserts": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><div class=ad-slot><p>{BLURB}</p></div>
        <p>{SECOND}</p><aside>{BLURB}</aside><p hidden>{BLURB}</p><p>{THIRD}</p>
        <form><p>{BLURB}</p><input><button>Send</button></form></article>""",
    "long-thread": f"""<div id=content><h1>{TITLE}</h1>{BODY}</div><div class=comments><h2>Said</h2>
        {f'<div class=comment><b>Name</b><p>{REMARK}</p><p>{REMARK}</p></div>' * 20}</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Home</a> | <a href=/a>About</a>
        <tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<br><br>{THIRD}
        <tr><td colspan=2>&copy; Site</table>""",
    "nameless": f"""<div class=x1><ul>{LINKS}</ul></div><div class=x2><div class=x3><h1>{TITLE}</h1>
        {BODY}</div><div class=x4>{f'<div class=x5><div>Name</div><p>{BLURB}</p></div>' * 4}</div>
        </div><div class=x6><p>{BLURB}</p></div>""",
    "sections": f"""<nav><ul>{LINKS}</ul></nav><main><h1>{TITLE}</h1><section><p>{FIRST}</section>
        <section><h2>{SECOND}</h2><blockquote>{THIRD}</blockquote></section></main>""",
    "teasers": f"""<nav><ul>{LINKS}</ul></nav><main><article><h1>{TITLE}</h1>{BODY}</article>
        <section>{f'<article><h2><a href=/>Next</a></h2><p>{BLURB}</p></article>' * 4}</section>""",
    "long-aside": f"""<aside>{f'<p>{REMARK}</p>' * 8}</aside>
        <div class=story><h1>{TITLE}</h1>{BODY}</div>""",
    "all-in-a-form": f"""<form><nav><ul>{LINKS}</ul></nav><div id=main><h1>{TITLE}</h1>{BODY}</div>
        <div class=footer>{BLURB}</div></form>""",
    "roles": f"""<div role=banner>{BLURB}</div><div role=main><h1>{TITLE}</h1>{BODY}</div>
        <div role=complementary><p>{REMARK}</p></div><div role=contentinfo>{BLURB}</div>""",
    "bare": f"<h1>{TITLE}</h1><p>{FIRST}<ul><li>{SECOND}</ul><p>{THIRD}",
}
EXPECTED_BLOCKS = {
    "<p>a<b>b</b> <i>c</i>\n\t d<br>e<p>f": ["ab c d", "e", "f"],
    "&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;1 < 2": ["<b> &amp; ééé 1 < 2"],
    '<script>let a = "</p>"</script>a<!-- <p>b --><style>p{}</style><title>c</title>': [
        "a"
    ],
    '<DIV title="a > b">a</DIV ></span></div>b<img src=x/>c<a href="': ["a", "bc"],
    '<p>a<span style="display: none">b</span><svg><path/><text>c</text></svg>d': ["ad"],
    "<head><meta charset=utf-8><body><ul><li>a<li>b<ul><li>c</ul></ul>d": [
        "a",
        "b",
        "c",
        "d",
    ],
    "<div>" * 50_000 + "deep": ["deep"],
}


@pytest.fixture(scope="module")
def trees(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def run_extraction(spark, trees, pages):
    extracted_df = make_documents_df(spark, pages).select(
        "doc_id", extract_main_text("text", trees)
    )
    return [row[1] for row in rows_of(extracted_df)]


@pytest.mark.parametrize("page", EXPECTED_BLOCKS, ids=range(len(EXPECTED_BLOCKS)))
def test_parses_markup_into_text_blocks(page):
    assert list(filter(None, Forest([page]).texts)) == EXPECTED_BLOCKS[page]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <b> </b> <td> <svg> <br> < x".split())
    )
)
def test_malformed_html_produces_valid_tree(parts):
    forest = Forest(["".join(parts), None, "".join(parts)])
    assert len(forest.roots) == 3 and forest.holds(forest.parents, forest.nodes).all()
    assert np.isfinite(extract_node_features(forest)).all()


def test_decoding_finds_optimal_consistent_labeling():
    forest = Forest(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>"])
    labelings = np.array(list(product([False, True], repeat=len(forest.nodes))))
    has_selected_child = np.array(
        [forest.of_children(labeling) > 0 for labeling in labelings]
    )
    consistent = labelings[
        (labelings == has_selected_child)[:, forest.chars == 0].all(axis=1)
    ]
    for margins in np.random.default_rng(0).normal(size=(50, len(forest.nodes))):
        expected = consistent[(consistent @ margins).argmax()]
        assert np.array_equal(select_content_nodes(forest, margins), expected)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) != (features[2] > -0.5)
    trees = BoostedTrees(features[:, :5000], labels[:5000], n_trees=20, depth=3, seed=0)
    assert ((trees.margins(features[:, 5000:]) > 0) == labels[5000:]).mean() > 0.96


def test_extracts_article_from_handwritten_layouts(spark, trees):
    actual = dict(zip(PAGES, run_extraction(spark, trees, list(PAGES.values()))))
    assert actual == dict.fromkeys(PAGES, "\n".join((TITLE, FIRST, SECOND, THIRD)))


def test_held_out_layouts(spark, trees):
    held_out = generate_synthetic_pages(spark, 4000, seed=1)
    pairs = held_out.select("text", extract_main_text("html", trees)).collect()
    assert np.mean([expected == actual for expected, actual in pairs]) > 0.8
    expected, actual = (
        {line for text in texts for line in text.split("\n")} for texts in zip(*pairs)
    )
    assert len("".join(expected & actual)) > 0.98 * len("".join(expected | actual))


def test_edge_case_inputs(spark, trees):
    long_page = f"<nav><ul>{LINKS}</ul></nav><article>{BODY * 5000}</article>"
    actual = run_extraction(
        spark,
        trees,
        [*BLANK_TEXTS, f"<nav><ul>{LINKS}</ul></nav>", long_page, long_page],
    )
    assert actual == [""] * 4 + ["\n".join((FIRST, SECOND, THIRD) * 5000)] * 2
    assert run_extraction(spark, trees, []) == []
    with pytest.raises(ValueError, match="no pages"):
        fit_extractor(generate_synthetic_pages(spark, 0))


def test_query_returns_article_text_for_every_page(spark, sample_dir):
    expected = []
    for page_id, url, page in rows_of(read_table(spark, sample_dir, "pages")):
        fragments = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert rows_of(page_texts(spark, sample_dir)) == expected
