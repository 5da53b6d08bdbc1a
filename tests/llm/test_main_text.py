"""Tests for main-text extraction on synthetic pages, and for the minimum cut against brute force."""

import html
import re
from itertools import product
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import SCHEMAS, read_corpus
from tallyhouse.llm.main_text import MainTextExtractor
from tallyhouse.llm.min_cut import minimum_cut
from tests.llm.corpora import prose, with_conflicting_columns
from tests.llm.samples import query_corpus
from tests.support import to_multiset, make_df

ONE, TWO, THREE, CHATTER, BLURB = (
    " ".join(prose(size, size).split()) + "." for size in (70, 50, 90, 45, 12)
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
BODY = f"<h1>The title</h1><p>{ONE}<p>Short line<p>{TWO}</p><h2>Part two</h2><ul><li>first<li>second</ul><p>{THREE}</p>"
ARTICLE = f"The title {ONE} Short line {TWO} Part two first second {THREE}"
BODY_WITH_AD = BODY.replace("<h2>", f'<div class="ad-slot"><p>{BLURB}</p></div><h2>')

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY_WITH_AD}
        <footer>{BLURB}</footer><section id="comments"><article><p>{CHATTER * 9}</p></article></section></article>
        <div><p>{CHATTER}</p></div></main><aside><p>{CHATTER}</p></aside><form><label>{BLURB}</label><input></form>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice"><p>{CHATTER}</p></div><div class="with-sidebar">
        <div class="post-content">{BODY_WITH_AD}</div><div class="sidebar"><p>{BLURB}</p></div></div>
        <div class="comment"><p>{CHATTER}</p></div>""",
    "nameless": f"""<div><ul>{LINKS}</ul></div><div>{BLURB}</div><div><div>{BODY}</div><div><h3>3 voices</h3>
        {f'<div><b>Ann</b><p>{CHATTER}</p></div>' * 3}</div></div><div>{BLURB} <a href="/">Home</a></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>{BLURB}<tr><td>{BLURB}</table>",
    "only divisions": f"<div>{LINKS}</div><div><h1>The title</h1><div>{ONE}</div><div>Short line</div><div>{TWO}</div>"
    f"<div>Part two<br>first<br>second</div><div>{THREE}</div></div><div><div>{BLURB}</div></div>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div><footer>{BLURB}</footer></form>",
    "headed article": f"<article>{BODY.replace('<h1>The title</h1>', '<header><h1>The title</h1></header>')}</article>",
    "tagged article": f'<article class="tag-social">{BODY}</article><div id="comments"><p>{CHATTER * 9}</p></div>',
    "teasers as articles": f"<div>{BODY}</div><div>{f'<article><p>{BLURB}</p></article>' * 2}</div>",
}


@pytest.fixture(scope="module")
def trained(spark, datasets):
    return MainTextExtractor().fit(read_corpus(spark, datasets["sf0.01"], "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(trained, layout):
    assert trained != MainTextExtractor()
    assert (
        trained.extract(LAYOUTS[layout].encode())
        == MainTextExtractor().extract(LAYOUTS[layout].encode())
        == ARTICLE
    )


def test_query_extracts_article_from_each_sample_page(spark, datasets):
    def expected_row(page_id, url, page):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page_id, url, text, len(text)

    pages = query_corpus(datasets["sf0.01"], "FROM pages")
    assert to_multiset(
        queries.page_main_text(spark, datasets["sf0.01"])
    ) == to_multiset(expected_row(*page) for page in pages)


def test_drops_standalone_inline_ads_but_keeps_inline_elements_in_body_text():
    advert = f'<span class="ad-label"><b>Advertisement</b></span> <ins class="sponsored">{BLURB}</ins>'
    code = '<pre><span class="comment"># one</span></pre><div>Use <code class="search">find</code> here.</div>'
    page = f"<article><p>{ONE}</p>{advert}<p>{TWO}</p>{code}</article>".encode()
    assert MainTextExtractor().extract(page) == f"{ONE} {TWO} # one Use find here."


def test_smoothness_keeps_ambiguous_block_between_paragraphs():
    page = f'<div><p>{ONE}</p><p><a href="/">a link</a></p><p>{TWO}</p></div>'.encode()
    assert MainTextExtractor().extract(page) == f"{ONE} a link {TWO}"
    assert MainTextExtractor(smoothness=0).extract(page) == f"{ONE} {TWO}"


def test_minimum_cut_returns_lowest_cost_labelling_with_fewest_content_blocks():
    rng = Random(8)
    for _ in range(300):
        scores = [rng.randint(-5, 5) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(9)]

        def cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(scores, labels)
                if label != (score > 0)
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert tuple(minimum_cut(scores, edges)) == min(
            product([False, True], repeat=7), key=cost
        )


def test_extracts_expected_text_from_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "plain words": "plain words",
        "<article>one</br>two</p>three": "one two three",
        "<article>a&amp;b&#233;&lt;p&gt; <i>c</i>d\n\t e": "a&bé<p> cd e",
        "<article>a<script>'</p>'</script><!-- <p> --><span hidden>x</span>b": "ab",
        "</p></div><article><p><b>one<p>two</b></i> three<![if x]> <p class=": "one two three",
        f"<article>a<![odd]>&#{'9' * 5000};b <!-- never closed": "a\ufffdb",
        f"<article>{'<div>' * 20_000}deep": "deep",
        f"<article>{f'<p>{BLURB}' * 20_000}": " ".join([BLURB] * 20_000),
    }
    pages = with_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], [(None, None, page) for page in [*cases] * 2])
    )
    extractor = MainTextExtractor().fit(pages, max_blocks=500)
    assert [row[0] for row in pages.select(extractor.main_text()).collect()] == [
        *cases.values()
    ] * 2


def test_empty_table_keeps_default_model_and_returns_no_rows(spark):
    pages = make_df(spark, SCHEMAS["pages"], [])
    assert MainTextExtractor().fit(pages) == MainTextExtractor()
    assert pages.select(MainTextExtractor().main_text()).collect() == []
