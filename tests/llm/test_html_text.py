"""Tests for main text extraction on synthetic pages with a variety of layouts."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acreline.llm.html_text import extract_article_text, extract_main_text
from acreline.llm.queries import page_texts
from tests.llm.support import (
    PAGE_SCHEMA,
    create_df,
    sorted_rows,
    random_text,
    with_extra_columns,
)

RNG = random.Random(4)
ONE, TWO, THREE, NOISE = (
    f"{random_text(RNG, 20)}, {random_text(RNG, 20)}, {random_text(RNG, 9)}."
    for _ in range(4)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
EXPECTED_TEXT = f"Title {ONE} {TWO} {THREE}"
LINKS = "<ul>" + "<li><a href='/x'>Some other page, and more</a>" * 12 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>{BODY}"
    f"<footer>Filed under x</footer></article><aside><p>{NOISE}</aside></main><footer>{NOISE}</footer>",
    "named divs": f"<div id=top-menu>{LINKS}</div><div class='cookieNotice'><p>{NOISE}</p></div><div class='page "
    f"has-sidebar'><div class=post><h1>Title</h1>{BODY}</div><div class=sidebar><p>{NOISE}</div></div>",
    "bare divs": f"<div>{LINKS}</div><div>Buy now.</div><div><h1>Title</h1>{BODY}</div><div>(c) someone</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Imprint</table>",
    "long comments": f"<article><h1>Title</h1>{BODY}</article><section id=comments>"
    + f"<article><p>{NOISE}</p></article>" * 30,
    "comments inside": f"<article><h1>Title</h1>{BODY}<div class=comment-list><p>{NOISE}</p></div></article>",
    "interrupted": f"<article><h1>Title</h1><p>{ONE}<div class=ad>{NOISE}</div><script>a='</p>'</script><p>{TWO}"
    f"<form><p>Subscribe<input></form><p hidden>{NOISE}<p>{THREE}<span class=share>Share</span>{LINKS}</article>",
    "split": f"<div><h1>Title</h1><div class=part><div><p>{ONE}<p>{TWO}</div></div><div>{LINKS}</div>"
    f"<div class=part><div><p>{THREE}</div></div></div>",
    "sections": f"<main><h1>Title</h1><section><p>{ONE}</section><section><p>{TWO}<p>{THREE}</section></main>",
    "title apart": f"<div class=post><div><h1>Title</h1></div><div class=post-body>{BODY}</div></div><p>(c) someone",
    "wrapped in a form": f"<form><div>{LINKS}</div><div><h1>Title</h1>{BODY}</div></form>",
    "teasers": f"<article><h1>Title</h1>{BODY}</article>"
    + "<article><h2><a href=x>Next</a></h2><p>A teaser follows.</article>" * 3,
    "captioned comments": f"<div><h1>Title</h1>{BODY}</div><div><h3>9 Comments</h3>"
    + f"<div><p>{NOISE}</div>" * 9,
    "run-on names": f"<div><h1>Title</h1>{BODY}<ol class=commentlist><li>{NOISE}</ol></div><p id=sitefooter>{NOISE}",
    "layout named after its sidebar": f"<div class=content-sidebar-wrap><div><h2>Title</h2>{BODY}</div></div>",
    "article open to comments": f"<article class=comments-open><h1>Title</h1>{BODY}</article><div id=comments>"
    + f"<p>{NOISE}" * 9,
    "unmarked thread": f"<title>Title - Site</title><div><h2>Title</h2>{BODY}</div><div>"
    + f"<div><p>{NOISE}</div>" * 9,
    "unmarked long post": f"<div><h1>Title</h1>{BODY}</div><div><div><b>ann</b>{f'<p>{NOISE}' * 3}</div>"
    f"<div><b>bo</b><p>{NOISE}</div></div>",
    "unnamed halves": f"<div><h1>Title</h1><p>{ONE}</div><div>{LINKS}</div><div><p>{TWO}<p>{THREE}</div>",
    "wrapped second half": f"<div><h1>Title</h1><p>{ONE}</div><div><div><p>{TWO}<p>{THREE}</div></div>",
    "site name as heading": f"<title>Title - Site</title><div><h1>Site</h1>Motto</div><div><h2>Title</h2>{BODY}</div>",
    "numbered classes": f"<div class=c1>Buy now.</div><div class=c2><h1>Title</h1>{BODY}</div><div class=c3>(c)</div>",
    "prose beside links": f"<article><h1>Title</h1><p>{ONE}<p>{TWO}<div><p>{THREE}</p>{LINKS * 5}</div></article>",
    **{
        f"wrapped in {wrapper}": f"<div><h1>Site</h1>Motto</div><{wrapper}><div><h2>Title</h2>{BODY}</div>"
        f"<div class=sidebar>{LINKS}<p>{NOISE}</div>"
        for wrapper in (
            "div class=content-sidebar-wrap",
            "div class='layout right-sidebar'",
            "form",
            "div id=nav-push",
        )
    },
    "short beside a long sidebar": f"<div><h1>Title</h1>{BODY}</div><div class=right-sidebar>"
    + f"<p>{NOISE}" * 30,
    "oddly named thread": f"<div><h1>Title</h1>{BODY}</div><div class=acme-comments-v2>"
    + f"<p>{NOISE}" * 300,
    "hints borne out": f"<article><h1>Title</h1>{BODY}<div class=yarpp-related><p>See: <a href=x>the other story</a>."
    f"</div><div class=acme-subscribe><p>{NOISE}</p><button>Go</button></div><div class=share-count>12 shares</div>"
    f"<div class=acme-comments><div><p>{NOISE}</div><div><p>{NOISE}</div></div><p><span class=ad>Buy now.</span>",
    "cut off": f"<title>Site</title><!-- <p>x --><![if IE]></b></div><h1>Title</h1>{BODY}<a href='",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_article_text(
            f"<html><head><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


def test_preserves_and_normalizes_all_article_content():
    page = """<article><h2 id=comments>A</h2><p> b<i>c</i>\n\td &amp;lt; &#xE9;&copy<br>e <a href=x>link</a>
        <ul><li>f<li>g</ul><blockquote>h</blockquote><pre>i\n <span class=comment># j</span></pre>
        <table><tr><th>k<td>1 < 2</table><p><a href=x>whole link</a></article>"""
    assert (
        extract_article_text(page)
        == "A bc d &lt; é© e link f g h i # j k 1 < 2 whole link"
    )


@pytest.mark.parametrize(
    "name",
    [
        "related-work",
        "binary-search",
        "side-effects",
        "market-share",
        "cookie-recipes",
        "ad-hoc",
        "alert",
    ],
)
@pytest.mark.parametrize(
    "part",
    [
        "<section id={0}><h2>{0}</h2><p>{1}</section>",
        "<div class={0}><p>{0} {1}</div>",
        "<p id={0}>{0} {1}</p>",
    ],
)
@pytest.mark.parametrize("holder", ["article", "div"])
def test_keeps_content_with_boilerplate_like_id_or_class(holder, part, name):
    page = f"<nav>{LINKS}</nav><{holder}><h1>Title</h1><p>{ONE}</p>{part.format(name, TWO)}<p>{THREE}</{holder}>"
    assert extract_article_text(page) == f"Title {ONE} {name} {TWO} {THREE}"


def test_keeps_inline_elements_in_sentences_regardless_of_class():
    page = """<p>Growth in <a class="related-link" href=x>Brazil</a> was <span class="alert">not</span> strong.
        <b class=sponsor>Acme</b> paid for <i class=ad>it</i>"""
    assert (
        extract_article_text(page)
        == "Growth in Brazil was not strong. Acme paid for it"
    )


def test_keeps_container_with_highest_reference_score():
    rng = random.Random(9)
    depth_weights = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

    def build_container(
        depth: int, scored: list
    ) -> tuple[str, list[tuple[str, bool, int]]]:
        """Return a random container's markup and ``(text, is_link, depth)`` paragraphs; add its score to ``scored``."""
        markup, paragraphs = "", []
        for _ in range(rng.randint(1, 5)):
            if depth and rng.random() < 0.5:
                inner, nested = build_container(depth - 1, scored)
                markup, paragraphs = markup + inner, paragraphs + [
                    (text, link, level + 1) for text, link, level in nested
                ]
            else:
                text = ", ".join(
                    random_text(rng, rng.randint(2, 12))
                    for _ in range(rng.randint(1, 6))
                )
                paragraphs.append((text, is_link := rng.random() < 0.2, 0))
                markup += (
                    f"<p><a href=x>{text}</a></p>" if is_link else f"<p>{text}</p>"
                )
        score = sum(
            depth_weights[d]
            * (min(len(t) / 25, 1) + t.count(",") + min(len(t) / 100, 3))
            for t, _, d in paragraphs
        )
        non_link_texts = [text for text, is_link, _ in paragraphs if not is_link]
        scored.append(
            (
                score
                * sum(map(len, non_link_texts))
                / sum(len(text) for text, _, _ in paragraphs),
                non_link_texts,
            )
        )
        return f"<div>{markup}</div>", paragraphs

    pruned_page_count = 0
    for _ in range(300):
        page, paragraphs = build_container(3, scored := [])
        text = extract_article_text(page)
        assert all(paragraph in text for paragraph in max(scored)[1])
        pruned_page_count += any(
            paragraph not in text for paragraph, is_link, _ in paragraphs if not is_link
        )
    assert pruned_page_count > 50


def test_score_tie_selects_first_container():
    assert (
        extract_article_text("<div class=post>One.</div><div class=story>Two.</div>")
        == "One."
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>", "".join(LAYOUTS.values()))
            + ["<![x", "&#", "<", "a, b", " "]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = {}
    for page_id, _, page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected[page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
    assert (
        dict(page_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (
            2,
            "u",
            f"<nav>{LINKS}</nav><div class=ad>{NOISE}</div><article></article>",
            "",
        ),
        (3, "u", "plain 😀 text", "plain 😀 text"),
        (3, "u", "plain 😀 text", "plain 😀 text"),
        (4, "u", "<div>" * 20_000 + ONE, ONE),
        (5, "u", f"<p><b>{ONE}" * 20_000, " ".join([ONE] * 20_000)),
        (6, "u", "a &#" + "9" * 5000 + "; &#xD800;", "a � �"),
    ]
    pages = with_extra_columns(
        create_df(spark, PAGE_SCHEMA, [case[:3] for case in cases]), "text", "n_chars"
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert sorted_rows(extract_main_text(pages).collect()) == sorted_rows(expected)


def test_handles_empty_input(spark):
    assert extract_main_text(create_df(spark, PAGE_SCHEMA, [])).collect() == []
