"""Tests for main-text extraction. All pages and hosts are synthetic."""

import random
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import queries
from halfstar.llm.html_lines import extract_visible_lines
from halfstar.llm.page_diff import extract_main_text, extract_article_text
from tests.llm.corpus import lcs_length, with_conflicting_columns, words
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
QUOTE = "A passage that three of four articles quote."
TEMPLATES = {
    "flat": "<p>Welcome to the site</p><p>{title}</p><p>{first}</p><p>Buy our mug</p><p>{last}</p><p>Goodbye</p>",
    "unmarked": """<div class=a><div class=b>Site name</div><div class=c><a href=/>Home</a> <a href=/x>{other}</a></div>
        <div class=d><h1>{title}</h1><div class=e><p>{first}<p>{quote}<div class=f>Buy our mug</div><p>{last}</div>
        </div><div class=g><div class=h><p>{other}</div><div class=h><p>Well said, {title}</div></div>
        <div>Imprint</div></div>""",
    "discussed": """<p>Site name</p><div><div class=post-header><h2>{title}</h2></div>
        <div class=a><p>{first}<p>{quote}<p>{last}</div><h3>What readers say</h3><div class=b>{other}</div></div>""",
    "marked": """<header><h1>Site name</h1></header><main><article><header><h1>{title}</h1></header><p>{first}</p>
        <aside>{other}</aside><p>{quote}</p><div>Tell a friend</div><p>{last}<span class=inlineAd>{other}</span>
        </article><section id=comments><article><p>{other} {other} {other} {other}</article></section></main>""",
    "wrapped": """<form><div class="page with-sidebar"><table><tr><td><a href=/>Home</a><br>Since 1999
        <td><h1>{title}</h1>{first}<br>{quote}<br>{last}<td class=sidebar>{other}</table></div></form>""",
}


def test_removes_boilerplate_and_keeps_article(table, without_broadcasts):
    pages, expected = [], []
    for host, template in TEMPLATES.items():
        for page_num in range(4):
            sizes = {"title": 4, "first": 40, "quote": 8, "last": 30, "other": 12}
            parts = {
                name: " ".join(words(size, (host, page_num, name)))
                for name, size in sizes.items()
            }
            parts |= {"quote": QUOTE} if page_num < 3 else {}
            article = [
                parts[name]
                for name in ("title", "first", "quote", "last")
                if f"{{{name}}}" in template
            ]
            pages.append(
                (
                    len(pages),
                    f"https://{host}.example/{page_num}",
                    template.format(**parts),
                )
            )
            expected.append((pages[-1][1], " ".join(article)))
    assert_same_rows(
        extract_main_text(table(PAGES_SCHEMA, pages)).select("url", "text"), expected
    )


def test_diffs_against_nearest_distinct_pages_on_same_host(table):
    pages = {
        "https://a.example/news/1": ("News desk", "one"),
        "http://user@A.example:80/news/2#top": ("News desk", "two"),
        "https://a.example/news/2?copy": ("News desk", "two"),
        "https://a.example/shop/1": ("Your basket", "three"),
        "https://a.example/shop/2": ("Your basket", "four"),
        "https://a.example/zoo": ("News desk", "far away"),
        "https://b.example/news/1": ("News desk", "alone"),
    }
    rows = [(0, url, "<p>{}<p>{}".format(*lines)) for url, lines in pages.items()]
    texts = [
        "one",
        "two",
        "two",
        "three",
        "four",
        "News desk far away",
        "News desk alone",
    ]
    assert_same_rows(
        extract_main_text(table(PAGES_SCHEMA, rows)).select("url", "text"),
        zip(pages, texts, strict=True),
    )


def test_pages_without_semantic_markup_match_reference_diff(table):
    rng, pages = random.Random(0), {}
    for page_num in range(60):
        template = [f"template {line}" for line in range(12) if rng.random() < 0.5]
        lines = [
            line
            for shared in template
            for line in (shared, *words(rng.randrange(2), (page_num, shared)))
        ]
        pages[f"host{page_num % 7}.example", f"/{rng.randrange(10**6)}"] = [
            *lines,
            f"page {page_num}",
        ]
    urls, expected = sorted(pages), []
    for i, url in enumerate(urls):
        lines, neighbours = pages[url], [
            pages[other] for other in urls[max(0, i - 1) : i + 2] if other[0] == url[0]
        ]
        # No page has duplicate or reordered lines, so a line is aligned if removing it shortens the LCS.
        without_line = {line: [x for x in lines if x != line] for line in lines}
        lcs_lengths = [
            (other, lcs_length(lines, other))
            for other in neighbours
            if other is not lines
        ]
        unique_lines = [
            line
            for line in lines
            if all(
                lcs_length(without_line[line], other) == length
                for other, length in lcs_lengths
            )
        ]
        expected.append(
            ("".join(url), " ".join(unique_lines), len(lines) - len(unique_lines))
        )
    rows = [
        (0, "".join(url), "".join(f"<p>{line}</p>" for line in lines))
        for url, lines in pages.items()
    ]
    assert_same_rows(
        extract_main_text(table(PAGES_SCHEMA, rows)).drop("page_id"), expected
    )


def test_removes_host_wide_notice_inside_article(table):
    hosts = {
        "all": (3, 3),
        "most": (10, 9),
        "some": (5, 3),
        "by-chance": (3, 3),
        "pair": (2, 2),
        "copies": (3, 3),
    }
    rows, expected = [], []
    for host, (n_pages, n_with_notice) in hosts.items():
        notice = (
            QUOTE
            if host in ("some", "by-chance")
            else f"Subscribe to {host} now and get 20% off!"
        )
        for page_num in range(n_pages):
            title = f"Title {page_num}"
            body = " ".join(words(30, host if host == "copies" else (host, page_num)))
            lines = [body, notice] if page_num < n_with_notice else [body]
            rows.append(
                (
                    0,
                    f"//{host}.example/{page_num}",
                    f"<article><h1>{title}</h1><p>{'<p>'.join(lines)}</article>",
                )
            )
            expected.append(
                (
                    rows[-1][1],
                    " ".join(
                        [title, body] if host in ("all", "most") else [title, *lines]
                    ),
                )
            )
    assert_same_rows(
        extract_main_text(table(PAGES_SCHEMA, rows)).select("url", "text"), expected
    )


@pytest.mark.parametrize(
    "html",
    [
        '<h1>Title</h1><article class="post category-social-media tag-ads"><p>First<p>Last</article>',
        '<h1>Title</h1><article class="social-science"><p>First<p>Last</article>',
        '<div class="layout has-sidebar"><article><h2>Title</h2><p>First<p>Last</article>'
        "<div class=sidebar>x</div></div>",
        '<div class="sidebar-layout"><article><h2>Title</h2><p>First<p>Last</article><p class=old-promo>x</div>',
        '<article><h1>Title</h1><h2 id="binary-search">First</h2>'
        '<section id="related-work"><p>Last</section></article>',
        '<article><h1>Title</h1><section id="search"><p>First</section><div class="share-tools"><a href=/>x</a></div>'
        '<p>Last<div class="comment-body"><p>x</div><div class="related-posts"><p>x</div><p id=ad-2>x</article>',
        '<div><h1>Title</h1><p>First</p><section id="related-work"><p>Last</section></div><p class=old-promo>x',
    ],
)
def test_keeps_content_with_boilerplate_keyword_in_class_or_id(html):
    lines = extract_visible_lines(
        f"<nav><a href=/>Home</a></nav>{html}<footer>Imprint</footer>"
    )
    assert extract_article_text(lines, ()) == "Title First Last"


def test_handles_edge_case_rows(table):
    long_lines = words(20_000, "long")
    rows = [
        (1, None, "<p>no url"),
        (1, None, "<p>no url"),
        (None, "::", "plain"),
        (2, "x", None),
        (3, "x", ""),
    ]
    rows += [
        (4, "http://long.example/a", "<div>".join(long_lines)),
        (5, "http://long.example/b", "<p>short"),
    ]
    texts = ["no url", "no url", "plain", "", "", " ".join(long_lines), "short"]
    result_df = extract_main_text(with_conflicting_columns(table(PAGES_SCHEMA, rows)))
    assert_same_rows(
        result_df, [(*row[:2], text, 0) for row, text in zip(rows, texts, strict=True)]
    )
    assert extract_main_text(table(PAGES_SCHEMA, [])).count() == 0


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<title>t</title><script>if (a<b) x='</p>'</script><style>p{}</STYLE >a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<p>un<b>break</b>able\n\t &amp; &lt;i&gt; &#233;&nbsp;x<br>next<li>1 < 2",
            ["unbreakable & <i> é x", "next", "1 < 2"],
        ),
        (
            '<p title="a>b" data-x=it\'s>seen<span hidden>un<span>se</span>en</span>, <svg/>too<svg>no</svg>',
            ["seen, too"],
        ),
        ("&#" + "9" * 5_000 + ";</div></p><p>cut <a href='", ["\ufffd", "cut"]),
    ],
    ids=["raw text", "inline and references", "attributes and hidden text", "broken"],
)
def test_extracts_visible_lines_from_edge_case_markup(html, lines):
    assert [line.text for line in extract_visible_lines(html)] == lines


TAGS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div article h1 nav main td b svg".split()
]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([*TAGS, "<a href=x>", "<b class=ad>", " x ", " y y y "])),
    st.sets(st.integers(0, 9)),
)
def test_extracted_words_are_subsequence_of_arbitrary_markup(parts, shared_indices):
    remaining = iter("".join(parts).split())
    assert all(
        word in remaining
        for word in extract_article_text(
            extract_visible_lines("".join(parts)), shared_indices
        ).split()
    )


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page in queries.read_corpus_table(spark, medium_dir, "pages").collect():
        article = page.html.split("<article>")[1].split("</article>")[0]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(
        queries.page_main_text(spark, medium_dir).drop("n_shared"), expected
    )
