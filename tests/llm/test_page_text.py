"""Tests for main text extraction and boilerplate removal. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df, read_table_rows
from zonelens.llm import reports
from zonelens.llm.alignment import find_lcs_indices
from zonelens.llm.html_lines import FURNITURE, page_lines
from zonelens.llm.page_text import extract_main_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARTICLE_TEXT = generate_text(0, 40)


def generate_paragraphs(seed):
    return [generate_text(3 * seed + i, 25) for i in range(3)]


def make_unmarked_page(section, title, lines):
    """Build a page whose markup does not distinguish the template from the article."""
    blocks = [
        f"Welcome to our {section} pages",
        *lines,
        "Tell a friend",
        f"All {section} rights reserved",
    ]
    return f"<title>{title}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


def extract_text_by_page(spark, rows, **options):
    return {
        row.page_id: row.text
        for row in extract_main_text(
            create_df(spark, rows, PAGES_SCHEMA), **options
        ).collect()
    }


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1][j + 1] = (
                lengths[i][j] + 1
                if a == b
                else max(lengths[i][j + 1], lengths[i + 1][j])
            )
    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1][-1]
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<P>a &amp;lt; b&nbsp;\n c<br>d<p><b>un</b>broken &#x1F600; 1 < 2",
            ["a &lt; b c d", "unbroken 😀 1 < 2"],
        ),
        (
            '<script>"</p><p>x"</script><!-- <p>y --><p title="a>b">text<style>p{}</STYLE >',
            ["text"],
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header>x<footer>tags</footer></article>z",
            ["T", "x"],
        ),
        (
            "<main>a<form>b</form><div id=userComments><article>c</article></div><aside>d</aside></main>",
            ["a"],
        ),
        (
            "<div class='page has-sidebar'><p>a <span class=ad>buy</span>b<div role=banner>c</div></div>",
            ["a b"],
        ),
        (
            "<ul><li class=promo>a<li>b</ul><p hidden>c<p style='display: none'>d<p>e",
            ["b", "e"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x>News</a></div><p>See <a>this</a> page</p>",
            ["See this page"],
        ),
        (
            "<h2 id=cookie-recipes>Cookies</h2><pre><span class=comment># note</span></pre>",
            ["Cookies", "# note"],
        ),
        ("</div></p>a<svg/>b<svg><text>c</text></svg><a href='never closed", ["ab"]),
        ("<h1>T</h1><div class=entry-content>a</div><div>b</div>", ["T", "a"]),
        (
            f"<form><div class=content-sidebar><h1>T</h1><p>{ARTICLE_TEXT}<div class=sidebar>b</div></div></form>",
            ["T", ARTICLE_TEXT],
        ),
        (
            f"<div>{ARTICLE_TEXT}</div><article>teaser</article>",
            [ARTICLE_TEXT, "teaser"],
        ),
        ("<header><h1>Site</h1><p>Our motto</header><footer>Contact</footer>", []),
        pytest.param(
            "<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"], id="deep and unclosed"
        ),
        pytest.param(
            "&#" + "9" * 5000 + ";&#0000000065;", ["�A"], id="overlong references"
        ),
    ],
)
def test_page_lines_extracts_content_lines(page, lines):
    parsed = page_lines(page)
    assert [
        line for line, zone in zip(parsed.lines, parsed.zones) if zone != FURNITURE
    ] == lines


@pytest.mark.parametrize(
    ("depth", "story"),
    [
        (5, ARTICLE_TEXT),
        (20_000, ARTICLE_TEXT),
        (1, "A brief note."),
        (6, "A brief note."),
    ],
)
def test_extracts_article_at_any_nesting_depth(depth, story):
    wrappers = "".join(
        ("<form>", "<div class=content-sidebar>", "<div class=widget>")[n % 3]
        for n in range(depth)
    )
    parsed = page_lines(
        f"<nav>Home</nav>{wrappers}<h1>T</h1><p><span class=ad>buy</span>{story}<aside>More</aside>"
    )
    assert [
        line for line, zone in zip(parsed.lines, parsed.zones) if zone != FURNITURE
    ] == ["T", story]


@pytest.mark.parametrize("block_pages", [3, 256])
def test_page_diffing_removes_per_section_templates(
    spark, many_partitions, block_pages
):
    sections = [("news", "shop")[n % 2] for n in range(40)]
    rows = [
        (
            n,
            f"https://a.example/{s}/{n}",
            make_unmarked_page(s, n, generate_paragraphs(n)),
        )
        for n, s in enumerate(sections)
    ]
    assert extract_text_by_page(spark, rows, block_pages=block_pages) == {
        n: "\n\n".join(generate_paragraphs(n)) for n in range(40)
    }


@pytest.mark.parametrize("title", ["", "Our site"])
def test_removes_template_longer_than_article(spark, title):
    articles = [
        "The first of two rather short notes",
        "Another one, which is hardly longer",
    ]
    rows = [
        (n, f"http://a.example/{n}", make_unmarked_page("news", title, [text]))
        for n, text in enumerate(articles)
    ]
    assert extract_text_by_page(spark, rows) == dict(enumerate(articles))


def test_preserves_article_with_duplicates_and_revisions(spark):
    revised = [*generate_paragraphs(0), "A correction."]
    rows = [
        (
            n,
            f"http://a.example/0?ref={n}",
            make_unmarked_page("news", 0, generate_paragraphs(0)),
        )
        for n in range(10)
    ]
    rows.append((10, "http://a.example/0b", make_unmarked_page("news", 0, revised)))
    rows.append(
        (
            11,
            "HTTPS://A.example/1",
            make_unmarked_page("news", 1, generate_paragraphs(1)),
        )
    )
    actual = extract_text_by_page(spark, rows)
    assert [actual[n].split("\n\n") for n in (0, 9, 10, 11)] == [
        generate_paragraphs(0),
        generate_paragraphs(0),
        revised,
        generate_paragraphs(1),
    ]


@pytest.mark.parametrize(
    ("kind", "block_pages"), [("ad", 256), ("visits", 256), ("visits", 7)]
)
def test_removes_template_from_long_run_of_duplicates_or_revisions(
    spark, kind, block_pages
):
    page = make_unmarked_page("news", 0, generate_paragraphs(0))
    rows = [
        (n, f"http://b.example/0?ref={n}", f"{page}<div class={kind}>Number {n}</div>")
        for n in range(60)
    ]
    rows.append(
        (
            60,
            "http://b.example/1",
            make_unmarked_page("news", 1, generate_paragraphs(1)),
        )
    )
    rows.append((61, "http://a.example/", f"<p>{generate_paragraphs(0)[0]}"))
    expected = {
        n: generate_paragraphs(0) + [f"Number {n}"] * (kind != "ad") for n in range(60)
    }
    expected |= {60: generate_paragraphs(1), 61: generate_paragraphs(0)[:1]}
    assert extract_text_by_page(spark, rows, block_pages=block_pages) == {
        n: "\n\n".join(lines) for n, lines in expected.items()
    }


@pytest.mark.parametrize("block_pages", [7, 256])
def test_interleaved_revisions_count_as_one_neighbour_per_article(spark, block_pages):
    articles = [2, 3, 4, *[0, 1] * 20, 5, 6, 7]
    bodies = [
        generate_paragraphs(a)
        + ["A quotation in two articles.", f"Visit {n}"] * (a < 2)
        for n, a in enumerate(articles)
    ]
    rows = [
        (n, f"http://a.example/?visit={n:02}", make_unmarked_page("news", a, bodies[n]))
        for n, a in enumerate(articles)
    ]
    assert extract_text_by_page(spark, rows, block_pages=block_pages) == {
        n: "\n\n".join(lines) for n, lines in enumerate(bodies)
    }


def test_neighbour_selection_skips_longer_pages_containing_the_article(spark):
    bodies = [
        generate_paragraphs(n)
        + (generate_paragraphs(0) + generate_paragraphs(20 + n)) * (0 < n < 6)
        for n in range(14)
    ]
    pages = [
        f"<article><p>{'<p>'.join(lines)}<p>Tell a friend</article>" for lines in bodies
    ]
    actual = extract_text_by_page(
        spark, [(n, f"http://a.example/{n:02}", page) for n, page in enumerate(pages)]
    )
    assert actual[0] == "\n\n".join(generate_paragraphs(0))


def test_removes_template_from_page_with_minimal_content(spark):
    bodies = [["Soon"] if n == 5 else generate_paragraphs(n) for n in range(12)]
    rows = [
        (n, f"http://a.example/{n:02}", make_unmarked_page("news", n, lines))
        for n, lines in enumerate(bodies)
    ]
    assert extract_text_by_page(spark, rows) == {
        n: "\n\n".join(lines) for n, lines in enumerate(bodies)
    }


def test_removes_line_in_article_tag_only_if_shared_by_all_neighbours(spark):
    bodies = [
        generate_paragraphs(n) + ["A popular quotation."] * (n < 3) for n in range(6)
    ]
    pages = [
        f"<article><p>{'<p>'.join(lines)}<p>Tell a friend</article>" for lines in bodies
    ]
    actual = extract_text_by_page(
        spark, [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    )
    assert actual == {n: "\n\n".join(lines) for n, lines in enumerate(bodies)}


@pytest.mark.parametrize("block_pages", [7, 256])
def test_preserves_line_in_article_tag_not_shared_beyond_neighbours(spark, block_pages):
    bodies = {
        f"news/{n:02}": generate_paragraphs(n)
        + ["A popular quotation."] * (10 <= n < 22)
        for n in range(30)
    }
    bodies |= {
        f"news/15?visit={n}": [*bodies["news/15"], f"Visit {n}"] for n in range(20)
    }
    bodies |= {f"shop/{n:02}/index": generate_paragraphs(40 + n) for n in range(12)}
    footers = {"news": "Tell a friend", "shop": "Tell a friend<p>Order today"}
    rows = [
        (
            n,
            f"http://a.example/{path}",
            f"<article><p>{'<p>'.join(lines)}<p>{footers[path[:4]]}</article>",
        )
        for n, (path, lines) in enumerate(bodies.items())
    ]
    # These four pages keep the footer line because each has a neighbour under news/ that lacks it.
    bodies |= {
        f"shop/{n:02}/index": [*generate_paragraphs(40 + n), "Order today"]
        for n in range(4)
    }
    assert extract_text_by_page(spark, rows, block_pages=block_pages) == dict(
        enumerate(map("\n\n".join, bodies.values()))
    )


def test_preserves_article_repeated_across_paginated_replies(spark):
    bodies = {
        f"story/{n:02}": generate_paragraphs(0)
        + (generate_paragraphs(n) + generate_paragraphs(20 + n)) * (n > 0)
        for n in range(12)
    }
    bodies |= {f"today/{n}": generate_paragraphs(40 + n) for n in range(20)}
    rows = [
        (n, f"http://a.example/{path}", make_unmarked_page("news", n, bodies[path]))
        for n, path in enumerate(bodies)
    ]
    assert extract_text_by_page(spark, rows)[0] == "\n\n".join(generate_paragraphs(0))


def test_handles_edge_case_rows(spark):
    many_lines = [f"line {n}" for n in range(30_000)]
    cases = [
        (1, "http://a.example/", None, ""),
        (1, "http://a.example/", "", ""),
        (None, None, "<p>same<p>first page", "same\n\nfirst page"),
        (None, None, "<p>same<p>first page", "same\n\nfirst page"),
        (2, "not a url", "<p>same<p>second page", "same\n\nsecond page"),
        (3, "http://b.example/", "<p>same<p>third page", "same\n\nthird page"),
        (
            4,
            "http://c.example/1",
            "<p>same<p>" + "<p>".join(many_lines),
            "\n\n".join(many_lines),
        ),
        (5, "http://c.example/1", "<p>same<p>fifth page", "fifth page"),
    ]
    pages_df = with_conflicting_columns(create_df(spark, cases, PAGES_SCHEMA))
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(reports.page_articles(spark, sample_dir)) == to_multiset(
        expected
    )
