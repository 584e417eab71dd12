import html

import pytest
from pyspark.sql.functions import lit

from tests.support import evaluate
from zonelens.functions import colors, markup, urls

# Reference resolution examples from RFC 3986, section 5.4.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}

CASES = {
    "resolve": (
        lambda base, link: urls.resolve(urls.url_parts(base), link),
        {
            **{(RFC_BASE, link): target for link, target in RFC_EXAMPLES.items()},
            ("https://A.test", "É x"): "https://A.test/É x",
            (RFC_BASE, "x//y?#"): "http://a/b/c/x//y?#",
            (RFC_BASE, "JavaScript:/a/../b"): "JavaScript:/a/../b",
        },
    ),
    "on_site": (
        lambda url: urls.is_on_site(url, lit("a.nl")),
        {
            "http://a.nl": True,
            "https://a.nl#x": True,
            "https://a.nl:80/": False,
            "https://a.nl.evil.test": False,
        },
    ),
    "linked_site": (
        urls.linked_site,
        {"https://WWW.www.A.nl:8/x": "www.a.nl", "HTTP://a.nl": "", None: None},
    ),
    "mentions": (
        urls.mentioned_urls,
        {
            ("https://aXnl https://a.nl/,\nhttps://a.nl/, ", "a.nl"): [
                "https://a.nl/,"
            ],
            ("https://a.nl?next=https://a.nl", "a.nl"): [
                "https://a.nl?next=https://a.nl"
            ],
        },
    ),
    "attribute": (
        lambda tag: markup.attribute(tag, "href"),
        {
            "<a HREF = 'x y'>": "x y",
            '<a title="href=no >" data-href=no href=/x/>': "/x/",
            '<a href="first" href="second">': "first",
            "<a href>": "",
            "<a hreflang=nl> href=text": None,
        },
    ),
    "attributes": (
        markup.attributes,
        {
            "<a ID=1 hidden title='a > b' id=2/>x=y": {
                "id": "1",
                "hidden": "",
                "title": "a > b",
            },
            "<br>a=b": {},
        },
    ),
    "start_tags": (
        lambda page: markup.start_tags(page, ["a"]),
        {
            '<abbr><p title="<a>"><!-- <a> --><script>"<a>"</script><style><a></style><A\nx>': [
                "<A\nx>"
            ],
            '<p title="<!--"><a><p title="-->">1 < 2 <!--><a>': ["<a>", "<a>"],
            "<!-- never closed <a>": [],
        },
    ),
    "has_text": (
        markup.has_text,
        {
            "&nbsp;&#32;&#xA0;&ensp;\n": False,
            "": False,
            None: False,
            "&#320;": True,
            "&amp;": True,
        },
    ),
    "query_strings": (
        markup.decode_entities,
        {"?a&copy=1&notes": "?a&copy=1&notes", "&amp;amp;": "&amp;"},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_function_returns_expected_values(spark, case):
    function, expected = CASES[case]
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def test_decode_entities_matches_html_unescape(spark):
    named = [f"a&{name} b" for name in html.entities.html5]
    numeric = [
        "&#233;",
        "&#X1F600",
        "&#0000065;",
        "&#0;",
        "&#x80;",
        "&#129;",
        "&#xD800;",
        "&#99999999999999999999;",
    ]
    texts = [*named, *numeric, "&", "&&", "&#;", "&#x;", "&unknown;"]
    assert evaluate(spark, markup.decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_extract_elements_handles_large_and_malformed_pages(spark):
    pages = [
        "<a>" + "<b x=1>text</b>" * 100_000 + "</a><a>last",
        "<p "
        + "x=y " * 200_000
        + "><!--"
        + "-" * 500_000
        + "-->"
        + "<" * 200_000
        + "<a>last",
    ]
    results = evaluate(spark, lambda page: markup.extract_elements(page, "a"), pages)
    assert [elements[-1] for elements in results] == ["<a>last", "<a>last"]


def test_inline_contrast_ratio(spark):
    styles = [
        "color:#000; background: #FFFFFF",
        "background-color:#fff;color:#767676",
        "color:#000",
        "color:red",
    ]
    assert evaluate(spark, colors.inline_contrast, styles) == pytest.approx(
        [21, 4.54, None, None], abs=0.01
    )
