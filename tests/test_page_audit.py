import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import append_input_file, to_multiset, create_df
from zonelens.errors import InputError
from zonelens.operators import page_audit, page_links, page_structure
from zonelens.operators.audit_rules import RULES_BY_STANDARD
from zonelens.operators.page_structure import page_tags
from zonelens.plans import accessibility

# Maps each rule to (passing markup, failing markup).
EXAMPLES = {
    "image_alt": ('<img alt=""><div hidden><img></div>', "<img data-alt=x>"),
    "image_button_alt": ("<input type=image alt=Go>", '<input type=IMAGE alt="">'),
    "area_alt": ("<area href=/ alt=Home>", "<area href=/>"),
    "object_alt": ("<object>A chart</object>", "<object></object>outside"),
    "graphic_name": (
        "<svg role=img><path d='0'/><title>Logo</title></svg>",
        "<svg role=img><path/></svg>outside",
    ),
    "video_captions": ("<video><track kind=captions></video>", "<video></video>"),
    "audio_control": ("<audio autoplay controls></audio>", "<audio autoplay></audio>"),
    "list_children": (
        "<ul><li><div>a</div><li><a>b</a></ul>",
        "<ul><li>a</li><div>b</div></ul>",
    ),
    "list_item_parent": ("<ol><li>a<ul><li>b</ul><li>c</ol>", "<ul></ul><li>a</li>"),
    "definition_list_children": ("<dl><dt>a<dd><p>b</dl>", "<dl><p>a</p></dl>"),
    "definition_item_parent": ("<dl><div><dt>a</dt></div></dl>", "<dt>a</dt>"),
    "id_targets": (
        '<p aria-labelledby="a b"><b id=a></b><b id=b></b>',
        '<p aria-describedby="a b"><b id=a></b>',
    ),
    "server_side_image_map": (None, "<img ismap alt=Map>"),
    "timed_refresh": (
        '<meta http-equiv=refresh content="0; url=/">',
        "<meta http-equiv=Refresh content=30>",
    ),
    "moving_text": ("<marquee></marquee>", "<marquee>News</marquee>"),
    "bypass_blocks": ("<a href=/>Home</a><main></main>", "<a href=/>Home</a>"),
    "page_title": (
        "<title>Home</title>",
        "<title>&nbsp;</title><svg><title>Logo</title></svg>",
    ),
    "link_name": (
        "<a href=/><span><img alt=Home></span></a>",
        "<a href=/><b> </b></a>outside",
    ),
    "page_language": ("<html lang=nl>", '<html lang=" ">'),
    "page_language_valid": ("<html lang=en-GB>", "<html lang=english>"),
    "unique_ids": ("<p id=a><p id=A>", "<p id=a><p id=a>"),
    "field_label": (
        "<label>A<input></label><input id=b><label for=b>B</label>",
        "<label for=a>A</label><input>",
    ),
    "button_name": ("<button aria-label=Close></button>", "<button><i></i></button>"),
    "input_button_name": ("<input type=button value=Go>", "<input type=button>"),
    "frame_title": ("<iframe title=Map></iframe>", "<iframe></iframe>"),
    "widget_name": ("<div role=button>Go</div>", "<div role=button></div>"),
    "nested_controls": (
        "<button>a</button><a href=/>b</a>",
        "<button><span><a href=/>b</a></span></button>",
    ),
    "role_known": ("<p role=note>", "<p role=banana>"),
    "role_state": (
        "<p role=switch aria-checked=true>",
        "<p role=slider aria-checked=true>",
    ),
    "aria_attribute_known": ("<p aria-label=a>", "<p aria-lable=a>"),
    "aria_state_value": ("<p aria-expanded=false>", "<p aria-expanded=no>"),
    "body_not_hidden": ("<body>", "<body aria-hidden=true>"),
    "hidden_not_focusable": (
        "<p aria-hidden=true><a href=/ tabindex=-1></a></p>",
        "<p aria-hidden=true><input></p>",
    ),
    "text_contrast": (
        '<p style="color:#000;background:#fff">a',
        '<p style="color:#eee;background:#fff">a',
    ),
    "zoom_allowed": (
        "<meta name=viewport content=maximum-scale=10>",
        "<meta name=viewport content=maximum-scale=1.0>",
    ),
    "part_language_valid": ("<p lang=fy>", "<p lang=nl_NL>"),
    "label_in_name": (
        "<button aria-label='Send form'>Send</button>",
        "<button aria-label=Go>Send</button>",
    ),
    "autocomplete_known": (
        "<input autocomplete='billing postal-code'>",
        "<input autocomplete=zip>",
    ),
    "text_spacing": (
        '<p style="line-height:1">',
        '<p style="line-height:1 !important">',
    ),
    "has_top_heading": (
        "<p role=heading aria-level=1>a",
        "<h2>a</h2><!-- <h1>b</h1> -->",
    ),
    "heading_order": ("<h1>a</h1><h2>b</h2><h1>c</h1>", "<h1>a</h1><h3>b</h3>"),
    "heading_text": ("<h1><b></b>a</h1>", "<h1></h1>a"),
    "one_main_landmark": ("<main></main>", "<main></main><div role=main></div>"),
    "text_in_landmarks": ("<title>a</title><main>b<p>c</p>d</main>", "<main>a</main>b"),
    "fragment_targets": ("<a href=#b>a</a><p id=b>", "<a href=#b>a</a>"),
    "natural_tab_order": ("<p tabindex=0>", "<p tabindex=3>"),
    "unique_access_keys": ("<p accesskey=a>", "<p accesskey=a><p accesskey=A>"),
    "table_header_text": (
        "<table><tr><th>a<td></table>",
        "<table><tr><th><td>a</table>",
    ),
    "table_header_scope": ("<th scope=col>", "<td scope=col>"),
    "dialog_name": (
        "<div role=dialog title=Help></div>",
        "<div role=dialog>Help</div>",
    ),
}
MANUAL_REVIEW_RULES = (
    "video_captions",
    "audio_control",
    "server_side_image_map",
    "bypass_blocks",
)
# Markup whose outcome depends on elements other than the one being evaluated.
CONTEXT_DEPENDENT_CASES = [
    ("link_name", "violation", "<a href=/ aria-labelledby=nope></a>"),
    (
        "link_name",
        "violation",
        "<a href=/ aria-labelledby=empty></a><b id=empty></b>text",
    ),
    (
        "link_name",
        "pass",
        "<a href=/ aria-labelledby='nope tip'></a><b hidden id=tip>Home</b>",
    ),
    ("link_name", "pass", "<a href=/><img aria-hidden=true>Home</a>"),
    ("heading_text", "violation", "<h1><span hidden>Title</span></h1>"),
    ("heading_text", "pass", "<h1><span hidden>Old</span>New</h1>"),
    (
        "button_name",
        "violation",
        "<button><span aria-hidden=true><b>x</b>y<img alt=z></span></button>",
    ),
    (
        "text_contrast",
        "violation",
        "<body style='color:#eee;background:#fff'><p>text</p></body>",
    ),
    (
        "text_contrast",
        "violation",
        "<div style='background:#000'><p style='color:#111 !important'>text</p></div>",
    ),
    (
        "text_contrast",
        "violation",
        "<table style='color:#000;background:#fff'><tr style='color:white'><td>a</table>",
    ),
    (
        "text_contrast",
        "pass",
        "<body style='color:#000;background:#fff'><b style='color:#eee'></b>text",
    ),
    (
        "text_contrast",
        "incomplete",
        "<body style='color:#000;background:#fff'><p style='background:url(a)'>text",
    ),
]


def create_snapshots_df(spark, *pages):
    rows = [
        (snapshot_id, "a.nl", "https://a.nl/", html)
        for snapshot_id, html in enumerate(pages)
    ]
    return create_df(
        spark, rows, "snapshot_id bigint, domain string, url string, html string"
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    pages = [html for pair in EXAMPLES.values() for html in pair] + [
        html for *_, html in CONTEXT_DEPENDENT_CASES
    ]
    findings = page_audit.audit_findings(create_snapshots_df(spark, *pages)).collect()
    return {(pages[row.snapshot_id], row.rule): row.outcome for row in findings}


@pytest.mark.parametrize(
    "rule", [rule.name for rules in RULES_BY_STANDARD.values() for rule in rules]
)
def test_rule(outcomes, rule):
    passing_html, failing_html = EXAMPLES[rule]
    assert passing_html is None or outcomes[passing_html, rule] == "pass"
    assert outcomes[failing_html, rule] == (
        "incomplete" if rule in MANUAL_REVIEW_RULES else "violation"
    )


@pytest.mark.parametrize(("rule", "outcome", "html"), CONTEXT_DEPENDENT_CASES)
def test_rule_in_context(outcomes, rule, outcome, html):
    assert outcomes[html, rule] == outcome


def test_site_audit_uses_latest_snapshot_per_page(spark, tmp_path):
    pages = [
        ("/", "<p lang=?>"),
        ("/", "<p lang=nl>"),
        ("/a", "<p lang=?>"),
        ("/b", "<p lang=?><p lang=!>"),
    ]
    rows = [
        (snapshot_id, datetime(2025, 3, 1), "a.nl", url, html)
        for snapshot_id, (url, html) in enumerate(pages)
    ]
    audit_df = accessibility.a11y_site_audit(
        spark, append_input_file(tmp_path, "site_mirrors", rows * 2), "wcag2aa, wcag21a"
    )
    assert audit_df.collect() == [
        ("a.nl", "part_language_valid", "wcag2aa", 3, 2, 3, "/b")
    ]


def test_audit_pages_summarises_selected_standards(spark):
    pages_df = create_snapshots_df(
        spark,
        "<meta name=viewport content=user-scalable=no><p lang=nl>text",
        "no tags",
        None,
    )
    summary_df = page_audit.audit_pages(pages_df.union(pages_df), ["wcag2aa"]).drop(
        "domain"
    )
    assert to_multiset(summary_df) == to_multiset(
        [(0, 1, 1, 1, "zoom_allowed", "text_contrast"), (1, 0, 0, 0, "", "")]
    )
    with pytest.raises(InputError, match="standards"):
        page_audit.audit_pages(pages_df, ["wcag3"])


def test_full_audit_matches_static_scan(spark, sample_dir):
    shared_rules = {"page_language", "page_title", "image_alt", "zoom_allowed"}
    static_scan_rows = accessibility.a11y_static_scan(spark, sample_dir).collect()
    full_audit_by_id = {
        row.snapshot_id: row
        for row in accessibility.a11y_full_audit(spark, sample_dir).collect()
    }

    assert set(full_audit_by_id) == {row.snapshot_id for row in static_scan_rows}
    for snapshot_id, rule, outcome in static_scan_rows:
        if rule in shared_rules:
            assert (
                rule in full_audit_by_id[snapshot_id].violated_rules.split(",")
            ) == (outcome == "violation")


def test_page_tags_resolves_end_position_and_parent(spark):
    tags_df = page_tags(
        create_snapshots_df(
            spark, "<div><ul><li>a<li><b></b></ul><br><span>never closed"
        )
    ).filter("opens")
    assert [
        tuple(row)
        for row in tags_df.orderBy("pos")
        .select("pos", "name", "end", "parent.name")
        .collect()
    ] == [
        (0, "div", 2**31 - 1, None),
        (1, "ul", 6, "div"),
        (2, "li", 3, "ul"),
        (3, "li", 6, "ul"),
        (4, "b", 5, None),
        (7, "br", 7, "div"),
        (8, "span", 2**31 - 1, "div"),
    ]


def test_menus_without_end_tags(spark):
    menus_html = (
        "<ul class=dropdown-menu><li><a href=1>one<li><b><a href=2>two<li><a href=3></ul>"
        "<ul class=dropdown-menu><li>only one</ul><li><a href=outside>"
        "<ul class=dropdown-menu><li><li>no link<li><a href=third></ul>"
        "<ul class=dropdown-menu><li><li><a href=last>"
    )
    assert to_multiset(
        page_links.menu_links(create_snapshots_df(spark, menus_html))
    ) == to_multiset([(0, 1, "https://a.nl/2"), (0, 4, "https://a.nl/last")])


@pytest.fixture
def small_tasks(monkeypatch):
    """Limit each task to about 12 pages of 100 tags."""
    monkeypatch.setattr(
        page_structure, "SORTED_BYTES_PER_TASK", 1_000_000, raising=False
    )


def generate_pages_df(spark, num_pages, content="<b>a</b>" * 50):
    pages_df = create_snapshots_df(
        spark, *[f"<ul class=dropdown-menu>{content}"] * num_pages
    )
    return pages_df.withColumn("fetched_at", lit(datetime(2025, 3, 1)))


def max_pages_per_task(df):
    partition_assignments = set(
        df.select(spark_partition_id(), "snapshot_id").collect()
    )
    return max(
        Counter(partition_id for partition_id, _ in partition_assignments).values()
    )


@pytest.mark.parametrize(
    ("module", "operator"),
    [
        (page_audit, "audit_sites"),
        (page_links, "menu_links"),
        (page_links, "dropdowns"),
    ],
)
def test_partition_size_stays_bounded_as_page_count_grows(
    spark, small_tasks, monkeypatch, module, operator
):
    partitioned_dfs = []
    monkeypatch.setattr(
        module,
        "page_tags",
        lambda df, **kwargs: partitioned_dfs.append(df) or page_tags(df, **kwargs),
    )
    for num_pages in (100, 600):
        getattr(module, operator)(generate_pages_df(spark, num_pages))
        assert partitioned_dfs[-1].count() == num_pages
        assert max_pages_per_task(partitioned_dfs[-1]) <= 25


def test_large_pages_reduce_pages_per_partition_and_preserve_findings(
    spark, small_tasks
):
    pages_df = generate_pages_df(spark, 24, "<p lang=?>" * 1000)
    findings_df = page_audit.audit_findings(pages_df.union(pages_df), ["wcag2aa"])
    assert to_multiset(findings_df) == to_multiset(
        (n, "a.nl", "part_language_valid", "wcag2aa", "violation", 1000)
        for n in range(24)
    )
    assert max_pages_per_task(findings_df) <= 4


def test_audit_pages_bounds_partition_size(spark, small_tasks):
    summary_df = page_audit.audit_pages(generate_pages_df(spark, 200), ["wcag2aa"])
    assert to_multiset(summary_df) == to_multiset(
        (n, "a.nl", 0, 0, 1, "", "text_contrast") for n in range(200)
    )
    assert max_pages_per_task(summary_df) <= 25


def get_sort_input_columns(df, capsys):
    """Return the input columns of each Sort node over tag rows, in execution order."""
    df.explain("formatted")
    sort_inputs = re.findall(
        r"\) Sort\b.*\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in sort_inputs
        if "pos#" in columns
    ]


def test_nesting_sorts_exclude_columns_derivable_from_tag(spark, capsys):
    findings_df = page_audit.audit_findings(
        create_snapshots_df(spark, "<ul><li lang=?>a<li lang=nl>b</ul>"), ["wcag2aa"]
    )
    position_sort_columns, depth_sort_columns, _ = get_sort_input_columns(
        findings_df, capsys
    )
    assert position_sort_columns == {"snapshot_id", "domain", "pos", "tag"}
    assert depth_sort_columns == position_sort_columns | {"depth", "left_at"}
    assert to_multiset(findings_df.select("rule", "faults")) == to_multiset(
        [("part_language_valid", 1), ("text_contrast", 0)]
    )


def test_audit_pages_avoids_sorting_derived_columns_and_repeated_domains(
    spark, monkeypatch, capsys
):
    tag_dfs = []

    def spy_page_tags(df, **kwargs):
        tag_dfs.append(page_tags(df, **kwargs))
        return tag_dfs[-1]

    monkeypatch.setattr(page_audit, "page_tags", spy_page_tags)
    summary_df = page_audit.audit_pages(
        create_snapshots_df(spark, "<p lang=?>" * 9, "</p><p lang=nl>", "no tags"),
        ["wcag2aa"],
    )
    assert get_sort_input_columns(summary_df, capsys)[-1] <= set(tag_dfs[0].columns)
    assert to_multiset(
        tag_dfs[0].filter("domain IS NOT NULL").select("snapshot_id")
    ) == to_multiset([(0,), (1,), (2,)])
    assert to_multiset(summary_df) == to_multiset(
        [
            (0, "a.nl", 0, 1, 0, "part_language_valid", ""),
            (1, "a.nl", 1, 0, 0, "", ""),
            (2, "a.nl", 0, 0, 0, "", ""),
        ]
    )
