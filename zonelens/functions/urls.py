"""URL helpers for host extraction, same-site checks and relative link resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat,
    instr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    when,
)

from zonelens.functions.columns import ColumnOrName, as_column, let
from zonelens.functions.text import escape_regex

# The five URL components from RFC 3986. Each keeps its delimiter, so '' means the component is absent.
_PARTS = ("scheme", "authority", "path", "query", "fragment")
_URL = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?(#.*)?"
_NON_NAVIGABLE_SCHEME = r"(?i)\A(?:mailto|javascript):"


def start_url(domain: ColumnOrName) -> Column:
    """Build a domain's crawl start URL, without a trailing slash."""
    return concat(lit("https://"), domain)


def home_url(domain: ColumnOrName) -> Column:
    """Build a domain's home page URL, with a trailing slash."""
    return concat(start_url(domain), lit("/"))


def is_web_url(url: ColumnOrName) -> Column:
    """Check whether a URL starts with http:// or https:// (case-sensitive)."""
    return as_column(url).startswith("http://") | as_column(url).startswith("https://")


def is_on_site(url: ColumnOrName, domain: ColumnOrName) -> Column:
    """Check for a strict same-site match: an HTTP(S) URL whose host is exactly `domain`, with no port."""
    after_scheme = substr(url, instr(url, "://") + 3)
    after_host = substr(after_scheme, length(domain) + 1, lit(1))
    return (
        is_web_url(url)
        & after_scheme.startswith(as_column(domain))
        & after_host.isin("", "/", "?", "#")
    )


def has_site_prefix(url: ColumnOrName, domain: ColumnOrName) -> Column:
    """Check for a loose same-site match on the start URL prefix, which also accepts ports and longer hosts."""
    return as_column(url).startswith(start_url(domain))


def normalize_host(host: ColumnOrName) -> Column:
    """Lowercase a host and remove a single leading 'www.'."""
    return regexp_replace(lower(host), r"\Awww\.", "")


def linked_site(url: ColumnOrName) -> Column:
    """Extract the normalized host of an HTTP(S) URL, or '' for other URLs."""
    return normalize_host(regexp_extract(url, r"\Ahttps?://([^/?#:]*)", 1))


def mentioned_urls(log_text: ColumnOrName, domain: ColumnOrName) -> Column:
    """Extract distinct URLs from a spider log, matching from the domain's start URL to the next space or LF."""
    pattern = concat(escape_regex(start_url(domain)), lit(r"[^ \n]*"))
    return array_distinct(regexp_extract_all(log_text, pattern, 0))


def url_parts(url: ColumnOrName) -> Column:
    """Parse a URL into a struct of scheme, authority, path, query and fragment."""
    return struct(
        *(
            regexp_extract(url, _URL, group).alias(part)
            for group, part in enumerate(_PARTS, 1)
        )
    )


def resolve(base: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve `link` to an absolute URL per RFC 3986, section 5.2. `base` is a struct from `url_parts`.

    Case, percent-encoding and non-ASCII characters are preserved; mailto: and javascript: links are left unchanged.
    """
    base, link = as_column(base), as_column(link)
    base_origin = concat(base.scheme, base.authority)
    base_dir = when((base.authority != "") & (base.path == ""), "/").otherwise(
        regexp_extract(base.path, r"(?s)\A.*/", 0)
    )

    def to_absolute(parts: Column) -> Column:
        has_origin = (parts.scheme != "") | (parts.authority != "")
        link_origin = concat(
            when(parts.scheme != "", parts.scheme).otherwise(base.scheme),
            parts.authority,
        )
        path = when(has_origin | parts.path.startswith("/"), parts.path).otherwise(
            concat(base_dir, parts.path)
        )
        target_url = concat(
            when(has_origin, link_origin).otherwise(base_origin),
            let(path, _remove_dot_segments),
            parts.query,
        )
        same_page_url = concat(
            base_origin,
            base.path,
            when(parts.query != "", parts.query).otherwise(base.query),
        )
        return concat(
            when(has_origin | (parts.path != ""), target_url).otherwise(same_page_url),
            parts.fragment,
        )

    return when(link.rlike(_NON_NAVIGABLE_SCHEME), link).otherwise(
        let(url_parts(link), to_absolute)
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*+\z", "")
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    padded_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    segments = split(substr(padded_path, lit(2)), "/")
    normalized_path = aggregate(segments, lit(""), apply_segment)
    return when(path.startswith("/") & path.contains("/."), normalized_path).otherwise(
        path
    )
