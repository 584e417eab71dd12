"""Pure Python reference implementations of the jobs that SQL can't express, using standard library parsers."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.support import read_table_rows


@dataclass
class Element:
    name: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)

    def find(self, name: str) -> list[Element]:
        elements = [child for child in self.children if isinstance(child, Element)]
        return [
            match
            for child in elements
            for match in [child][: child.name == name] + child.find(name)
        ]

    def text(self) -> str:
        if self.name in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def has_class(self, class_name: str) -> bool:
        return class_name in self.attributes.get("class", "").split()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open_elements = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open_elements[-1].children.append(element)
        if tag not in ("base", "br", "img", "input", "link", "meta"):
            self.open_elements.append(element)

    def handle_endtag(self, tag):
        while (
            any(element.name == tag for element in self.open_elements)
            and self.open_elements.pop().name != tag
        ):
            pass

    def handle_data(self, data):
        self.open_elements[-1].children.append(data)


def resolve(base: str, link: str) -> str:
    """Resolve a link against a base URL, following RFC 3986, sections 5.2.2 to 5.2.4."""
    url_pattern = re.compile(
        r"([A-Za-z][\w+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.S
    )
    scheme, authority, path, query, fragment = url_pattern.match(link).groups("")
    base_scheme, base_authority, base_path, base_query, _ = url_pattern.match(
        base
    ).groups("")
    if scheme in ("mailto:", "javascript:"):
        return link
    if not scheme and not authority:
        if not path:
            return (
                base_scheme
                + base_authority
                + base_path
                + (query or base_query)
                + fragment
            )
        authority = base_authority
        path = (
            path if path.startswith("/") else f"{base_path.rpartition('/')[0]}/{path}"
        )
    output = ""
    while path:
        segment = re.match(r"/?[^/]*", path)[0]
        path = path[len(segment) :]
        if segment in ("/.", "/.."):
            path = path or "/"
            output = output.rpartition("/")[0] if segment == "/.." else output
        else:
            output += segment
    return (scheme or base_scheme) + authority + output + query + fragment


@dataclass
class Page:
    snapshot_id: int
    domain: str
    url: str
    root: Element

    def absolute(self, href: str) -> str:
        bases = [
            base.attributes["href"]
            for base in self.root.find("base")
            if "href" in base.attributes
        ]
        return resolve(
            resolve(self.url, bases[0].strip()) if bases else self.url, href.strip()
        )

    def anchors(self) -> list[Element]:
        return [anchor for anchor in self.root.find("a") if "href" in anchor.attributes]

    def second_link(self, menu: Element) -> str | None:
        anchors = [anchor for item in menu.find("li")[1:2] for anchor in item.find("a")]
        return (
            self.absolute(anchors[0].attributes["href"])
            if anchors and "href" in anchors[0].attributes
            else None
        )


def pages(data_dir: str, table: str = "page_snapshots") -> Iterator[Page]:
    rows_by_id = {
        row["snapshot_id"]: row
        for row in read_table_rows(data_dir, table)
        if row["html"] is not None
    }
    for snapshot_id, row in sorted(rows_by_id.items()):
        builder = TreeBuilder()
        builder.feed(row["html"])
        builder.close()
        yield Page(snapshot_id, row["domain"], row["url"], builder.open_elements[0])


def link_extract(data_dir: str) -> Iterator[tuple]:
    for page in pages(data_dir):
        for link_no, anchor in enumerate(page.anchors(), 1):
            yield page.snapshot_id, link_no, anchor.attributes[
                "href"
            ].strip(), page.absolute(anchor.attributes["href"])


def stored_site_reach(data_dir: str) -> Iterator[tuple]:
    tables = ("page_snapshots", "site_mirrors")
    outlinks = defaultdict(set)
    stored = {
        (row["domain"], row["url"])
        for table in tables
        for row in read_table_rows(data_dir, table)
    }
    for page in (page for table in tables for page in pages(data_dir, table)):
        for anchor in page.anchors():
            outlinks[page.domain, page.url].add(
                page.absolute(anchor.attributes["href"])
            )
    for domain in {domain for domain, _ in stored}:
        site_pattern = re.compile(rf"https?://{re.escape(domain)}($|[/?#])")
        seeds = [
            url
            for site, url in stored
            if site == domain and re.fullmatch(f"https?://{re.escape(domain)}/?", url)
        ]
        depths = dict.fromkeys(seeds or [f"https://{domain}/"], 0)
        for depth in range(1, 6):
            discovered = [
                target
                for url in depths
                for target in outlinks[domain, url]
                if site_pattern.match(target)
            ]
            depths = {**dict.fromkeys(discovered, depth), **depths}
        yield from ((domain, url, depth) for url, depth in depths.items())


def download_menu_links(data_dir: str) -> Iterator[tuple]:
    for page in pages(data_dir):
        links = [
            page.second_link(menu)
            for menu in page.root.find("ul")
            if menu.has_class("dropdown-menu")
        ]
        yield from (
            (page.snapshot_id, menu_no, link)
            for menu_no, link in enumerate(links, 1)
            if link is not None
        )


def download_link_select(data_dir: str) -> Iterator[tuple]:
    first_seen = {}
    for page in pages(data_dir):
        divs = [div for div in page.root.find("div") if div.has_class("dropdown")]
        buttons = [
            [child for child in div.children if getattr(child, "name", "") == "button"]
            for div in divs
        ]
        labelled = [
            (div, div_buttons[0].text().lower())
            for div, div_buttons in zip(divs, buttons)
            if div_buttons
        ]
        for menu_no, (div, label) in enumerate(labelled[1:], 2):
            link = page.second_link(div)
            if (
                link
                and page.domain in link
                and not re.search("logout|account|profile", label)
            ):
                first_seen.setdefault(link, (page.snapshot_id, menu_no))
    return (
        (link, position, *location)
        for position, (link, location) in enumerate(first_seen.items(), 1)
    )


def a11y_static_scan(data_dir: str) -> Iterator[tuple]:
    for page in pages(data_dir):
        find = page.root.find
        viewports = [
            meta.attributes
            for meta in find("meta")
            if meta.attributes.get("name") == "viewport"
        ]
        contents = [
            "".join(viewport.get("content", "").lower().split())
            for viewport in viewports
        ]
        names = [
            a.text() + "".join(img.attributes.get("alt", "") for img in a.find("img"))
            for a in page.anchors()
        ]
        checks = {
            "page_language": any(
                html.attributes.get("lang", "").strip() for html in find("html")[:1]
            ),
            "page_title": any(title.text().strip() for title in find("title")),
            "single_h1": len(find("h1")) == 1,
            "image_alt": all("alt" in image.attributes for image in find("img")),
            "link_text": all(name.strip() for name in names),
            "zoom_allowed": not any(
                re.search("user-scalable=(no|0)", content) for content in contents
            ),
        }
        yield from (
            (page.snapshot_id, rule, "pass" if passed else "violation")
            for rule, passed in checks.items()
        )


def read_archive_lines(content: bytes) -> list[tuple] | None:
    """Return (member_no, member, line_no, line) for every line in a ZIP archive, or None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            (member.filename, archive.read(member))
            for member in archive.infolist()
            if not member.is_dir()
        ]
    except zipfile.BadZipFile:
        return None
    return [
        (member_no, name, line_no, line.decode())
        for member_no, (name, data) in enumerate(members, 1)
        for line_no, line in enumerate(
            data.decode(errors="ignore").encode().splitlines(), 1
        )
    ]


def archive_unpack_merge(data_dir: str) -> Iterator[tuple]:
    for row in read_table_rows(data_dir, "list_archives"):
        if row["file_name"].endswith(".zip"):
            yield from (
                (row["archive_id"], *line)
                for line in read_archive_lines(row["content"]) or []
            )


def list_diff(data_dir: str) -> Iterator[tuple]:
    unpacked = archive_unpack_merge(data_dir)
    new = {
        (line.removeprefix("\ufeff") if line_no == 1 else line).strip()
        for *_, line_no, line in unpacked
    }
    old = {row["line"].strip() for row in read_table_rows(data_dir, "domain_lines")}
    for domain in (new ^ old) - {""}:
        yield domain, domain.rpartition(".")[2] if "." in domain else "", (
            "added" if domain in new else "dropped"
        )


def csv_files(data_dir: str) -> Iterator[tuple[int, list[str], str, list[list[str]]]]:
    """Yield each CSV file's ID, normalized column names, header validation status and data records."""
    for row in sorted(
        read_table_rows(data_dir, "csv_files"), key=lambda row: row["file_id"]
    ):
        header, *records = [
            record
            for record in csv.reader(io.StringIO(row["content"], newline=""))
            if record
        ] or [[]]
        names = [name.strip().lower().replace(" ", "_") for name in header]
        errors = {
            "empty": not names,
            "name_clash": len(set(names)) < len(names),
            "no_key": "domain" not in names,
        }
        yield row["file_id"], names, next(
            (error for error, failed in errors.items() if failed), "ok"
        ), records


def csv_header_audit(data_dir: str) -> Iterator[tuple]:
    return (
        (file_id, ",".join(names), len(names), status)
        for file_id, names, status, _ in csv_files(data_dir)
    )


def raw_table_load(data_dir: str) -> Iterator[tuple]:
    rows_by_domain = {}
    for file_id, names, status, records in csv_files(data_dir):
        for fields in (
            dict(zip(names, record))
            for record in records
            if status == "ok" and len(record) == len(names)
        ):
            row = [
                fields.get(column) or None
                for column in ("domain", "count", "tld", "rdap", "rdap_link")
            ]
            rows_by_domain.setdefault(row[0], (*row, file_id))
    return (row for domain, row in rows_by_domain.items() if domain is not None)


def pagerank(nodes: set, edges: set, iterations: int = 20) -> dict:
    """Compute PageRank by power iteration and return (in_degree, score) for each node."""
    nodes = nodes | {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degree
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores
    return {node: (in_degree[node], score) for node, score in scores.items()}


def read_site_pairs(data_dir: str) -> list[tuple[str, str]]:
    """Return the (source, target) sites of each `page_links` row. The target is '' if the link has no HTTP(S) host."""
    pairs = []
    for row in read_table_rows(data_dir, "page_links"):
        host = re.match(r"https?://([^/?#:]*)", row["href"] or "")
        pairs.append(
            tuple(
                name.lower().removeprefix("www.")
                for name in (row["domain"], host[1] if host else "")
            )
        )
    return pairs
