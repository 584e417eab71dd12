"""Extract the visible text of an HTML page as one line per block, and classify each line from its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Line zones inferred from the markup: boilerplate, unclassified, or article content.
FURNITURE, UNMARKED, ARTICLE = range(3)

_BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes|noembed"
_HIDDEN_TAGS = frozenset(
    "template svg canvas object audio video select datalist button".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog search".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split()
)
# Boilerplate is matched on words within a class or id, while article patterns must match the whole name.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar footer copyright
    sidebar aside widget related recommended share sharing social notice cookie cookies consent gdpr banner popup modal
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo newsletter subscribe signup
    login comment comments replies respond disqus""".split()
)
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?"
)
_MAIN_NAME = re.compile(r"main|content|(?:main|page)[-_]*content")
# Classes such as `has-sidebar` or `tag-cookies` describe an element's state or topic, not its kind.
_MODIFIER_NAME = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|and|is|tag|category)[-_]"
)
# Maps a start tag to the tags it implicitly closes when they are the innermost open block.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_ENDS["tr"] = {"tr", "td", "th"}

# Every branch also matches at the end of the input, so unclosed markup is scanned only once.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MENU_LINK_DENSITY = 0.8
_MIN_ARTICLE_FRACTION = 0.2
# These kinds of boilerplate are also used as full-page layout containers. Other kinds count as article wrappers only
# if they contain more text than a typical site tagline or notice.
_LAYOUT_KINDS = frozenset("form sidebar widget".split())
_MIN_WRAPPER_CHARACTERS = 200


class PageLines(NamedTuple):
    """A page's title, the text of its lines, and each line's zone."""

    title: str
    lines: list[str]
    zones: list[int]


class _Element(NamedTuple):
    """An open element and the state inherited by its content.

    `furniture` is the start offset of the innermost enclosing boilerplate element, or 0 if there is none. `focus` is
    1 in the main content area and 2 in an article. `kinds` holds the boilerplate kinds the element itself matches.
    """

    tag: str = ""
    block: str = ""
    unseen: bool = False
    furniture: int = 0
    link: bool = False
    focus: int = 0
    kinds: frozenset[str] = frozenset()


class _BoilerplateElement(NamedTuple):
    """A boilerplate element that may be reclassified as a wrapper.

    `outer` is the start offset of the enclosing boilerplate element, or 0 if there is none. `floor` is the character
    count this element must exceed to qualify as a wrapper.
    """

    outer: int
    floor: int


class _Line(NamedTuple):
    text: str
    element: _Element
    is_menu: bool
    parts: list[tuple[str, _Element]]


def page_lines(page: str) -> PageLines:
    """Parse an HTML page into its title, visible lines and their zones.

    Character references are decoded, and whitespace within a line, including line breaks, is collapsed to a single
    space. Malformed markup is tolerated.

    If the page marks up an article, or failing that a main content area, lines outside it are boilerplate. So are
    lines in elements with a boilerplate tag, role, class or id, and link-dense lines outside an article.

    Elements that look like boilerplate are treated as layout wrappers, at any depth, if they contain the headline and
    most of the text. Except for forms, sidebars and widgets, that text must exceed 200 characters excluding the
    headline, so that a header with a site name and tagline is not mistaken for an article.
    """
    title, lines, boilerplate = _read(page)
    if wrappers := _find_wrappers(lines, boilerplate):
        lines = [_unwrap_line(line, wrappers) for line in lines]

    content = [line for line in lines if not line.element.furniture]
    focus = next((level for level in (2, 1) if _contains_article(content, level)), 0)
    has_headline = any(
        line.element.block == "h1" and line.element.focus >= focus for line in content
    )
    return PageLines(
        title,
        [line.text for line in lines],
        [_classify_zone(line, focus, has_headline) for line in lines],
    )


def _read(page: str) -> tuple[str, list[_Line], dict[int, _BoilerplateElement]]:
    parser, position, title = _LineParser(), 0, ""
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        raw_text_tag, content, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, position)
        elif raw_text_tag and raw_text_tag.lower() == "title":
            title = title or content
    parser.add_text(page[position:])
    parser.end_line()
    return title, parser.lines, parser.furniture


def _find_wrappers(
    lines: list[_Line], boilerplate: dict[int, _BoilerplateElement]
) -> set[int]:
    """Return the offsets of boilerplate elements that wrap the headline and most text, such as a page-wide form."""
    headline_containers = {
        _get_boilerplate_start(line) for line in lines if line.element.block == "h1"
    }
    if not headline_containers or 0 in headline_containers:
        return set()
    text_lengths = Counter()
    headline_ancestors = set(headline_containers)
    for line in lines:
        text_lengths[_get_boilerplate_start(line)] += (
            0 if line.is_menu or line.element.block == "h1" else len(line.text)
        )
    for start, (parent, _) in reversed(boilerplate.items()):
        text_lengths[parent] += text_lengths[start]
        if start in headline_ancestors:
            headline_ancestors.add(parent)
    wrapper_chain = [0]
    for start, (parent, length_threshold) in boilerplate.items():
        is_candidate = (
            parent == wrapper_chain[-1]
            and parent not in headline_containers
            and start in headline_ancestors
        )
        if is_candidate and text_lengths[start] > max(
            length_threshold, text_lengths[0] / 2
        ):
            wrapper_chain.append(start)
    return set(wrapper_chain[1:])


def _get_boilerplate_start(line: _Line) -> int:
    return min(
        element.furniture for fragment, element in line.parts if fragment.strip()
    )


def _unwrap_line(line: _Line, wrappers: set[int]) -> _Line:
    def unwrap_element(element: _Element) -> _Element:
        return (
            element._replace(furniture=0) if element.furniture in wrappers else element
        )

    return _build_line(
        [(fragment, unwrap_element(element)) for fragment, element in line.parts]
    )


def _contains_article(content: list[_Line], focus: int) -> bool:
    """Return whether the marked region contains the headline or enough of the text to rule out a teaser."""
    marked = [line for line in content if line.element.focus >= focus]
    marked_len, total_len = (
        sum(len(line.text) for line in lines if not line.is_menu)
        for lines in (marked, content)
    )
    return marked_len > _MIN_ARTICLE_FRACTION * total_len or any(
        line.element.block == "h1" for line in marked
    )


def _classify_zone(line: _Line, focus: int, has_headline: bool) -> int:
    element = line.element
    if element.furniture:
        return FURNITURE
    if element.focus < focus:
        return UNMARKED if element.block == "h1" and not has_headline else FURNITURE
    if focus == 2:
        return ARTICLE
    return FURNITURE if line.is_menu and element.block != "h1" else UNMARKED


class _LineParser:
    def __init__(self) -> None:
        self.lines: list[_Line] = []
        self.furniture: dict[int, _BoilerplateElement] = {}
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pending: list[tuple[str, _Element]] = []

    def open(self, tag: str, attributes: str, start: int) -> None:
        if tag in _BLOCKS:
            self.end_line()
            while (block := self._open[-1].block) == "p" or block in _IMPLIED_ENDS.get(
                tag, ()
            ):
                self.close(block)
        if tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            parent = self._open[-1]
            element = _build_child_element(parent, tag, attributes, start)
            if element.furniture == start:
                length_threshold = (
                    0 if element.kinds <= _LAYOUT_KINDS else _MIN_WRAPPER_CHARACTERS
                )
                self.furniture[start] = _BoilerplateElement(
                    parent.furniture, length_threshold
                )
            self._open.append(element)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            decoded = (
                html.unescape(_OVERLONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pending.append((decoded, self._open[-1]))

    def end_line(self) -> None:
        if self._pending:
            parts, self._pending = self._pending, []
            if line := _build_line(parts):
                self.lines.append(line)


def _build_line(parts: list[tuple[str, _Element]]) -> _Line | None:
    """Join text fragments into a line, dropping inline boilerplate (e.g. a mid-sentence ad) if other text remains."""
    for selected in ([part for part in parts if not part[1].furniture], parts):
        if text := " ".join("".join(fragment for fragment, _ in selected).split()):
            link_chars = sum(
                _count_alphanumerics(fragment)
                for fragment, element in selected
                if element.link
            )
            is_menu = (
                link_chars > 0
                and link_chars >= _MENU_LINK_DENSITY * _count_alphanumerics(text)
            )
            return _Line(
                text,
                next(element for fragment, element in selected if fragment.strip()),
                is_menu,
                parts,
            )
    return None


def _count_alphanumerics(text: str) -> int:
    return sum(map(str.isalnum, text))


def _build_child_element(
    parent: _Element, tag: str, attribute_text: str, start: int
) -> _Element:
    is_hidden = tag in _HIDDEN_TAGS
    focus = {"main": 1, "article": 2}.get(tag, 0)
    kinds = _BOILERPLATE_TAGS & {tag}
    if attribute_text and tag not in ("html", "body"):
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(attribute_text))
        }
        is_hidden = (
            is_hidden
            or "hidden" in attributes
            or bool(_HIDING_STYLE.search(attributes.get("style", "")))
        )
        role = attributes.get("role", "").lower()
        # Ignore ids on headings and anchors, since they usually repeat the heading text.
        element_id = (
            "" if re.fullmatch("h[1-6]|span|a", tag) else attributes.get("id", "")
        )
        normalized_names = re.sub(
            "(?<=[a-z])(?=[A-Z])", "-", f"{attributes.get('class', '')} {element_id}"
        ).lower()
        names = [
            name for name in normalized_names.split() if not _MODIFIER_NAME.search(name)
        ]
        kinds |= _BOILERPLATE_ROLES & {role} | _BOILERPLATE_WORDS.intersection(
            re.findall("[a-z]+", " ".join(names))
        )
        if (
            role == "article"
            or attributes.get("itemprop") == "articleBody"
            or any(map(_ARTICLE_NAME.fullmatch, names))
        ):
            focus = 2
        elif role == "main" or any(map(_MAIN_NAME.fullmatch, names)):
            focus = max(focus, 1)
    if parent.focus == 2:
        # A header inside an article contains its title, so it is not boilerplate.
        kinds -= {"header"}
    return _Element(
        tag,
        tag if tag in _BLOCKS else parent.block,
        parent.unseen or is_hidden,
        start if kinds and parent.block != "pre" else parent.furniture,
        parent.link or tag == "a",
        max(parent.focus, focus),
        kinds,
    )
