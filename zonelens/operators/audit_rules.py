"""Rules for the full accessibility audit, as Spark SQL expressions over the output of `page_audit.annotate_tags`.

They cover the parts of WCAG 2.0 and 2.1 (levels A and AA) and common best practice that can be checked from markup
alone. Checks that require a rendered page or manual review are reported as undecided.
"""

from __future__ import annotations

from dataclasses import dataclass

# Non-abstract WAI-ARIA 1.2 roles.
ARIA_ROLES = """
    alert alertdialog application article banner blockquote button caption cell checkbox code columnheader combobox
    complementary contentinfo definition deletion dialog directory document emphasis feed figure form generic grid
    gridcell group heading img insertion link list listbox listitem log main marquee math menu menubar menuitem
    menuitemcheckbox menuitemradio meter navigation none note option paragraph presentation progressbar radio
    radiogroup region row rowgroup rowheader scrollbar search searchbox separator slider spinbutton status strong
    subscript superscript switch tab table tablist tabpanel term textbox time timer toolbar tooltip tree treegrid
    treeitem
"""

# WAI-ARIA 1.2 and 1.3 states and properties, without the 'aria-' prefix.
ARIA_ATTRIBUTES = """
    activedescendant atomic autocomplete braillelabel brailleroledescription busy checked colcount colindex
    colindextext colspan controls current describedby description details disabled dropeffect errormessage expanded
    flowto grabbed haspopup hidden invalid keyshortcuts label labelledby level live modal multiline multiselectable
    orientation owns placeholder posinset pressed readonly relevant required roledescription rowcount rowindex
    rowindextext rowspan selected setsize sort valuemax valuemin valuenow valuetext
"""

# Valid final tokens of an autocomplete attribute, per the HTML standard.
AUTOCOMPLETE_FIELDS = """
    on off name honorific-prefix given-name additional-name family-name honorific-suffix nickname username
    new-password current-password one-time-code organization-title organization street-address address-line1
    address-line2 address-line3 address-level1 address-level2 address-level3 address-level4 country country-name
    postal-code cc-name cc-given-name cc-additional-name cc-family-name cc-number cc-exp cc-exp-month cc-exp-year
    cc-csc cc-type transaction-currency transaction-amount language bday bday-day bday-month bday-year sex url photo
    tel tel-country-code tel-national tel-area-code tel-local tel-local-prefix tel-local-suffix tel-extension email
    impp webauthn
"""


@dataclass(frozen=True)
class Rule:
    """A page-level check, defined by three SQL aggregate expressions over the page's tags."""

    name: str
    applies: str
    faults: str
    undecided: str = "false"


def _per_tag_rule(
    name: str, tag_filter: str, violation: str | None = None, doubt: str | None = None
) -> Rule:
    """Build a rule that checks each tag matching `tag_filter`. `doubt` is the condition for an undecided result."""
    violation_count = (
        f"count_if(({tag_filter}) AND ({violation}))" if violation else "0"
    )
    return Rule(
        name,
        f"any({tag_filter})",
        violation_count,
        f"any(({tag_filter}) AND ({doubt}))" if doubt else "false",
    )


def _required_tag_rule(name: str, tag_filter: str) -> Rule:
    """Build a rule that requires at least one tag matching `tag_filter` on the page."""
    return Rule(name, "true", f"int(count_if({tag_filter}) = 0)")


def _reference_rule(name: str, references: str, target: str) -> Rule:
    """Build a rule that requires each value in the `references` arrays to match the `target` of a tag on the page."""
    missing = (
        f"array_except(flatten(collect_list({references})), collect_set({target}))"
    )
    return Rule(name, f"count({references}) > 0", f"array_size({missing})")


def _uniqueness_rule(name: str, value: str) -> Rule:
    """Build a rule that requires `value` to be unique across the page's tags."""
    return Rule(
        name,
        f"count({value}) > 0",
        f"count({value}) - array_size(collect_set({value}))",
    )


def _sql_in_list(words: str) -> str:
    return "(" + ", ".join(f"'{word}'" for word in words.split()) + ")"


_NO_ACCESSIBLE_NAME = "NOT (labelled OR has_content)"
_INVALID_LANGUAGE = (
    "trim(attrs.lang) NOT RLIKE '^([A-Za-z]{2,3}|[ix](?=-))(-[A-Za-z0-9]{1,8})*+$'"
)
_NEEDS_LABEL = (
    "exposed AND (name IN ('select', 'textarea') "
    "OR name = 'input' AND type NOT IN ('hidden', 'image', 'button', 'submit', 'reset'))"
)
_ID_LISTS = "concat_ws(' ', attrs['aria-labelledby'], attrs['aria-describedby'], attrs['aria-owns'], attrs.headers)"
_TOGGLE_STATES = "array(attrs['aria-checked'], attrs['aria-pressed'], attrs['aria-expanded'], attrs['aria-hidden'])"

_WCAG_2_A = (
    # 1.1.1 Non-text content
    _per_tag_rule(
        "image_alt",
        "exposed AND name = 'img'",
        "attrs.alt IS NULL AND NOT labelled AND NOT decorative",
    ),
    _per_tag_rule(
        "image_button_alt",
        "exposed AND name = 'input' AND type = 'image'",
        "NOT (has_alt OR labelled)",
    ),
    _per_tag_rule(
        "area_alt",
        "exposed AND name = 'area' AND attrs.href IS NOT NULL",
        "NOT (has_alt OR labelled)",
    ),
    _per_tag_rule(
        "object_alt",
        "exposed AND name = 'object' AND NOT decorative",
        _NO_ACCESSIBLE_NAME,
    ),
    _per_tag_rule(
        "graphic_name",
        "exposed AND role = 'img' AND name <> 'img'",
        _NO_ACCESSIBLE_NAME,
    ),
    # 1.2.2 Captions; 1.4.2 Audio control
    Rule(
        "video_captions",
        "any(name = 'video')",
        "0",
        "count_if(name = 'track' AND attrs.kind ILIKE 'captions') = 0",
    ),
    _per_tag_rule(
        "audio_control",
        "name IN ('audio', 'video') AND attrs.autoplay IS NOT NULL",
        doubt="attrs.muted IS NULL AND attrs.controls IS NULL",
    ),
    # 1.3.1 Info and relationships
    _per_tag_rule(
        "list_children",
        "exposed AND parent IN ('ul', 'ol')",
        "name <> 'li' AND role <> 'listitem'",
    ),
    _per_tag_rule(
        "list_item_parent",
        "exposed AND name = 'li' AND role = ''",
        "parent NOT IN ('ul', 'ol', 'menu')",
    ),
    _per_tag_rule(
        "definition_list_children",
        "exposed AND parent = 'dl'",
        "name NOT IN ('dt', 'dd', 'div')",
    ),
    _per_tag_rule(
        "definition_item_parent",
        "exposed AND name IN ('dt', 'dd')",
        "parent NOT IN ('dl', 'div')",
    ),
    _reference_rule(
        "id_targets",
        rf"IF({_ID_LISTS} <> '', regexp_extract_all({_ID_LISTS}, r'\S+', 0), NULL)",
        "attrs.id",
    ),
    # 2.1.1 Keyboard; 2.2.1 Timing adjustable; 2.2.2 Pause, stop, hide
    _per_tag_rule(
        "server_side_image_map",
        "name = 'img' AND attrs.ismap IS NOT NULL",
        doubt="true",
    ),
    _per_tag_rule(
        "timed_refresh",
        "name = 'meta' AND attrs['http-equiv'] ILIKE 'refresh'",
        "try_cast(regexp_extract(attrs.content, '^ *([0-9]+)') AS double) BETWEEN 1 AND 72000",
    ),
    _per_tag_rule(
        "moving_text", "shown AND name IN ('blink', 'marquee')", "has_any_content"
    ),
    # 2.4.1 Bypass blocks; 2.4.2 Page titled; 2.4.4 Link purpose
    Rule(
        "bypass_blocks",
        "any(is_link)",
        "0",
        "count_if(is_main OR heading IS NOT NULL OR is_link AND attrs.href LIKE '#_%') = 0",
    ),
    _required_tag_rule(
        "page_title", "name = 'title' AND parent <> 'svg' AND has_any_content"
    ),
    _per_tag_rule("link_name", "exposed AND is_link", _NO_ACCESSIBLE_NAME),
    # 3.1.1 Language of page
    _required_tag_rule("page_language", "name = 'html' AND has_language"),
    _per_tag_rule(
        "page_language_valid", "name = 'html' AND has_language", _INVALID_LANGUAGE
    ),
    # 4.1.1 Parsing; 4.1.2 Name, role, value
    _uniqueness_rule("unique_ids", "nullif(attrs.id, '')"),
    _reference_rule(
        "field_label",
        f"IF({_NEEDS_LABEL}, IF(labelled OR in_label, array(), array(coalesce(attrs.id, concat(' ', pos)))), NULL)",
        "IF(name = 'label' AND has_content, attrs['for'], NULL)",
    ),
    _per_tag_rule(
        "button_name", "exposed AND name IN ('button', 'summary')", _NO_ACCESSIBLE_NAME
    ),
    _per_tag_rule(
        "input_button_name",
        "exposed AND name = 'input' AND type = 'button'",
        "NOT labelled AND coalesce(trim(attrs.value), '') = ''",
    ),
    _per_tag_rule(
        "frame_title",
        "exposed AND name IN ('iframe', 'frame') AND NOT decorative",
        "NOT labelled",
    ),
    _per_tag_rule(
        "widget_name",
        "exposed AND role IN ('button', 'link', 'menuitem', 'tab') AND name <> 'input'",
        _NO_ACCESSIBLE_NAME,
    ),
    _per_tag_rule("nested_controls", "shown AND focusable", "in_control"),
    _per_tag_rule(
        "role_known",
        "role <> ''",
        f"role NOT IN {_sql_in_list(ARIA_ROLES)} AND role NOT LIKE 'doc-%' AND role NOT LIKE 'graphics-%'",
    ),
    _per_tag_rule(
        "role_state",
        "role IN ('checkbox', 'radio', 'switch', 'slider', 'combobox') AND name NOT IN ('input', 'select')",
        "attrs[decode(role, 'slider', 'aria-valuenow', 'combobox', 'aria-expanded', 'aria-checked')] IS NULL",
    ),
    _per_tag_rule(
        "aria_attribute_known",
        "has_aria",
        f"exists(map_keys(attrs), key -> key LIKE 'aria-%' AND substr(key, 6) NOT IN {_sql_in_list(ARIA_ATTRIBUTES)})",
    ),
    _per_tag_rule(
        "aria_state_value",
        "has_aria",
        f"exists({_TOGGLE_STATES}, state -> lower(state) NOT IN ('', 'true', 'false', 'mixed', 'undefined'))",
    ),
    _per_tag_rule(
        "body_not_hidden", "name = 'body'", "attrs['aria-hidden'] ILIKE 'true'"
    ),
    _per_tag_rule(
        "hidden_not_focusable",
        "name IS NOT NULL AND shown AND NOT exposed",
        "focusable",
    ),
)

_WCAG_2_AA = (
    # 1.4.3 Contrast: the minimum ratio is 3 for large text and 4.5 for other text.
    _per_tag_rule(
        "text_contrast",
        "shown AND has_text",
        "contrast < 3",
        doubt="contrast IS NULL OR contrast < 4.5",
    ),
    # 1.4.4 Resize text
    _per_tag_rule(
        "zoom_allowed",
        "name = 'meta' AND attrs.name ILIKE 'viewport'",
        r"attrs.content RLIKE r'(?i)user-scalable\s*=\s*(no|0)' "
        r"OR try_cast(regexp_extract(attrs.content, r'(?i)maximum-scale\s*=\s*([0-9.]+)') AS double) < 2",
    ),
    # 3.1.2 Language of parts
    _per_tag_rule(
        "part_language_valid", "name <> 'html' AND has_language", _INVALID_LANGUAGE
    ),
)

_WCAG_21_A = (
    # 2.5.3 Label in name
    _per_tag_rule(
        "label_in_name",
        "exposed AND (is_link OR name = 'button') AND has_text AND attrs['aria-label'] <> ''",
        r"NOT contains(lower(attrs['aria-label']), lower(text)) AND text RLIKE r'^[\p{L}\p{N} ]{2,}$'",
    ),
)

_WCAG_21_AA = (
    # 1.3.5 Identify input purpose
    _per_tag_rule(
        "autocomplete_known",
        "name IN ('input', 'select', 'textarea') AND trim(attrs.autocomplete) <> ''",
        f"substring_index(lower(trim(attrs.autocomplete)), ' ', -1) NOT IN {_sql_in_list(AUTOCOMPLETE_FIELDS)}",
    ),
    # 1.4.12 Text spacing
    _per_tag_rule(
        "text_spacing",
        "shown AND attrs.style IS NOT NULL",
        "attrs.style RLIKE '(?i)(line-height|letter-spacing|word-spacing)[^;]*! *important'",
    ),
)

_BEST_PRACTICE = (
    _required_tag_rule("has_top_heading", "heading = 1"),
    _per_tag_rule(
        "heading_order", "heading IS NOT NULL", "heading > previous_heading + 1"
    ),
    _per_tag_rule("heading_text", "heading IS NOT NULL", _NO_ACCESSIBLE_NAME),
    Rule("one_main_landmark", "true", "abs(count_if(is_main) - 1)"),
    _per_tag_rule("text_in_landmarks", "shown AND has_text", "NOT in_landmark"),
    _reference_rule(
        "fragment_targets",
        "IF(is_link AND attrs.href RLIKE '^#(?!top$)[A-Za-z][A-Za-z0-9_-]*$', array(substr(attrs.href, 2)), NULL)",
        "coalesce(attrs.id, IF(name = 'a', attrs.name, NULL))",
    ),
    _per_tag_rule(
        "natural_tab_order",
        "attrs.tabindex IS NOT NULL",
        "try_cast(attrs.tabindex AS int) > 0",
    ),
    _uniqueness_rule("unique_access_keys", "lower(attrs.accesskey)"),
    _per_tag_rule("table_header_text", "exposed AND name = 'th'", _NO_ACCESSIBLE_NAME),
    _per_tag_rule(
        "table_header_scope",
        "attrs.scope IS NOT NULL",
        "name <> 'th' OR lower(attrs.scope) NOT IN ('row', 'col', 'rowgroup', 'colgroup')",
    ),
    _per_tag_rule(
        "dialog_name", "exposed AND role IN ('dialog', 'alertdialog')", "NOT labelled"
    ),
)

RULES_BY_STANDARD = {
    "wcag2a": _WCAG_2_A,
    "wcag2aa": _WCAG_2_AA,
    "wcag21a": _WCAG_21_A,
    "wcag21aa": _WCAG_21_AA,
    "best-practice": _BEST_PRACTICE,
}
