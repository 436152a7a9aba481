"""Expressions that extract elements, text and attributes from HTML, entirely in the JVM.

An *element* here is the markup from an opening tag up to, but excluding, its closing tag. On a truncated page,
unclosed elements run to the end of the input. Each tag is first annotated with its nesting level among tags of the
same name, so an element ends at the next closing tag with the same name and level, regardless of nesting depth.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.basics import nested_literal, let
from lintel.functions.text import first_match, strip

_TAG_NAME = r"[a-zA-Z][^\s/>]*+"
_TAG_NAME_END = r"(?=[\s/>])"
_NESTING_LEVEL = " -?[0-9]++ "
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_ATTRIBUTE = r"""[\s/]*+[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
# Elements that never have content.
_VOID_ELEMENTS = "(?i:area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr)"
_ENTITY = r"&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[a-zA-Z][a-zA-Z0-9]*+;?"
_REPLACEMENT_CHARACTER = 0xFFFD


def _attribute_prefix_pattern(attribute_name: str) -> str:
    return rf"(?:{_ATTRIBUTE})*?[\s/]*+(?i:{re.escape(attribute_name)})\s*+=\s*+"


def _attribute_filter_pattern(attribute_name: str, template: str) -> str:
    """Build an attribute lookahead. In ``template``, ``{any}`` matches a character of the value, ``{end}`` its end."""
    alternatives = [
        quote + template.replace("{any}", f"[^{quote}]").replace("{end}", quote)
        for quote in "\"'"
    ]
    alternatives.append(
        "(?![\"'])" + template.replace("{any}", r"[^\s>]").replace("{end}", r"[\s>]")
    )
    return (
        f"(?={_attribute_prefix_pattern(attribute_name)}(?:{'|'.join(alternatives)}))"
    )


def _element_content_pattern(group_name: str) -> str:
    """Build a pattern for content up to the closing tag whose name and level were captured by ``group_name``."""
    return rf"(?:[^<]++|<(?!/(?i:\k<{group_name}>)))*+"


# A list item's closing tag is optional: the next item or the end of the list closes it implicitly.
_LIST = "(?i:[uo]l)"
_NESTED_LIST = (
    rf"<(?<list>{_LIST}{_NESTING_LEVEL}){_element_content_pattern('list')}(?:</)?+"
)
_LIST_ITEM_CONTENT = (
    rf"(?:[^<]++|{_NESTED_LIST}|<(?!/?(?i:li){_TAG_NAME_END}|/{_LIST} ))*+"
)


@dataclass(frozen=True)
class Selector:
    """An element selector, similar to the CSS ``tag.class[attribute*=contains]`` or ``tag[attribute=equals]``."""

    tag: str | None = None
    classes: tuple[str, ...] = ()
    attribute: str | None = None
    contains: str | None = None
    equals: str | None = None

    def _tests(self) -> str:
        filters = [
            _attribute_filter_pattern(
                "class", rf"(?:{{any}}*\s)?{re.escape(name)}(?:\s|{{end}})"
            )
            for name in self.classes
        ]
        if self.contains is not None:
            filters.append(
                _attribute_filter_pattern(
                    self.attribute, "{any}*?" + re.escape(self.contains)
                )
            )
        if self.equals is not None:
            filters.append(
                _attribute_filter_pattern(
                    self.attribute, re.escape(self.equals) + "{end}"
                )
            )
        return "".join(filters)

    def _name(self) -> str:
        return f"(?i:{self.tag}){_TAG_NAME_END}" if self.tag else _TAG_NAME

    def opening_tag(self) -> str:
        return f"<{self._name()}{self._tests()}{_REST_OF_TAG}"

    def element(self) -> str:
        content = (
            _LIST_ITEM_CONTENT if self.tag == "li" else _element_content_pattern("own")
        )
        lookahead = (
            f"(?={self._name()}{self._tests()})(?=(?<own>{_TAG_NAME}{_NESTING_LEVEL}))"
        )
        return f"<{lookahead}(?:{_VOID_ELEMENTS}{_TAG_NAME_END}{_REST_OF_TAG}|{_TAG_NAME}{_REST_OF_TAG}{content})"


def clean_html(page: Column | str) -> Column:
    """Remove comments, scripts, styles and any truncated final tag, then annotate nesting levels.

    Apply this before selecting elements.
    """
    strip_pattern = rf"<!--.*?(?:-->|\z)|<(?i:(script|style)){_TAG_NAME_END}.*?(?:</(?i:\1)\s*+>|\z)|</?[a-zA-Z][^>]*+\z"
    cleaned = F.regexp_replace(page, f"(?s){strip_pattern}", "")
    # Each piece is an optional tag and the text that follows it.
    pieces = F.regexp_extract_all(
        cleaned, F.lit(f"(?:</?{_TAG_NAME}{_REST_OF_TAG}|(?s:.))[^<]*+"), 0
    )
    return let(pieces, _annotate_nesting_levels)


def _annotate_nesting_levels(pieces: Column) -> Column:
    """Concatenate the pieces, inserting each tag's nesting level after its name."""

    def annotate_all(prefixes: Column, levels: Column) -> Column:
        def annotate_tag(prefix: Column, i: Column) -> Column:
            suffix = F.substr(pieces[i], F.length(prefix) + 1)
            return F.when(prefix == "", suffix).otherwise(
                F.concat_ws(" ", prefix, levels[i], suffix)
            )

        return F.array_join(F.transform(prefixes, annotate_tag), "")

    prefixes = F.transform(
        pieces, lambda piece: F.regexp_extract(piece, rf"\A</?{_TAG_NAME}", 0)
    )
    return let(
        prefixes,
        lambda prefixes: let(
            _compute_nesting_levels(prefixes),
            lambda levels: annotate_all(prefixes, levels),
        ),
    )


def _compute_nesting_levels(prefixes: Column) -> Column:
    """Compute a nesting level for each ``<name`` or ``</name`` prefix, shared by matching opening and closing tags.

    After sorting by name and position, the index of the k-th opening tag gives the number of closing tags before
    it, and vice versa. Integer pairs are packed into a single bigint for faster sorting.
    """

    def pack(high: Column, low: Column) -> Column:
        return F.shiftleft(high.cast("bigint"), 32) + low

    def low_bits(packed: Column) -> Column:
        return packed.bitwiseAND(2**32 - 1)

    def sort_key(prefix: Column, position: Column) -> Column:
        name = F.lower(F.ltrim(prefix, F.lit("</")))
        return pack(F.hash(name), 2 * position + prefix.startswith("</").cast("int"))

    def compute_levels(keys: Column) -> Column:
        def compute_packed_levels(is_closing: int) -> Column:
            indexes = F.filter(
                F.transform(keys, lambda _, i: i),
                lambda i: keys[i].bitwiseAND(1) == is_closing,
            )
            sign = -1 if is_closing else 1
            return F.transform(
                indexes,
                lambda i, k: pack(
                    low_bits(keys[i]) / 2, 2**30 + sign * (2 * k - i) - is_closing
                ),
            )

        return F.transform(
            F.sort_array(F.concat(compute_packed_levels(0), compute_packed_levels(1))),
            lambda packed: low_bits(packed) - 2**30,
        )

    return let(F.sort_array(F.transform(prefixes, sort_key)), compute_levels)


def select_all(html: Column, selector: Selector) -> Column:
    """Return all matching elements in document order, including nested matches."""
    return F.regexp_extract_all(html, F.lit(f"(?=({selector.element()}))"), 1)


def select_first(html: Column, selector: Selector) -> Column:
    return first_match(html, selector.element(), 0)


def select_inner_html(html: Column, selector: Selector) -> Column:
    """Concatenate the inner HTML of all matching elements, for use in selecting their descendants."""
    return F.array_join(F.transform(select_all(html, selector), content), "")


def select_list_items(html: Column, selector: Selector) -> Column:
    """Return the ``<li>`` elements that are direct children of the matching lists."""
    child_pattern = F.lit(
        f"<(?i:li){_TAG_NAME_END}{_REST_OF_TAG}{_LIST_ITEM_CONTENT}|{Selector().element()}"
    )
    children = F.transform(
        select_all(html, selector),
        lambda parent: F.regexp_extract_all(content(parent), child_pattern, 0),
    )
    return F.filter(
        F.flatten(children),
        lambda element: element.rlike(rf"\A<(?i:li){_TAG_NAME_END}"),
    )


def extract_script_text(page: Column | str, selector: Selector) -> Column:
    """Return the raw source of the first matching script. Scripts are not markup, so entities are not decoded."""
    return first_match(
        page, rf"{selector.opening_tag()}((?:[^<]++|<(?!/(?i:script)[\s>]))*+)"
    )


def content(element: Column) -> Column:
    return F.regexp_replace(element, rf"\A<{_TAG_NAME}{_REST_OF_TAG}", "")


def text(element: Column) -> Column:
    """Return an element's text with tags removed, entities decoded and surrounding whitespace stripped."""
    return strip(
        decode_entities(F.regexp_replace(element, f"</?{_TAG_NAME}{_REST_OF_TAG}", ""))
    )


def attribute(element: Column, name: str) -> Column:
    """Return an attribute's value with entities decoded, or null if the attribute is missing."""
    pattern = rf"""\A<{_TAG_NAME}{_attribute_prefix_pattern(name)}["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return decode_entities(F.get(F.regexp_extract_all(element, F.lit(pattern), 1), 0))


def decode_entities(escaped: Column) -> Column:
    # Map lookups are linear scans, so put the short, common names first.
    entity_map = nested_literal(
        {f"&{name}": html5[name] for name in sorted(html5, key=len)},
        "map<string,string>",
    )

    def decode(token: Column) -> Column:
        return (
            F.when(
                token.rlike(r"\A&#(?:[0-9]|[xX][0-9a-fA-F])"),
                _decode_numeric_entity(token),
            )
            .when(
                token.startswith("&"),
                F.coalesce(F.try_element_at(entity_map, token), token),
            )
            .otherwise(token)
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(escaped, F.lit(f"[^&]++|{_ENTITY}|&"), 0), decode
        ),
        "",
    )


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, "[0-9a-fA-F]+", 0)
    parsed_hex = F.when(F.length(digits) < 16, F.conv(digits, 16, 10))
    code_point = (
        F.when(entity.rlike("[xX]"), parsed_hex).otherwise(digits).try_cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.format_string(
        "%c", F.when(is_valid, code_point).otherwise(_REPLACEMENT_CHARACTER)
    )
