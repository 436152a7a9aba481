"""Parser for source code and configuration assignments embedded anywhere in a document.

A single lenient grammar covers programming languages, shells, JSON, YAML, TOML, INI and XML: a target followed by
concatenated terms. A term that references a constant, defined earlier or later, resolves to that constant's literals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

URL_PASSWORD = "URL password"

_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      \b(?:name|key)["']?[ \t]*[:=][ \t]*["']?({_NAME})["']?,?\s+["']?value["']?[ \t]*[:=]  # name: X, value:
    | (?<![\w.-])-{{0,2}}({_NAME})["']?\]?[ \t]*+                                            # x, "x", a["x"], --x
      (?::[ \t]*[\w&\[\]<>]++[ \t]+(?==))?                                                   # a type annotation
      (?::=|=>|<-|=(?!=)|:(?![:/]))
    | (?:\#define|\bENV|\bARG)[ \t]+({_NAME})[ \t]
    | (?<!\S)--({_NAME})[ \t]++(?!-|{_NAME}[:=])                                             # --x value
    | <({_NAME})>
    | \(["']({_NAME})["'],                                                                   # setenv("X",
    | \bset_?({_NAME})\(
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    [ \t]*+(?:\(\s*+)?
    (?: [rRbBuUfF]{0,2}
        (?: \"\"\"(.*?)\"\"\" | '''(.*?)''' | "((?:[^"\\\n]|\\.)*+)" | '((?:[^'\\\n]|\\.)*+)' | `([^`\n]*+)` )
      | (?:Bearer[ ]|Basic[ ])?(?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>()\[\]{}])++)
    )
    """,
    re.VERBOSE | re.DOTALL,
)
_CONCAT_OPERATOR = re.compile(
    r"""\s*+(?:\+|\|\|)\s*+|[ \t]++(?:\.\.?|&)[ \t]|(?<=["'])\s++(?=["'](?![\w.-]++["'][ \t]*[:=]))"""
)
_YAML_BLOCK_SCALAR = re.compile(
    r"[ \t]*+[|>][+-]?\r?\n( ++)([^\r\n]*+(?:\r?\n\1[^\r\n]*+)*+)"
)
_URL_PASSWORD = re.compile(r"""://[^\s/:@"']*+:([^\s/@"']++)@""")
_INTERPOLATION = re.compile(
    r"\$?\{(\w+)\}|\$([A-Z_][A-Z0-9_]*)\b|%\((\w+)\)s|^[$*]([a-z_]+)$"
)


class Term(NamedTuple):
    """A text span that is a ``literal`` or a reference to ``name``. An unquoted span can be either."""

    start: int
    end: int
    literal: bool
    name: str | None = None


@dataclass(eq=False)
class Constant:
    """A literal or a concatenation of constants.

    Values are summarized rather than materialized, because repeating ``a = a + a`` grows them exponentially.
    """

    length: int
    characters: frozenset[str]
    literal: Term | None = None
    parts: tuple[Constant, ...] = ()


def parse_assignments(text: str) -> Iterator[tuple[str, list[Term]]]:
    """Yield each assignment target with its value's terms. Passwords in URLs use the target ``URL_PASSWORD``.

    Quoted values and YAML block scalars are also scanned, since they may contain nested assignments.
    """
    position = callee_end = block_end = 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        terms, position, cursor = [], target.end(), target
        if position >= block_end and (
            block := _YAML_BLOCK_SCALAR.match(text, position)
        ):
            terms = list(_split_interpolations(block))
            block_end = block.end()
            cursor = None
        while (
            cursor
            and cursor.end() >= callee_end
            and (term := _TERM.match(text, cursor.end()))
        ):
            # A call or subscript has no constant value, nor does any target inside the token before its bracket.
            if term["bare"] and text.startswith(("(", "["), term.end()):
                callee_end = term.end()
                break
            terms += _split_interpolations(term, term["bare"])
            position = term.end() if term["bare"] else term.start(term.lastindex)
            cursor = _CONCAT_OPERATOR.match(text, term.end())
        yield target[target.lastindex], terms
    for password in _URL_PASSWORD.finditer(text):
        yield URL_PASSWORD, list(_split_interpolations(password))


def resolve_constants(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield each assignment target with its resolved value.

    A reference resolves to the most recent preceding assignment, falling back to the last one in the text.
    """
    assignments = list(parse_assignments(text))
    symbols = {}
    for is_final_pass in (False, True):
        for name, terms in assignments:
            parts = tuple(
                filter(
                    None,
                    (
                        symbols.get(term.name) or _literal_to_constant(text, term)
                        for term in terms
                    ),
                )
            )
            length = min(sum(part.length for part in parts), len(text))
            symbols[name] = Constant(
                length,
                frozenset().union(*(part.characters for part in parts)),
                parts=parts,
            )
            if is_final_pass:
                yield name, symbols[name]


def _literal_to_constant(text: str, term: Term) -> Constant | None:
    return (
        Constant(term.end - term.start, frozenset(text[term.start : term.end]), term)
        if term.literal
        else None
    )


def _split_interpolations(term: re.Match, name: str | None = None) -> Iterator[Term]:
    offset, end = term.span(term.lastindex)
    start = offset
    for placeholder in _INTERPOLATION.finditer(term[term.lastindex]):
        if start < offset + placeholder.start():
            yield Term(start, offset + placeholder.start(), literal=True)
        start = offset + placeholder.end()
        yield Term(
            offset + placeholder.start(),
            start,
            literal=False,
            name=placeholder[placeholder.lastindex],
        )
    if start < end:
        yield Term(start, end, literal=True, name=name)
