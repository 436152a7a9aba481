"""Regular expressions for matching many keywords in a single pass over a string."""

from __future__ import annotations

import os
import re
from collections.abc import Collection
from itertools import batched, groupby

from lintel.functions.text import WORD_CHARACTERS

# Java lookbehinds use whole code points only if the pattern contains a non-BMP character, so include a non-BMP letter.
WORD_START = f"(?<![{WORD_CHARACTERS}\U00010400])"
WORD_END = f"(?![{WORD_CHARACTERS}])"

LOOKAHEAD_CHARACTERS = 4
INITIALS_PER_LOOKAHEAD = 6


def with_word_boundaries(pattern: str) -> str:
    return WORD_START + pattern + WORD_END


def is_word_character(character: str) -> bool:
    return character.isalpha() or character.isdecimal()


def _build_trie_pattern(keywords: list[str]) -> str:
    """Build a trie regex from sorted keywords that tests shared prefixes once and prefers the longest match."""
    prefix = os.path.commonprefix(keywords)
    suffixes = [keyword[len(prefix) :] for keyword in keywords]
    branches = [
        _build_trie_pattern(list(group))
        for initial, group in groupby(suffixes, lambda s: s[:1])
        if initial
    ]
    if not branches:
        return re.escape(prefix)
    return f"{re.escape(prefix)}(?:{'|'.join(branches)}){'?' if '' in suffixes else ''}"


def _build_prefix_lookahead(keywords: Collection[str]) -> str:
    """Build a cheap prefilter on the next few characters that rejects most positions where no keyword starts."""
    char_classes = []
    for characters in map(
        set,
        zip(*(keyword[:LOOKAHEAD_CHARACTERS] for keyword in keywords), strict=False),
    ):
        # Java tests Latin-1 characters in one lookup but all others one by one, so collapse those into a range.
        non_latin1 = {character for character in characters if ord(character) > 0xFF}
        char_range = f"{min(non_latin1)}-{max(non_latin1)}" if non_latin1 else ""
        char_classes.append(
            f"[{re.escape(''.join(sorted(characters - non_latin1)))}{char_range}]"
        )
    return f"(?={''.join(char_classes)})"


def build_overlapping_keyword_pattern(
    keywords: Collection[str], whole_words: bool = False
) -> str:
    """Build a zero-width pattern so that overlapping keywords are all found. Group 1 captures the keyword."""
    if not keywords:
        return "(?!)()"
    branches = []
    # Sort in descending order so that an empty keyword is tried last.
    for initials in batched(
        sorted({keyword[:1] for keyword in keywords}, reverse=True),
        INITIALS_PER_LOOKAHEAD,
    ):
        group = sorted(keyword for keyword in keywords if keyword[:1] in initials)
        branches.append(_build_prefix_lookahead(group) + _build_trie_pattern(group))
    pattern = f"({'|'.join(branches)})"
    return f"{_build_prefix_lookahead(keywords)}(?={with_word_boundaries(pattern) if whole_words else pattern})"
