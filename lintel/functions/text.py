"""Expressions that trim, normalize and split text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
WORD_CHARACTERS = r"\p{L}\p{Nd}"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return F.coalesce(strip(text) == "", F.lit(True))


def normalize_name(text: Column | str) -> Column:
    """Strip and lowercase a name for comparison."""
    return F.lower(strip(text))


def to_ascii_digits(text: Column | str) -> Column:
    return F.translate(text, "٠١٢٣٤٥٦٧٨٩", "0123456789")


def word_set(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens, sorted so that equal sets produce equal arrays."""
    return F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)
        )
    )


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Match like ``ILIKE '%substring%'``, but treat ``%`` and ``_`` in the substring as literals."""
    return F.lower(text).contains(F.lower(F.lit(substring)))


def equals_ignoring_case(text: Column | str, other: str) -> Column:
    return F.lower(text) == F.lower(F.lit(other))


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, returning null instead of an empty string."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def without_code_fences(text: Column | str) -> Column:
    """Remove the Markdown code fences around the SQL in an LLM response."""
    return strip(F.replace(F.replace(text, F.lit("```sql")), F.lit("```")))


def first_non_empty(texts: Column) -> Column:
    """Return the first string in the array that is neither null nor empty."""
    return F.get(F.filter(texts, lambda text: text != ""), 0)


def first_line_containing(lines: Column, substring: str) -> Column:
    return F.get(F.filter(lines, lambda line: line.contains(substring)), 0)


def longest_line(lines: Column) -> Column:
    """Return the longest line by code point count, taking the first on a tie."""
    return F.reduce(
        lines,
        F.lit(""),
        lambda acc, line: F.when(F.length(line) > F.length(acc), line).otherwise(acc),
    )
