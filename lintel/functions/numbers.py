"""Expressions that parse numbers from scraped text. They never raise on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
_SIGNED_DIGITS = r"\A *[+-]?[0-9]+ *\z"
_POSITIVE_DIGITS = r"\A *\+?0*[1-9][0-9]* *\z"
# At least one non-zero digit and at most one dot.
_POSITIVE_AMOUNT = r"\A(?=[^1-9]*+[1-9])[^.]*+\.?+[^.]*+\z"

# Bedroom values that count as a single room.
ONE_ROOM_WORDS = ("studio", "office")


def amount(raw: Column, data_type: str) -> Column:
    """Parse a price or area from its digits and dots, truncating the fractional part.

    Return null if the input is unparseable, is zero or overflows ``data_type``.
    """
    digits = F.regexp_replace(F.substring_index(raw, ".", 1), "[^0-9]+", "")
    return F.when(
        raw.rlike(_POSITIVE_AMOUNT), F.concat(F.lit("0"), digits).try_cast(data_type)
    )


def amount_problem(raw: Column, data_type: str) -> Column:
    """Return the reason :func:`amount` rejects the value, or null if it is valid."""
    return (
        F.when(raw.isNull(), "missing")
        .when(~raw.rlike("[0-9]") | raw.rlike(r"\.[^.]*+\."), "unreadable")
        .when(~raw.rlike("[1-9]"), "not_positive")
        .when(amount(raw, data_type).isNull(), "overflow")
    )


def normalize_bedroom_text(raw: Column) -> Column:
    return F.when(F.lower(raw).isin(*ONE_ROOM_WORDS), "1").otherwise(raw)


def parse_room_count(raw: Column) -> Column:
    """Parse a positive integer with optional surrounding spaces, returning null for anything else."""
    return F.when(raw.rlike(_POSITIVE_DIGITS), raw.try_cast("int"))


def room_count_error(raw: Column) -> Column:
    """Return the reason :func:`parse_room_count` rejects the value, or null if it is valid."""
    return (
        F.when(raw.isNull(), "missing")
        .when(~raw.rlike(_SIGNED_DIGITS), "unreadable")
        .when(~raw.rlike(_POSITIVE_DIGITS), "not_positive")
        .when(raw.try_cast("int").isNull(), "overflow")
    )


def first_amount(raw: Column) -> Column:
    """Extract the first number as a plain decimal string, or an empty string if there is none.

    Commas are thousands separators, as are dots when there are several: ``1.500.000`` becomes 1500000 and
    ``130 Sq. M.`` becomes 130.
    """
    number = F.replace(F.regexp_extract(raw, "[0-9](?:[0-9,.]*[0-9])?", 0), F.lit(","))
    # Remove all dots if there are several; keep a single dot as the decimal point.
    return F.regexp_replace(number, r"\.([0-9]*+)(?=\.)(?:\.([0-9]*+)\z)?", "$1$2")


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double, returning null for anything else."""
    return F.regexp_extract(text, PLAIN_DECIMAL, 0).try_cast("double")


def decimal_text(number: Column | str) -> Column:
    """Format a number without scientific notation or trailing fractional zeros."""
    column = F.col(number) if isinstance(number, str) else number
    return F.call_function("format_number", column, F.lit("0." + "#" * 30))
