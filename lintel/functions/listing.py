"""Derived listing attributes: property type, area segment, price per square meter and move-in readiness."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.patterns import with_word_boundaries

# Property types in ascending precedence: if a title matches several, the last one listed here is used.
PROPERTY_TYPES = (
    "Villa",
    "Duplex",
    "Chalet",
    "Apartment",
    "Townhouse",
    "Twinhouse",
    "Cabin",
    "Penthouse",
    "Office",
    "Loft",
    "Studio",
    "Medical",
    "Family House",
    "Retail",
    "Building",
)
UNKNOWN_TYPE = "Unknown"

# Phrases that sellers use to mark a property as move-in ready.
READY_PHRASES = ("ready to move", "ready-to-move", "rtm", "move in", "move-in")

# Area segments in square meters: below 100, up to 200, up to 400, and above 400.
AREA_SEGMENTS = (
    "Small (<100 SQM)",
    "Medium (100-200 SQM)",
    "Large (200-400 SQM)",
    "Luxury / Mega (>400 SQM)",
)


def _property_type_matches(lower_title: Column) -> list[Column]:
    return [
        F.when(lower_title.contains(name.lower()), name)
        for name in reversed(PROPERTY_TYPES)
    ]


def title_type(lower_title: Column) -> Column:
    """Infer the property type from a lowercase title by substring match."""
    return F.coalesce(*_property_type_matches(lower_title), F.lit(UNKNOWN_TYPE))


def extract_property_types(lower_title: Column) -> Column:
    """Return all property types found in a lowercase title, highest precedence first."""
    return F.array_compact(F.array(*_property_type_matches(lower_title)))


def is_ready(lower_title: Column, whole_words: bool = False) -> Column:
    """Return 1 if the title has a move-in phrase, else 0. Without ``whole_words``, ``rtm`` matches ``apartment``."""
    has_phrase = reduce(or_, map(lower_title.contains, READY_PHRASES))
    if whole_words:
        has_phrase &= lower_title.rlike(
            with_word_boundaries("(?:" + "|".join(map(re.escape, READY_PHRASES)) + ")")
        )
    return F.when(has_phrase, 1).otherwise(0)


def price_per_sqm(price: Column | str = "price", area: Column | str = "area") -> Column:
    return F.round(F.try_divide(price, area), 2)


def area_segment(area: Column) -> Column:
    """Bucket an area into its segment. Null areas fall into the largest segment."""
    small, medium, large, luxury = AREA_SEGMENTS
    return (
        F.when(area < 100, small)
        .when(area <= 200, medium)
        .when(area <= 400, large)
        .otherwise(luxury)
    )
