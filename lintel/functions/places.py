"""Expressions that extract the district from a scraped location string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_LOCATION = "UNKNOWN"

# Maps alternative district spellings to their canonical names.
LOCATION_ALIASES = {
    "Lumen Coast-shore": "Lumen Coast-Shore",
    "New Velmara - 4th Quarter": "New Velmara",
}


def district_token(location: Column | str) -> Column:
    """Extract the lowercase district from ``District\\n/\\nStreet`` or ``Estate, District, Region``."""
    before_street = F.substring_index(location, "\n/\n", 1)
    return F.lower(
        F.trim(F.substring_index(F.substring_index(before_street, ",", -2), ",", 1))
    )


def contains_ago(location: Column | str) -> Column:
    """Loosely check for an ad's age scraped as its location. Has false positives, such as ``Murelago Bay``."""
    return F.lower(location).contains("ago")


def is_ad_age(location: Column | str) -> Column:
    """Strictly check whether the entire string is an ad's age, such as ``2 weeks ago``."""
    return F.lower(location).rlike(
        r"(?U)\A *[0-9]+\s+(?:hour|day|week|month)s?\s+ago *\z"
    )


def normalize_location_spelling(location: Column) -> Column:
    alias_map = F.create_map(
        *(F.lit(name) for pair in LOCATION_ALIASES.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(alias_map, location), location)
