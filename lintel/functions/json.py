"""Strict JSON parsing that returns null for malformed input instead of failing or returning a partial document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.basics import let

# When enabled, a duplicate key takes its last value; otherwise the whole document is rejected.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def document(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one complete JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is wrapped
    in an array with its checksum as a sentinel second element, which the parser must reach.
    """
    checksum = F.xxhash64(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )

    def unwrap_if_valid(values: Column) -> Column:
        return F.when(
            F.try_variant_get(values, "$[1]", "bigint") == checksum,
            F.try_variant_get(values, "$[0]", "variant"),
        )

    return let(parsed, unwrap_if_valid)


def is_string(value: Column | str, path: str) -> Column:
    """Check whether the value at ``path`` is a string, the only JSON type that can be cast to binary."""
    return F.try_variant_get(value, path, "binary").isNotNull()


def parse_integer(value: Column) -> Column:
    """Return a JSON integer as a bigint, or null for any other value, such as ``"7"`` or ``7.5``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def members(value: Column) -> Column:
    """Return a JSON object's members as a map of variants, or null if the value is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")
