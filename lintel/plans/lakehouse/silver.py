"""Silver layer: typed, validated listings with canonical locations, and a quarantine for rejected records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions import numbers, places
from lintel.functions.text import to_ascii_digits
from lintel.operators.frames import repartition_for_parallelism, with_columns_once
from lintel.operators.joins import with_lookup_value
from lintel.operators.keywords import with_keywords
from lintel.schemas import RAW_FIELDS, SILVER_FIELDS, SILVER_SCHEMA
from lintel.sources.csv import CsvExport
from lintel.sources.inputs import read_table
from lintel.sources.warehouse import Warehouse

SILVER_TABLE = "silver_properties"
QUARANTINE_TABLE = "silver_quarantine"

_AMOUNT_TYPES = {"price": "bigint", "area": "int"}


def _parse_room_counts() -> dict[str, Column]:
    return {
        "bedrooms": numbers.parse_room_count(
            numbers.normalize_bedroom_text(F.col("bedrooms"))
        ),
        "bathrooms": numbers.parse_room_count(F.col("bathrooms")),
    }


def _parse_numeric_fields() -> dict[str, Column]:
    """Parse the four numeric fields; unparseable, non-positive or overflowing values become null."""
    return {
        field: numbers.amount(F.col(field), data_type)
        for field, data_type in _AMOUNT_TYPES.items()
    } | _parse_room_counts()


def passes() -> Column:
    """Return a predicate that is true when a raw row has a location and all four numeric fields are valid."""
    return reduce(
        and_, map(F.isnotnull, ["location", *_parse_numeric_fields().values()])
    )


def failure_reasons() -> Column:
    """Return a row's validation errors as a sorted ``field:problem`` array, empty if and only if the row is valid."""
    errors = {
        **{
            field: numbers.amount_problem(F.col(field), data_type)
            for field, data_type in _AMOUNT_TYPES.items()
        },
        "bedrooms": numbers.room_count_error(
            numbers.normalize_bedroom_text(F.col("bedrooms"))
        ),
        "bathrooms": numbers.room_count_error(F.col("bathrooms")),
        "location": F.when(F.isnull("location"), "missing"),
    }
    return F.array_compact(
        F.array(
            *(F.concat(F.lit(f"{field}:"), errors[field]) for field in sorted(errors))
        )
    )


def _to_valid_typed_rows(
    raw: DataFrame, parse_exprs: Mapping[str, Column]
) -> DataFrame:
    """Replace raw strings with parsed values, dropping rows where the location or any parsed value is null."""
    parsed = with_columns_once(
        raw.filter("location IS NOT NULL"),
        **{f"_{field}": parse_exprs[field] for field in parse_exprs},
    )
    valid_rows = parsed.filter(
        " AND ".join(f"_{field} IS NOT NULL" for field in parse_exprs)
    )
    return valid_rows.drop(*parse_exprs).withColumnsRenamed(
        {f"_{field}": field for field in parse_exprs}
    )


def with_canonical_location(
    df: DataFrame, aliases: DataFrame, is_invalid_location: Column
) -> DataFrame:
    """Map ``location`` to its district's canonical name in the alias table, defaulting to the capitalised district."""
    token = F.col("_token")
    mapped = with_lookup_value(
        df.withColumn("_token", places.district_token("location")),
        token,
        aliases.select("alias", "location"),
        "_name",
        default=F.initcap(token),
    )
    location = F.when(is_invalid_location, places.UNKNOWN_LOCATION).otherwise(
        F.col("_name")
    )
    return mapped.withColumn("location", location).drop("_token", "_name")


def clean_listings(
    raw: DataFrame, aliases: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid rows with typed fields and canonical locations. Decimals are truncated; duplicates are kept."""
    cleaned = with_canonical_location(
        _to_valid_typed_rows(raw, _parse_numeric_fields()),
        aliases,
        places.contains_ago("location"),
    )
    return cleaned.select(*keep, *SILVER_FIELDS)


def to_silver(bronze: DataFrame, aliases: DataFrame) -> DataFrame:
    """Deduplicate, validate and clean the raw rows. Rows that only become duplicates after cleaning are kept."""
    return clean_listings(bronze.select(*RAW_FIELDS).distinct(), aliases)


def to_repaired_silver(bronze: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build silver with lenient rules that avoid the known data loss of the default ones.

    Parses ``130 Sq. M.`` and ``1.500.000``, rejects areas that truncate to 0, keeps place names that
    contain "ago", normalises alternative spellings, and deduplicates after cleaning instead of before.
    """
    amounts = {
        field: F.substring_index(numbers.first_amount(F.col(field)), ".", 1).try_cast(
            data_type
        )
        for field, data_type in _AMOUNT_TYPES.items()
    }
    return _clean_leniently(bronze, amounts, aliases).select(*SILVER_FIELDS).distinct()


def _clean_leniently(
    raw: DataFrame, amounts: Mapping[str, Column], aliases: DataFrame
) -> DataFrame:
    typed = _to_valid_typed_rows(raw, {**amounts, **_parse_room_counts()}).filter(
        "price > 0 AND area > 0"
    )
    cleaned = with_canonical_location(typed, aliases, places.is_ad_age("location"))
    return cleaned.withColumn(
        "location", places.normalize_location_spelling(F.col("location"))
    )


def clean_with_units(
    raw: DataFrame, unit_rates: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Convert prices to whole EGP and areas to whole square metres, and return the rows that pass lenient validation."""
    price = F.when(F.col("price_egp") < 2.0**63, F.col("price_egp").try_cast("bigint"))
    amounts = {"price": price, "area": F.col("area_sqm").try_cast("int")}
    return _clean_leniently(
        with_converted_units(raw, unit_rates), amounts, aliases
    ).select(raw.columns)


def with_failure_reasons(invalid_rows: DataFrame) -> DataFrame:
    return invalid_rows.select(
        "record_id", "source", *RAW_FIELDS, failure_reasons().alias("reasons")
    )


def get_quarantined_records(raw: DataFrame) -> DataFrame:
    """Return the distinct records that fail silver validation, with their raw values and all failure reasons."""
    return with_failure_reasons(
        raw.filter(~passes()).select("record_id", "source", *RAW_FIELDS).distinct()
    )


def with_converted_units(raw: DataFrame, unit_rates: DataFrame) -> DataFrame:
    """Add the price in EGP and the area in square metres, converting each by its longest matching unit token."""
    df, converted_columns = raw, []
    for field, kind, unit_col, amount_col in (
        ("price", "currency", "currency", "price_egp"),
        ("area", "area", "area_unit", "area_sqm"),
    ):
        unit_tokens = unit_rates.filter(F.col("kind") == kind).select(
            (-F.length("token")).alias("precedence"),
            F.col("token").alias("keyword"),
            "factor",
        )
        text = to_ascii_digits(field)
        df = with_keywords(df, F.lower(text), unit_tokens, f"{field}_units")
        unit = F.get(f"{field}_units", 0)
        amount = numbers.first_amount(text).try_cast("double") * F.coalesce(
            unit["factor"], F.lit(1.0)
        )
        converted_columns += [unit["keyword"].alias(unit_col), amount.alias(amount_col)]
    return df.select(*raw.columns, *converted_columns)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver table: deduplicate, parse and validate numeric fields, and canonicalise locations."""
    silver = to_silver(
        read_table(spark, data_dir, "raw_listings"),
        read_table(spark, data_dir, "place_aliases"),
    )
    return (
        Warehouse.of(spark).table(SILVER_TABLE, schema=SILVER_SCHEMA).overwrite(silver)
    )


def silver_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver table using lenient rules that parse dot-separated thousands and normalise spellings."""
    raw = repartition_for_parallelism(read_table(spark, data_dir, "raw_listings"))
    aliases = read_table(spark, data_dir, "place_aliases")
    return (
        Warehouse.of(spark)
        .table(SILVER_TABLE, schema=SILVER_SCHEMA)
        .overwrite(to_repaired_silver(raw, aliases))
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected records and their failure reasons to the quarantine table, to help fix the scrapers."""
    quarantined = get_quarantined_records(
        repartition_for_parallelism(read_table(spark, data_dir, "raw_listings"))
    )
    return Warehouse.of(spark).table(QUARANTINE_TABLE).overwrite(quarantined)


def unit_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prices in mixed currencies to EGP and areas in mixed units to square metres."""
    records = (
        repartition_for_parallelism(read_table(spark, data_dir, "raw_listings"))
        .select("record_id", "price", "area")
        .distinct()
    )
    return with_converted_units(
        records, read_table(spark, data_dir, "unit_rates")
    ).drop("price", "area")


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw records to CSV and read them back as a downstream consumer would."""
    export = CsvExport(spark, Warehouse.of(spark).path("raw_listings_csv"))
    export.write(
        repartition_for_parallelism(read_table(spark, data_dir, "raw_listings")).select(
            "record_id", *RAW_FIELDS
        )
    )
    return export.read()
