"""Standardised silver: prices in EGP, areas in square metres, geocoded locations, and one row per home."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import digest
from lintel.functions.text import word_set
from lintel.operators.frames import (
    materialise,
    with_size_stats,
    repartition_for_parallelism,
)
from lintel.operators.joins import null_safe_join, avoid_broadcast_if_large
from lintel.operators.ranking import with_row_number
from lintel.plans.lakehouse.bronze import (
    BRONZE_TABLE,
    PORTAL_HEADERS,
    REJECTED_FILES_TABLE,
    load_bronze,
)
from lintel.plans.lakehouse.gold import publish_gold
from lintel.plans.lakehouse.silver import clean_with_units
from lintel.plans.market.dashboards import geocode
from lintel.plans.similar.duplicates import NearDuplicates
from lintel.schemas import RAW_FIELDS, SILVER_FIELDS
from lintel.sources import files
from lintel.sources.inputs import fingerprint_inputs, read_table, read_tables
from lintel.sources.landing import landing_path
from lintel.sources.warehouse import Warehouse

HOMES_TABLE = "silver_standardised"
HOME_MAP_TABLE = "record_homes"
LOOKUP_TABLES = ("unit_rates", "place_aliases", "places")
RECORD_KEY = ("file_id", "record_no")


def standardise(
    records: DataFrame,
    unit_rates: DataFrame,
    aliases: DataFrame,
    gazetteer: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the valid raw records (``listing_id, source, ...``) with converted units and geocoded locations."""
    geocoded = geocode(
        clean_with_units(records, unit_rates, aliases), gazetteer, aliases
    )
    standardised = geocoded.withColumn("location", F.coalesce("place", "location"))
    return standardised.select(
        "listing_id", "source", *SILVER_FIELDS, "region", "lat", "lon", *keep
    )


def deduplicate_homes(valid_records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the record-to-home mapping and return each home's first record with ``records`` and ``portals`` counts."""
    valid_records = materialise(valid_records)
    # A title with no tokens never matches. Substitute a row hash so that exact duplicates still do.
    title = F.when(F.array_size(word_set("title")) > 0, F.col("title")).otherwise(
        F.hex(digest(*SILVER_FIELDS))
    )
    clusters = NearDuplicates(valid_records.withColumn("title", title)).clusters()
    home_mapping = warehouse.table(HOME_MAP_TABLE).overwrite(
        clusters.selectExpr(
            "listing_id AS record_id",
            "cluster_id AS listing_id",
            "cluster_size AS records",
            "portals",
        )
    )
    return valid_records.join(
        avoid_broadcast_if_large(home_mapping)
        .filter("record_id = listing_id")
        .drop("record_id"),
        "listing_id",
    )


def _with_listing_id(bronze: DataFrame) -> DataFrame:
    """Add a surrogate ``listing_id`` that increases by file and record and is stable when files with higher ids land."""
    file_positions = with_size_stats(
        with_row_number(materialise(bronze.select("file_id").distinct()), [], "file_id")
    )
    return null_safe_join(bronze, file_positions, ["file_id"]).selectExpr(
        "*", "shiftleft(position, 32) + record_no AS listing_id"
    )


def get_files_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return the warehouse for layers built from landed files: ``output_dir``, or a section of the default warehouse."""
    return (
        Warehouse(spark, output_dir)
        if output_dir
        else Warehouse.of(spark).section("from_files")
    )


def build_gold_from_files(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Refresh bronze, standardised silver and gold from the landed files and return the gold listings.

    Each layer reads its upstream table and is rebuilt only if its inputs have changed.
    """
    spark = warehouse.spark
    bronze = warehouse.table(BRONZE_TABLE)
    homes = warehouse.table(HOMES_TABLE)
    landing_dir = landing_path(spark, data_dir)
    landing_fingerprint = files.fingerprint(spark, landing_dir)
    if bronze.notes().get("built_from") != landing_fingerprint:
        load_bronze(
            landing_dir,
            warehouse,
            PORTAL_HEADERS,
            keep=(*RECORD_KEY, "source"),
            built_from=landing_fingerprint,
        )

    def build_homes() -> DataFrame:
        valid_records = standardise(
            _with_listing_id(bronze.read()),
            *read_tables(spark, data_dir, *LOOKUP_TABLES),
            keep=RECORD_KEY,
        )
        return deduplicate_homes(valid_records, warehouse)

    homes_df = homes.refresh(
        f"{bronze.stamp()}:{fingerprint_inputs(spark, data_dir, *LOOKUP_TABLES)}",
        build_homes,
    )
    warehouse.register(BRONZE_TABLE, REJECTED_FILES_TABLE, HOME_MAP_TABLE)
    return publish_gold(homes_df, warehouse, built_from=homes.stamp())


def read_record_keys(warehouse: Warehouse) -> DataFrame:
    """Return the source file id and record number of each ``listing_id`` produced by :func:`build_gold_from_files`."""
    return warehouse.table(HOMES_TABLE).read().select("listing_id", *RECORD_KEY)


def silver_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the standardised silver table: convert units, geocode locations, and deduplicate homes across portals."""
    warehouse = Warehouse.of(spark)
    raw = repartition_for_parallelism(read_table(spark, data_dir, "raw_listings"))
    records = raw.selectExpr(
        "record_id AS listing_id", "source", *RAW_FIELDS
    ).distinct()
    valid_records = standardise(records, *read_tables(spark, data_dir, *LOOKUP_TABLES))
    return warehouse.table(HOMES_TABLE).rebuild(
        lambda: deduplicate_homes(valid_records, warehouse)
    )
