"""End-to-end refresh from the landing directory to the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.plans.lakehouse.bronze import BRONZE_TABLE, load_bronze
from lintel.plans.lakehouse.gold import publish_gold
from lintel.plans.lakehouse.silver import SILVER_TABLE, to_silver
from lintel.schemas import SILVER_SCHEMA
from lintel.sources import files
from lintel.sources.inputs import read_table
from lintel.sources.landing import landing_path
from lintel.sources.warehouse import Warehouse


def refresh_silver_and_gold(warehouse: Warehouse, aliases: DataFrame) -> DataFrame:
    """Refresh silver and gold from the stored bronze table and return the gold listings.

    Each layer reads its upstream table and records that table's version. Layers with unchanged inputs are
    skipped, so an interrupted run resumes where it stopped.
    """
    bronze = warehouse.table(BRONZE_TABLE)
    silver = warehouse.table(SILVER_TABLE, schema=SILVER_SCHEMA)
    alias_checksum = aliases.agg(F.bit_xor(F.xxhash64("alias", "location"))).first()[0]
    silver_df = silver.refresh(
        f"{bronze.stamp()}:{alias_checksum}", lambda: to_silver(bronze.read(), aliases)
    )
    return publish_gold(silver_df, warehouse, built_from=silver.stamp())


def refresh_lakehouse(
    landing_dir: str, aliases: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load the landed files into bronze, clean them into silver, publish gold, and return the location summary."""
    landing_fingerprint = files.fingerprint(warehouse.spark, landing_dir)
    if warehouse.table(BRONZE_TABLE).notes().get("built_from") != landing_fingerprint:
        load_bronze(landing_dir, warehouse, built_from=landing_fingerprint)
    refresh_silver_and_gold(warehouse, aliases)
    return (
        warehouse.table("gold_location_summary")
        .read()
        .orderBy(F.desc("total_properties"), "location")
    )


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end refresh from landed files to the five gold tables, resuming any interrupted run."""
    aliases = read_table(spark, data_dir, "place_aliases")
    return refresh_lakehouse(
        landing_path(spark, data_dir), aliases, Warehouse.of(spark)
    )
