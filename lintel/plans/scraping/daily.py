"""Daily pipeline: process each portal's crawled pages through bronze, silver and gold into market statistics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.numbers import decimal_text
from lintel.operators.frames import create_local_dataframe, repartition_for_parallelism
from lintel.plans.lakehouse.bronze import BRONZE_TABLE, PORTAL_HEADERS
from lintel.plans.lakehouse.refresh import refresh_silver_and_gold
from lintel.plans.scraping.html_pages import card_listings, labelled_listings
from lintel.plans.scraping.json_pages import (
    extract_catalogue_listings,
    extract_embedded_listings,
    parse_catalogue,
    parse_embedded,
)
from lintel.plans.scraping.text_cards import text_card_listings
from lintel.schemas import RAW_FIELDS, RAW_FIELDS_SCHEMA
from lintel.session import run_concurrently
from lintel.sources.csv import union_sources
from lintel.sources.inputs import fingerprint_inputs, read_table
from lintel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PORTAL_STATUS_TABLE = "portal_status"


class Portal(NamedTuple):
    source: str
    input_table: str
    extract: Callable[[DataFrame], DataFrame]


PORTALS = (
    Portal("cardsite", "crawl_pages", card_listings),
    Portal("labelsite", "crawl_pages", labelled_listings),
    Portal("textsite", "text_cards", text_card_listings),
    Portal(
        "apisite",
        "crawl_pages",
        lambda pages: extract_catalogue_listings(parse_catalogue(pages)),
    ),
    Portal(
        "jsonsite",
        "crawl_pages",
        lambda pages: extract_embedded_listings(parse_embedded(pages)),
    ),
)


def to_bronze(portal_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the portal extracts as if read from listing CSVs: six string columns, with empty strings as null."""

    def format_double_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: decimal_text(name) for name, dtype in df.dtypes if dtype == "double"}
        )

    combined_df = union_sources(
        map(format_double_columns, portal_dfs),
        {field: PORTAL_HEADERS[field] for field in RAW_FIELDS},
    )
    return combined_df.selectExpr(
        *(f"nullif({field}, '') AS {field}" for field in RAW_FIELDS)
    )


def run_daily(
    data_dir: str, warehouse: Warehouse, portals: Sequence[Portal] = PORTALS
) -> DataFrame:
    """Extract and store each portal's listings, refresh the bronze, silver and gold layers, and return gold.

    Failed portals are recorded in the status table and skipped. A rerun retries only the failed portals, and
    rebuilds the layers only if their inputs have changed.
    """
    spark = warehouse.spark

    def extract_portal(portal: Portal) -> tuple[str, str, str | None]:
        try:
            warehouse.table(f"{portal.source}_listings").refresh(
                fingerprint_inputs(spark, data_dir, portal.input_table),
                lambda: portal.extract(
                    repartition_for_parallelism(
                        read_table(spark, data_dir, portal.input_table)
                    )
                ),
            )
        except Exception as error:
            log.exception("Extracting %s failed; going on without it.", portal.source)
            return portal.source, "failed", str(error)
        return portal.source, "ok", None

    results = run_concurrently(spark, extract_portal, portals)
    status_df = create_local_dataframe(
        spark, results, "source string, status string, error string"
    )
    warehouse.table(PORTAL_STATUS_TABLE).overwrite(status_df)
    source_tables = [
        warehouse.table(f"{source}_listings")
        for source, status, _ in results
        if status == "ok"
    ]
    if not source_tables:
        raise RuntimeError(
            f"No portal could be extracted; see the table {PORTAL_STATUS_TABLE}."
        )

    warehouse.table(BRONZE_TABLE, schema=RAW_FIELDS_SCHEMA).refresh(
        " ".join(table.stamp() for table in source_tables),
        lambda: to_bronze([table.read() for table in source_tables]),
    )
    return refresh_silver_and_gold(
        warehouse, read_table(spark, data_dir, "place_aliases")
    )


def crawl_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for all five portals and aggregate prices by location and property type."""
    gold_df = run_daily(data_dir, Warehouse.of(spark))
    return gold_df.groupBy("location", "property_type").agg(
        F.count("*").alias("total_properties"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
