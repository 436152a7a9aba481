"""Shared helpers for the portal extractors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.sources.csv import CsvExport
from lintel.sources.warehouse import Warehouse

HTTP_OK = 200

# Columns of a scraper's listing file, in output order.
FILE_FIELDS = ("title", "price", "location", "area", "bedrooms", "bathrooms")


def get_fetched_pages(pages: DataFrame, source: str) -> DataFrame:
    """Return the successfully fetched pages for one portal."""
    return pages.filter((F.col("source") == source) & (F.col("status") == HTTP_OK))


def explode_with_position(
    pages: DataFrame, items: Column, position_col: str, item_col: str
) -> DataFrame:
    """Explode ``items`` into one row per item, with ``page_id``, a 1-based ``position_col`` and ``item_col``."""
    return pages.select(
        "page_id", F.posexplode(items).alias(position_col, item_col)
    ).withColumn(position_col, F.col(position_col) + 1)


def export_listing_file(
    listings: DataFrame,
    source: str,
    warehouse: Warehouse,
    fields: Sequence[str] = FILE_FIELDS,
) -> str:
    """Write a portal's listings as CSV files with a header and return the output directory."""
    return CsvExport(warehouse.spark, warehouse.path(f"{source}_csv")).write(
        listings.select(*fields)
    )
