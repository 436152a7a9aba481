"""Extractor for the classifieds portal, whose cards are captured as plain visible text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.text import first_line_containing, first_match, longest_line
from lintel.operators.frames import (
    materialise,
    repartition_for_parallelism,
    with_columns_once,
)
from lintel.operators.ranking import top_per_group
from lintel.plans.scraping.portal import export_listing_file
from lintel.schemas import PLACEHOLDER
from lintel.sources.inputs import read_table
from lintel.sources.warehouse import Warehouse

# Cards with fewer lines are promotions rather than listings.
MIN_LINES = 3


def _extract_number_before(unit: str) -> Column:
    number = first_match("card_text", rf"(?iU)(?<![0-9])([0-9]++)[\s&&[^\n]]*+{unit}")
    return F.coalesce(number, F.lit(PLACEHOLDER))


def text_card_listings(cards: DataFrame) -> DataFrame:
    """Parse the six listing fields and deduplicate each crawl by title, price and location, keeping the first card."""
    lines = F.col("lines")
    parsed_df = (
        with_columns_once(cards, lines=F.split("card_text", "\n"))
        .filter(F.size(lines) >= MIN_LINES)
        .select(
            "card_id",
            "crawl_id",
            longest_line(lines).alias("title"),
            F.coalesce(first_line_containing(lines, "EGP"), F.lit(PLACEHOLDER)).alias(
                "price"
            ),
            F.element_at(lines, -2).alias("location"),
            _extract_number_before("m²").alias("area"),
            _extract_number_before("bed").alias("bedrooms"),
            _extract_number_before("bath").alias("bathrooms"),
        )
    )
    return top_per_group(
        parsed_df, ["title", "price", "location", "crawl_id"], 1, "card_id"
    ).drop("rank")


def scrape_text_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the classifieds portal's plain-text cards and export a listing CSV, deduplicated within each crawl."""
    listings_df = materialise(
        text_card_listings(
            repartition_for_parallelism(read_table(spark, data_dir, "text_cards"))
        )
    )
    export_listing_file(listings_df, "textsite", Warehouse.of(spark))
    return listings_df
