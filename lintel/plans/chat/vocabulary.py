"""Measure how well the chat's term dictionary and controlled vocabularies cover the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import safe_mean
from lintel.functions.listing import PROPERTY_TYPES
from lintel.functions.text import normalize_name
from lintel.operators.frames import create_local_dataframe
from lintel.operators.joins import null_safe_join
from lintel.operators.keywords import with_keywords
from lintel.sources.inputs import read_table


def compute_place_term_coverage(terms: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute listing counts, location counts and price statistics per place term. Each location is matched once."""
    place_terms = terms.filter("kind = 'place'").selectExpr(
        "term", "lower(target) AS keyword"
    )
    location_stats = listings.groupBy("location").agg(
        F.count("*").alias("rows"),
        F.count("price").alias("priced"),
        F.sum(F.col("price").cast("double")).alias("total"),
        F.min("price").alias("lowest"),
    )
    term_stats = (
        with_keywords(location_stats, F.lower("location"), place_terms, "found")
        .withColumn("term", F.explode(F.array_distinct("found.term")))
        .groupBy("term")
        .agg(
            F.sum("rows").alias("n_listings"),
            F.count("*").alias("locations"),
            safe_mean(F.sum("total"), F.sum("priced")).alias("avg_price"),
            F.min("lowest").alias("min_price"),
        )
    )
    return (
        place_terms.select("term")
        .distinct()
        .join(term_stats, "term", "left")
        .fillna(0, ["n_listings", "locations"])
    )


def find_unlisted_values(listings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find locations and property types outside the controlled vocabularies, flagging any that match once normalised."""
    type_rows = [("property_type", name) for name in PROPERTY_TYPES]
    allowed_values = create_local_dataframe(
        listings.sparkSession, type_rows, "field string, value string"
    ).union(gazetteer.selectExpr("'location'", "location"))
    normalised_values = allowed_values.select(
        "field",
        normalize_name("value").alias("folded"),
        F.lit(True).alias("nearly_listed"),
    ).distinct()
    unlisted = (
        listings.unpivot("listing_id", ["location", "property_type"], "field", "value")
        .groupBy("field", "value")
        .agg(
            F.count("*").alias("n_listings"),
            F.min("listing_id").alias("first_listing_id"),
        )
        .join(allowed_values, ["field", "value"], "left_anti")
    )
    flagged = null_safe_join(
        unlisted.withColumn("folded", normalize_name("value")),
        normalised_values,
        ["field", "folded"],
    )
    return flagged.fillna(False, ["nearly_listed"]).drop("folded")


def place_term_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and prices of matching listings for each place term in the chat's dictionary."""
    return compute_place_term_coverage(
        read_table(spark, data_dir, "question_terms"),
        read_table(spark, data_dir, "listings"),
    )


def vocabulary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report locations and property types that are missing from the chat's controlled vocabularies."""
    return find_unlisted_values(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "places")
    )
