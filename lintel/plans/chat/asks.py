"""Parameterised jobs for common market questions. The defaults are examples of what users ask.

Places match a substring of ``location`` and types match the seller-declared ``property_type``, both ignoring case.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.text import contains_ignoring_case, equals_ignoring_case
from lintel.operators.keywords import with_keywords
from lintel.operators.ranking import top, top_per_group
from lintel.sources.inputs import read_table

OFFER_COLUMNS = ("listing_id", "title", "location", "price", "area")
PRICE_ASC_ORDER = ("price", "listing_id")

# Maps each column that has a unit to its (output name, display label).
UNIT_COLUMNS = {
    "price": ("price_egp", "Price (EGP)"),
    "area": ("area_sqm", "Area (sqm)"),
}


def filter_listings(
    listings: DataFrame, property_type: str, places: Sequence[str] = ()
) -> DataFrame:
    """Filter listings by property type and, if ``places`` is given, to locations matching any of them."""
    filtered = listings.filter(equals_ignoring_case("property_type", property_type))
    return (
        filtered.filter(
            reduce(or_, (contains_ignoring_case("location", place) for place in places))
        )
        if places
        else filtered
    )


def with_unit_labels(df: DataFrame) -> DataFrame:
    """Add unit suffixes to the price and area column names, and store their display labels as column metadata."""
    for column, (name, label) in UNIT_COLUMNS.items():
        df = df.withColumnRenamed(column, name).withMetadata(name, {"label": label})
    return df


def rename_to_display_labels(df: DataFrame) -> DataFrame:
    """Rename each column to its display label, if it has one."""
    return df.toDF(*(field.metadata.get("label", field.name) for field in df.schema))


def ask_type_counts(
    spark: SparkSession,
    data_dir: str,
    places: Sequence[str] = ("Brinurty", "Quenra City", "Sorvani"),
) -> DataFrame:
    """Count listings by property type for each of the given places."""
    matches_any_place = reduce(
        or_,
        (contains_ignoring_case("location", place) for place in places),
        F.lit(False),
    )
    counts = (
        read_table(spark, data_dir, "listings")
        .filter(matches_any_place)
        .groupBy("location", "property_type")
        .count()
    )
    return (
        counts.withColumn("place", F.explode(F.array_distinct(F.lit(list(places)))))
        .filter(F.lower("location").contains(F.lower("place")))
        .groupBy("place", "property_type")
        .agg(F.sum("count").alias("n_listings"))
    )


def ask_lowest_price(
    spark: SparkSession,
    data_dir: str,
    place: str = "Sorvani",
    property_type: str = "Apartment",
) -> DataFrame:
    """Find the lowest asking price for a given property type and place."""
    listings = filter_listings(
        read_table(spark, data_dir, "listings"), property_type, [place]
    )
    return listings.selectExpr("count(*) AS n_listings", "min(price) AS min_price")


def ask_average_price(
    spark: SparkSession,
    data_dir: str,
    place: str = "New Velmara",
    property_type: str = "Apartment",
) -> DataFrame:
    """Compute the average asking price and area for a given property type and place."""
    listings = filter_listings(
        read_table(spark, data_dir, "listings"), property_type, [place]
    )
    return listings.selectExpr(
        "count(*) AS n_listings", "avg(price) AS avg_price", "avg(area) AS avg_area"
    )


def ask_listings_in_place(
    spark: SparkSession,
    data_dir: str,
    place: str = "Tesmira",
    property_type: str = "Apartment",
    k: int = 20,
) -> DataFrame:
    """Return the first ``k`` listings for a given property type and place, with units in the column names."""
    listings = filter_listings(
        read_table(spark, data_dir, "listings"), property_type, [place]
    )
    return with_unit_labels(
        listings.select(*OFFER_COLUMNS, "property_type").orderBy("listing_id").limit(k)
    )


def ask_price_between(
    spark: SparkSession,
    data_dir: str,
    property_type: str = "Apartment",
    low: int = 2_000_000,
    high: int = 5_000_000,
) -> DataFrame:
    """Return all listings of a property type within a price range, across all locations."""
    listings = filter_listings(
        read_table(spark, data_dir, "listings"), property_type
    ).filter(F.col("price").between(low, high))
    return with_unit_labels(
        listings.select("listing_id", "location", "title", "price", "area")
    )


def ask_cheapest_by_place(
    spark: SparkSession, data_dir: str, property_type: str = "Villa", k: int = 10
) -> DataFrame:
    """Find the ``k`` cheapest listings of a property type for each place in the gazetteer."""
    offers = (
        filter_listings(read_table(spark, data_dir, "listings"), property_type)
        .filter("price > 0")
        .select(*OFFER_COLUMNS)
    )
    # A place's top k is a subset of its locations' top k, so only those rows need to be matched to places.
    candidates = top_per_group(offers, ["location"], k, *PRICE_ASC_ORDER)
    place_keywords = read_table(spark, data_dir, "places").selectExpr(
        "location AS place", "lower(location) AS keyword"
    )
    matched = with_keywords(candidates, F.lower("location"), place_keywords, "found")
    offers_by_place = matched.withColumn("place", F.explode("found.place"))
    return top_per_group(offers_by_place, ["place"], k, *PRICE_ASC_ORDER).select(
        "place", "rank", *OFFER_COLUMNS
    )


def ask_large_and_cheap(
    spark: SparkSession,
    data_dir: str,
    places: Sequence[str] = ("New Velmara", "4th Quarter"),
    property_type: str = "Apartment",
    area_above: int = 150,
    k: int = 10,
) -> DataFrame:
    """Find the ``k`` cheapest listings larger than ``area_above`` in a district that may have several aliases."""
    listings = filter_listings(
        read_table(spark, data_dir, "listings"), property_type, places
    )
    large_listings = listings.filter(
        (F.col("area") > area_above) & (F.col("price") > 0)
    )
    return top(large_listings.select(*OFFER_COLUMNS), k, *PRICE_ASC_ORDER)


def ask_below_budget(
    spark: SparkSession,
    data_dir: str,
    place: str = "Harvest",
    property_type: str = "Apartment",
    budget: int = 3_000_000,
    k: int = 5,
) -> DataFrame:
    """Return up to ``k`` listings in a place priced below ``budget``, along with the total match count."""
    listings = filter_listings(
        read_table(spark, data_dir, "listings"), property_type, [place]
    )
    affordable = listings.filter(
        (F.col("price") > 0) & (F.col("price") < budget)
    ).select(*OFFER_COLUMNS)
    return (
        affordable.orderBy("listing_id")
        .limit(k)
        .withColumn("matches", affordable.select(F.count("*")).scalar())
    )
