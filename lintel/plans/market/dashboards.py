"""Dashboard datasets: geocoded listings, a denormalised wide table, and the data marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import safe_mean, to_year_month
from lintel.functions.listing import area_segment, price_per_sqm, title_type
from lintel.functions.places import UNKNOWN_LOCATION
from lintel.functions.text import normalize_name
from lintel.operators.frames import (
    materialise,
    with_size_stats,
    repartition_for_parallelism,
)
from lintel.operators.joins import null_safe_join, with_lookup_value
from lintel.operators.quantiles import exact_quantiles
from lintel.operators.ranking import top_per_group
from lintel.plans.market.titles import with_title_signals
from lintel.schemas import SILVER_FIELDS
from lintel.session import run_concurrently
from lintel.sources.inputs import read_table, read_tables
from lintel.sources.warehouse import Warehouse

DIMENSIONS = ("region", "location", "property_type")
# Grouping dimensions for each mart; rolled-up dimensions are set to ``ALL``.
MARTS = {
    "total": (),
    "region": ("region",),
    "location": ("region", "location"),
    "location_type": DIMENSIONS,
    "type": ("property_type",),
}


def geocode(listings: DataFrame, gazetteer: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``matched_by``, ``place``, ``region``, ``lat`` and ``lon``. Place names take precedence over aliases."""
    places = gazetteer.withColumnRenamed("location", "place")
    by_name = places.selectExpr(
        "lower(place) AS spelling", "'name' AS matched_by", *places.columns
    )
    by_alias = aliases.join(places, F.col("location") == F.col("place")).selectExpr(
        "alias AS spelling", "'alias' AS matched_by", *places.columns
    )
    place_lookup = top_per_group(
        by_name.union(by_alias), ["spelling"], 1, F.col("matched_by") != "name", "place"
    )
    joined = null_safe_join(
        listings.withColumn("spelling", normalize_name("location")),
        with_size_stats(place_lookup.drop("rank")),
        ["spelling"],
    )
    return joined.fillna("none", ["matched_by"]).drop("spelling")


def build_wide_listings(
    listings: DataFrame, gazetteer: DataFrame, aliases: DataFrame, compounds: DataFrame
) -> DataFrame:
    """Enrich listings with dashboard filter columns and their price per square metre relative to the location mean."""
    priced = listings.withColumn("price_per_sqm", price_per_sqm())
    location_stats = priced.groupBy("location").agg(
        F.count("*").alias("location_listings"),
        F.avg("price_per_sqm").alias("location_price_per_sqm"),
    )
    enriched = geocode(with_title_signals(priced, compounds), gazetteer, aliases)
    return null_safe_join(
        enriched.withColumn("lower_title", F.lower("title")),
        with_size_stats(location_stats),
        ["location"],
    ).select(
        "listing_id",
        "source",
        to_year_month("listed_at").alias("listed_month"),
        *SILVER_FIELDS,
        title_type(F.col("lower_title")).alias("property_type"),
        "price_per_sqm",
        area_segment(F.col("area")).alias("area_segment"),
        *(
            "compound",
            "is_ready",
            "region",
            "lat",
            "lon",
            "location_listings",
            "location_price_per_sqm",
        ),
        F.try_divide("price_per_sqm", "location_price_per_sqm").alias("price_index"),
    )


def aggregate_marts(listings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Compute the count, mean price and exact median price per square metre for each group of every mart."""
    valid_listings = listings.filter("price > 0 AND area > 0")
    df = with_lookup_value(
        valid_listings,
        F.col("location"),
        gazetteer.select("location", "region"),
        "region",
        F.lit(UNKNOWN_LOCATION),
    )
    grouping_sets = [
        F.struct(
            F.lit(mart).alias("mart"),
            *(key if key in keys else F.lit("ALL").alias(key) for key in DIMENSIONS),
        )
        for mart, keys in MARTS.items()
    ]
    df = df.fillna(UNKNOWN_LOCATION, list(DIMENSIONS)).select(
        F.inline(F.array(*grouping_sets)), "price", "area"
    )
    return exact_quantiles(
        df,
        ["mart", *DIMENSIONS],
        F.col("price") / F.col("area"),
        {"median_price_per_sqm": 0.5},
        totals={"price_total": F.col("price").cast("double")},
    ).select(
        "mart",
        *DIMENSIONS,
        F.col("n").alias("n_listings"),
        safe_mean("price_total", "n").alias("avg_price"),
        "median_price_per_sqm",
    )


def geocode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the region and coordinates of each listing's district in the gazetteer."""
    geocoded = geocode(
        *read_tables(spark, data_dir, "listings", "places", "place_aliases")
    )
    return geocoded.select("listing_id", "matched_by", "place", "region", "lat", "lon")


def one_big_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalised wide table for dashboards, partitioned by listing month."""
    lookups = read_tables(spark, data_dir, "places", "place_aliases", "compounds")
    wide_listings = build_wide_listings(
        repartition_for_parallelism(read_table(spark, data_dir, "listings")), *lookups
    )
    return (
        Warehouse.of(spark)
        .table("one_big_table", partition_by="listed_month")
        .overwrite(wide_listings)
    )


def market_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per dashboard mart from a single aggregation at national, region, location and type level."""
    aggregates = materialise(
        aggregate_marts(*read_tables(spark, data_dir, "listings", "places"))
    )
    warehouse = Warehouse.of(spark)

    def write_mart(mart: str) -> None:
        warehouse.table(f"mart_{mart}").overwrite(
            aggregates.filter(F.col("mart") == mart)
        )

    run_concurrently(spark, write_mart, MARTS)
    return aggregates
