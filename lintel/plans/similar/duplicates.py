"""Detect near-duplicate listings of the same home, within and across portals.

Two listings match if they have the same location, area and room counts, prices within 2% of each other, and titles
that share at least 80% of their words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.text import normalize_name, word_set
from lintel.operators.frames import materialise, repartition_for_parallelism
from lintel.operators.joins import null_safe_join, salted_join, with_lookup_value
from lintel.operators.similar_sets import SetSimilarityJoin
from lintel.sources.inputs import read_table
from lintel.sources.warehouse import Warehouse

# Two prices match if their difference is at most the lower price divided by this value.
PRICE_TOLERANCE_DIVISOR = 50
_PRICE_RATIO = 1 + 1 / PRICE_TOLERANCE_DIVISOR

# Listings that share this key all match each other, so they are grouped into one *variant* for comparison.
_VARIANT_KEY = ("band", "block", "wording")


def _price_bucket(price: Column) -> Column:
    """Return a log-scale price bucket, sized so that all prices in a bucket are within the match tolerance."""
    return F.floor(F.log(price) / (math.log(_PRICE_RATIO) * (1 - 1e-6)))


def _prices_match(lower: str, higher: str) -> Column:
    return F.expr(f"{higher} - {lower} <= {lower} div {PRICE_TOLERANCE_DIVISOR}")


def _normalized_title() -> Column:
    """Join the title's distinct words with spaces, returning an empty string if there are none."""
    return F.array_join(word_set("title"), " ").alias("wording")


class NearDuplicates:
    """Find near-duplicate listings. Copies are grouped into variants first, so they add no extra comparisons."""

    def __init__(self, listings: DataFrame):
        separator = F.lit("|")
        blocking_key = F.concat(
            "area", separator, "bedrooms", separator, "bathrooms", separator, "location"
        ).alias("block")
        self.ads = materialise(
            listings.withColumn("location", normalize_name("location")).select(
                "listing_id",
                "source",
                "price",
                "location",
                _price_bucket(F.col("price")).alias("band"),
                blocking_key,
                _normalized_title(),
            )
        )
        self.variants = materialise(
            self.ads.filter("price > 0 AND block IS NOT NULL AND wording != ''")
            .groupBy(*_VARIANT_KEY)
            .agg(
                F.min("listing_id").alias("id"),
                F.count("*").alias("copies"),
                F.min("price").alias("low"),
                F.max("price").alias("high"),
            )
        )
        candidate_buckets = F.sequence(
            "band", _price_bucket(F.col("high") * (_PRICE_RATIO + 1e-9))
        )
        self.similar = SetSimilarityJoin(
            self.variants.withColumns(
                {"words": F.split("wording", " "), "cells": candidate_buckets}
            ).drop("wording"),
            compatible=_prices_match(
                "least(left.high, right.high)", "greatest(left.low, right.low)"
            ),
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs. Output is quadratic in the number of copies; :meth:`clusters` avoids this."""
        self_pairs_df = self.variants.filter("copies > 1").selectExpr(
            "id AS left_id", "id AS right_id", "1D AS similarity"
        )
        variant_pairs_df = self.similar.pairs().unionByName(self_pairs_df)
        members_df = null_safe_join(self.ads, self.variants, _VARIANT_KEY, "inner")
        listing_struct = "struct(listing_id, source, price)"
        left_df = null_safe_join(
            variant_pairs_df,
            members_df.selectExpr("id AS left_id", f"{listing_struct} AS a"),
            ["left_id"],
            "inner",
        )
        left_df = null_safe_join(
            left_df,
            self.variants.selectExpr("id AS right_id", "copies"),
            ["right_id"],
            "inner",
        )
        right_df = members_df.selectExpr(
            "id AS right_id", "copies", f"{listing_struct} AS b"
        )
        return (
            salted_join(
                left_df, right_df, ["right_id"], "copies", F.col("a.listing_id")
            )
            .filter("left_id != right_id OR a.listing_id < b.listing_id")
            .filter(
                _prices_match("least(a.price, b.price)", "greatest(a.price, b.price)")
            )
            .selectExpr(
                "least(a.listing_id, b.listing_id) AS left_id",
                "greatest(a.listing_id, b.listing_id) AS right_id",
                "similarity",
                "a.source != b.source AS cross_portal",
            )
        )

    def clusters(self) -> DataFrame:
        """Return each listing with its normalized ``location``, ``price`` and cluster (connected component)."""
        components_df = with_lookup_value(
            self.variants,
            F.col("id"),
            self.similar.components(),
            "cluster_id",
            F.col("id"),
        )
        cluster_lookup_df = components_df.filter(
            "copies > 1 OR cluster_id != id"
        ).select(*_VARIANT_KEY, "cluster_id")
        members_df = materialise(
            null_safe_join(self.ads, cluster_lookup_df, _VARIANT_KEY).selectExpr(
                "listing_id",
                "source",
                "location",
                "price",
                "coalesce(cluster_id, listing_id) AS cluster_id",
            )
        )
        cluster_stats_df = members_df.groupBy("cluster_id").agg(
            F.count("*").alias("cluster_size"),
            F.count_distinct("source").cast("int").alias("portals"),
        )
        enriched_df = null_safe_join(
            members_df, cluster_stats_df.filter("cluster_size > 1"), ["cluster_id"]
        )
        return enriched_df.fillna(1, ["cluster_size", "portals"]).withColumn(
            "keep", F.expr("listing_id = cluster_id")
        )


def count_homes_by_location(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("location").agg(
        F.count("*").alias("ads"),
        F.count_if("keep").alias("homes"),
        F.expr("count_if(keep AND portals > 1) AS cross_portal_homes"),
        F.avg("price").alias("avg_price_ads"),
        F.expr("avg(price) FILTER (WHERE keep) AS avg_price_homes"),
    )


def find_reposts(listings: DataFrame, exact: bool = False) -> DataFrame:
    """Pair each repost with one earlier listing in the same location that shares at least 80% of its title words.

    There are no false positives, and identical word sets are always found. A few other matches may be missed
    unless ``exact`` is set.
    """
    titles_df = materialise(
        listings.select(
            "listing_id", normalize_name("location").alias("block"), _normalized_title()
        )
    )
    titles_df = titles_df.filter("block IS NOT NULL AND wording != ''")
    distinct_titles_df = materialise(
        titles_df.groupBy("wording", "block").agg(
            F.min("listing_id").alias("id"), F.count("*").alias("copies")
        )
    )

    exact_matches_df = null_safe_join(
        titles_df,
        distinct_titles_df.filter("copies > 1"),
        ["wording", "block"],
        "inner",
    ).filter("listing_id != id")
    word_sets_df = distinct_titles_df.selectExpr(
        "id", "block", "array(0) AS cells", "split(wording, ' ') AS words"
    )
    fuzzy_matches_df = SetSimilarityJoin(word_sets_df, exact=exact).earlier_matches()
    return exact_matches_df.selectExpr(
        "listing_id", "id AS earlier_id", "1D AS similarity"
    ).union(fuzzy_matches_df)


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "listings"))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings that advertise the same home, despite reworded titles and small price changes."""
    return NearDuplicates(_listings(spark, data_dir)).pairs()


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate listings, then write the listing-to-cluster mapping and the deduplicated listings."""
    warehouse = Warehouse.of(spark)
    columns = "listing_id", "cluster_id", "cluster_size", "portals", "keep"
    clusters_df = warehouse.table("listing_clusters").rebuild(
        lambda: NearDuplicates(_listings(spark, data_dir)).clusters().select(*columns)
    )
    deduplicated_df = read_table(spark, data_dir, "listings").join(
        clusters_df.filter("NOT keep"), "listing_id", "left_anti"
    )
    warehouse.table("deduplicated_listings").overwrite(deduplicated_df)
    return clusters_df


def deduplicated_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing counts and average prices per location before and after deduplication."""
    return count_homes_by_location(
        NearDuplicates(_listings(spark, data_dir)).clusters()
    )


def reposted_titles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listings whose title closely matches an earlier one in the same location, regardless of price and size."""
    return find_reposts(_listings(spark, data_dir))
