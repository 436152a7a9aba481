"""Signals extracted from listing titles: compound, move-in readiness and property type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.functions.listing import UNKNOWN_TYPE, is_ready, extract_property_types
from lintel.functions.statistics import smoothed_mean
from lintel.operators.frames import (
    create_local_dataframe,
    materialise,
    repartition_for_parallelism,
)
from lintel.operators.keywords import with_keywords
from lintel.operators.quantiles import exact_quantiles
from lintel.operators.ranking import top
from lintel.sources.inputs import read_table

UNKNOWN_COMPOUND = "unknown"
# Prior weight, in listings, used to shrink each compound's mean towards the global mean.
COMPOUND_SMOOTHING = 5


def with_title_signals(listings: DataFrame, compounds: DataFrame) -> DataFrame:
    """Add ``is_ready`` and ``compound`` by substring matching, preferring the compound listed first."""
    title = F.col("_title")
    keywords = compounds.select("list_pos", "keyword")
    tagged = with_keywords(
        listings.withColumn("_title", F.lower("title")), title, keywords, "_found"
    )
    compound = F.coalesce(F.get("_found.keyword", 0), F.lit(UNKNOWN_COMPOUND))
    return tagged.withColumns({"is_ready": is_ready(title), "compound": compound}).drop(
        "_title", "_found"
    )


def with_strict_title_signals(listings: DataFrame, compounds: DataFrame) -> DataFrame:
    """Add ``is_ready``, ``compound`` and ``keywords_found`` by whole-word matching, preferring the longest compound."""
    title = F.col("_title")
    keywords = compounds.selectExpr(
        "-length(keyword) AS precedence", "list_pos", "keyword"
    )
    tagged = with_keywords(
        listings.withColumn("_title", F.lower("title")),
        title,
        keywords,
        "_found",
        whole_words=True,
    )
    signals = {
        "is_ready": is_ready(title, whole_words=True),
        "compound": F.coalesce(F.get("_found.keyword", 0), F.lit(UNKNOWN_COMPOUND)),
        "keywords_found": F.size(F.array_distinct("_found.keyword")),
    }
    return tagged.withColumns(signals).drop("_title", "_found")


def _named(df: DataFrame) -> DataFrame:
    return df.filter(F.col("compound") != UNKNOWN_COMPOUND)


def coverage(signals: DataFrame) -> DataFrame:
    """Count the listings with an identified compound and the distinct compounds, per source and overall."""
    counts = signals.groupBy(
        "source", F.nullif("compound", F.lit(UNKNOWN_COMPOUND)).alias("compound")
    ).count()
    scoped_counts = counts.selectExpr(
        "inline(array(('source' AS scope, source), ('all' AS scope, 'all' AS source)))",
        "compound",
        "count",
    )
    # Add a zero-count row so the overall total is present even when the input is empty.
    scoped_counts = scoped_counts.union(
        create_local_dataframe(
            signals.sparkSession, [("all", "all", None, 0)], scoped_counts.schema
        )
    )
    listing_count = F.sum("count")
    identified_count = F.sum(
        F.when(F.col("compound").isNotNull(), F.col("count")).otherwise(0)
    )
    return scoped_counts.groupBy("scope", "source").agg(
        listing_count.alias("n_listings"),
        identified_count.alias("identified"),
        F.try_divide(identified_count, listing_count).alias("coverage"),
        F.count_distinct("compound").alias("distinct_compounds"),
    )


def rank_compounds_by_count(signals: DataFrame, k: int = 25) -> DataFrame:
    counts = _named(signals).groupBy("compound").agg(F.count("*").alias("n_listings"))
    return top(counts, k, F.desc("n_listings"), "compound")


def rank_compounds_by_median_price(signals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` compounds by exact median price."""
    prices = materialise(
        _named(signals).filter("price > 0").select("compound", "price")
    )
    medians = exact_quantiles(
        prices, ["compound"], F.col("price"), {"median_price": 0.5}
    )
    return top(
        medians.withColumnRenamed("n", "n_listings"),
        k,
        F.desc("median_price"),
        "compound",
    )


def rank_compounds_by_target_encoding(signals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` compounds by smoothed mean log price."""
    by_compound = signals.filter("price > 0").groupBy("compound")
    compound_stats = materialise(
        by_compound.agg(
            F.count("*").alias("n_listings"), F.sum(F.log1p("price")).alias("total")
        )
    )
    global_mean = compound_stats.select(F.sum("total") / F.sum("n_listings")).scalar()
    encoded = smoothed_mean(
        F.col("total"), F.col("n_listings"), global_mean, COMPOUND_SMOOTHING
    ).alias("encoded")
    return top(
        _named(compound_stats).select("compound", "n_listings", encoded),
        k,
        F.desc("encoded"),
        "compound",
    )


def compare_types(listings: DataFrame) -> DataFrame:
    """Cross-tabulate declared and title-derived property types, and count the titles that match multiple types."""
    type_pairs = listings.withColumn("lower_title", F.lower("title")).select(
        F.coalesce("property_type", F.lit(UNKNOWN_TYPE)).alias("declared_type"),
        extract_property_types(F.col("lower_title")).alias("named"),
    )
    return (
        type_pairs.groupBy(
            "declared_type",
            F.coalesce(F.get("named", 0), F.lit(UNKNOWN_TYPE)).alias("title_type"),
        )
        .agg(
            F.count("*").alias("n_listings"),
            F.count_if(F.size("named") > 1).alias("ambiguous"),
        )
        .withColumn(
            "share",
            F.col("n_listings")
            / F.sum("n_listings").over(Window.partitionBy("declared_type")),
        )
        .withColumn("agrees", F.lower("declared_type") == F.lower("title_type"))
    )


def _load_title_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_title_signals(
        repartition_for_parallelism(read_table(spark, data_dir, "listings")),
        read_table(spark, data_dir, "compounds"),
    )


def title_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the compound and move-in readiness from each listing title."""
    return _load_title_signals(spark, data_dir).select(
        "listing_id", "is_ready", "compound"
    )


def title_signals_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match compound and readiness on whole words, so that short keywords don't over-match or shadow longer ones."""
    listings = repartition_for_parallelism(read_table(spark, data_dir, "listings"))
    compounds = read_table(spark, data_dir, "compounds")
    return with_strict_title_signals(listings, compounds).select(
        "listing_id", "is_ready", "compound", "keywords_found"
    )


def compound_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many listings match a compound keyword, overall and per portal."""
    return coverage(_load_title_signals(spark, data_dir))


def top_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 25 compounds with the most listings."""
    return rank_compounds_by_count(_load_title_signals(spark, data_dir))


def compound_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten compounds with the highest median price."""
    return rank_compounds_by_median_price(_load_title_signals(spark, data_dir))


def top_encoded_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank compounds by smoothed log price, so that a few expensive listings don't inflate a small compound's rank."""
    return rank_compounds_by_target_encoding(_load_title_signals(spark, data_dir))


def type_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the title keyword rule against the property types that sellers declared."""
    return compare_types(read_table(spark, data_dir, "listings"))
