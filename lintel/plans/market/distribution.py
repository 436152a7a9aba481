"""Price distributions: outlier fences, approximate quantiles and monthly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.functions.basics import to_year_month
from lintel.operators.frames import limit_sketch_partitions, with_size_stats
from lintel.operators.joins import null_safe_join
from lintel.operators.quantiles import exact_quantiles
from lintel.schemas import SEGMENT_KEY
from lintel.sources.inputs import read_table

# A log price is an outlier if it falls outside the p10-p90 range by more than this multiple of the range's width.
FENCE_MULTIPLIER = 1.5
# Quantiles at which prices are trimmed to remove deposits, rents and typos with extra zeros.
PRICE_TRIM_QUANTILES = {"low_cut": 0.01, "high_cut": 0.99}


def _filter_valid_segment_rows(listings: DataFrame) -> DataFrame:
    return listings.filter(
        "price > 0 AND location IS NOT NULL AND property_type IS NOT NULL"
    )


def compute_price_fences(listings: DataFrame) -> DataFrame:
    """Compute the count ``n``, log-price quantiles ``q10`` and ``q90``, and outlier fences per location and type."""
    quantiles = exact_quantiles(
        listings, SEGMENT_KEY, F.col("price"), {"q10": 0.1, "q90": 0.9}, scale="log1p"
    )
    margin = FENCE_MULTIPLIER * (F.col("q90") - F.col("q10"))
    return with_size_stats(
        quantiles.withColumns(
            {"low_fence": F.col("q10") - margin, "high_fence": F.col("q90") + margin}
        )
    )


def build_fence_report(listings: DataFrame) -> DataFrame:
    """Return each segment's fences and its counts of low and high outliers."""
    valid_listings = _filter_valid_segment_rows(listings)
    return (
        null_safe_join(
            valid_listings, compute_price_fences(valid_listings), SEGMENT_KEY, "inner"
        )
        .groupBy(
            *SEGMENT_KEY,
            F.col("n").alias("n_listings"),
            "q10",
            "q90",
            "low_fence",
            "high_fence",
        )
        .agg(
            F.count_if(F.log1p("price") < F.col("low_fence")).alias("too_low"),
            F.count_if(F.log1p("price") > F.col("high_fence")).alias("too_high"),
        )
    )


def estimate_price_cutoffs(listings: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate both cutoffs within a rank error of ``1 / accuracy``, and count the prices between them exactly.

    Tasks emit only fixed-size sketches. These store doubles, so the counting pass also recovers the integer
    prices that correspond to the estimates.
    """
    cutoffs_expr = F.percentile_approx(
        "price", list(PRICE_TRIM_QUANTILES.values()), accuracy
    )
    (cutoffs,) = limit_sketch_partitions(listings).agg(cutoffs_expr).first()
    in_range_price = F.when(
        F.col("price").cast("double").between(*cutoffs or (0, 0)), F.col("price")
    )
    return listings.agg(
        F.count("price").alias("priced"),
        F.min(in_range_price).alias("low_cut"),
        F.max(in_range_price).alias("high_cut"),
        F.count(in_range_price).alias("kept"),
    )


def estimate_segment_quantiles(listings: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate the p10, p50 and p90 prices per location and type, within a rank error of ``1 / accuracy``."""
    quantiles_expr = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy).alias(
        "prices"
    )
    return (
        limit_sketch_partitions(_filter_valid_segment_rows(listings))
        .groupBy(*SEGMENT_KEY)
        .agg(F.count("*").alias("n_listings"), quantiles_expr)
        .selectExpr(
            *SEGMENT_KEY,
            "n_listings",
            "prices[0] AS p10",
            "prices[1] AS p50",
            "prices[2] AS p90",
        )
    )


def compute_monthly_price_levels(listings: DataFrame) -> DataFrame:
    """Compute each location's monthly median price per square metre and its ratios to the previous and first months."""
    valid_listings = listings.filter("price > 0 AND area > 0 AND location IS NOT NULL")
    valid_listings = valid_listings.withColumn(
        "first_day", F.trunc(F.col("listed_at").cast("date"), "month")
    )
    medians = exact_quantiles(
        valid_listings,
        ["location", "first_day"],
        F.col("price") / F.col("area"),
        {"median": 0.5},
    )

    location_window = Window.partitionBy("location").orderBy("first_day")
    is_consecutive_month = F.lag("first_day").over(location_window) == F.add_months(
        "first_day", -1
    )
    return medians.select(
        "location",
        to_year_month("first_day").alias("month"),
        F.col("n").alias("n_listings"),
        F.col("median").alias("median_price_per_sqm"),
        F.when(
            is_consecutive_month,
            F.col("median") / F.lag("median").over(location_window),
        ).alias("month_ratio"),
        (F.col("median") / F.first("median").over(location_window)).alias("base_ratio"),
    )


def segment_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price fences and outlier counts for each location and type."""
    return build_fence_report(read_table(spark, data_dir, "listings"))


def approx_price_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st and 99th percentile price cutoffs and count the listings between them."""
    return estimate_price_cutoffs(read_table(spark, data_dir, "listings"))


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 prices for every location and type in a single pass."""
    return estimate_segment_quantiles(read_table(spark, data_dir, "listings"))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each location's median price per square metre from month to month."""
    return compute_monthly_price_levels(read_table(spark, data_dir, "listings"))
