"""Survival analysis of time on market, treating ads that are still listed as right-censored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.functions.basics import to_calendar_date
from lintel.functions.listing import title_type
from lintel.operators.frames import (
    materialise,
    with_size_stats,
    repartition_for_parallelism,
)
from lintel.operators.joins import null_safe_join
from lintel.operators.runs import find_value_runs
from lintel.plans.lakehouse.history import AD_KEY, get_valid_observations
from lintel.schemas import SEGMENT_KEY
from lintel.sources.inputs import read_tables


def compute_ad_lifetimes(
    raw: DataFrame, aliases: DataFrame, closed_after_days: int
) -> DataFrame:
    """Return each ad's latest segment, ``days`` listed, ``closed`` flag, and ``cut_days`` since its first price cut."""
    typed = get_valid_observations(
        repartition_for_parallelism(raw), aliases
    ).withColumn("title", F.lower("title"))
    typed = typed.withColumn("property_type", title_type(F.col("title")))
    observations = materialise(
        typed.select(*AD_KEY, "scraped_at", "record_id", "price", *SEGMENT_KEY)
    )
    ads = observations.groupBy(*AD_KEY).agg(
        F.max(F.struct("scraped_at", "record_id", *SEGMENT_KEY)).alias("latest"),
        to_calendar_date(F.min("scraped_at")).alias("first"),
    )
    price_cuts = find_value_runs(
        observations, AD_KEY, "scraped_at", "record_id", "price"
    ).filter("price < previous_value")
    first_cuts = price_cuts.groupBy(*AD_KEY).agg(
        to_calendar_date(F.min("run_start")).alias("cut")
    )
    last_scrape_dates = with_size_stats(
        raw.groupBy("source").agg(
            to_calendar_date(F.max("scraped_at")).alias("horizon")
        )
    )
    last_seen = to_calendar_date("latest.scraped_at")
    return null_safe_join(
        ads.join(first_cuts, list(AD_KEY), "left"), last_scrape_dates, ["source"]
    ).select(
        *(f"latest.{name}" for name in SEGMENT_KEY),
        (F.date_diff(last_seen, "first") + 1).alias("days"),
        (F.date_diff("horizon", last_seen) > closed_after_days).alias("closed"),
        (F.date_diff(last_seen, "cut") + 1).alias("cut_days"),
    )


def estimate_time_on_market(lifetimes: DataFrame) -> DataFrame:
    """Compute per-segment counts, Kaplan-Meier median days, and daily closing rates with and without a price cut."""
    duration_counts = lifetimes.groupBy(*SEGMENT_KEY, "days").agg(
        F.count("*").alias("ads"),
        F.count_if("closed").alias("closings"),
        F.count("cut_days").alias("cuts"),
        F.expr("count_if(closed AND cut_days IS NOT NULL) AS cut_closings"),
        F.expr("coalesce(sum(cut_days), 0) AS cut_days"),
    )
    segment_window = Window.partitionBy(*SEGMENT_KEY)
    at_risk = duration_counts.withColumn(
        "at_risk", F.sum("ads").over(segment_window.orderBy(F.desc("days")))
    )
    survival_curves = at_risk.withColumn(
        "survival",
        F.product(F.expr("1 - closings / at_risk")).over(
            segment_window.orderBy("days")
        ),
    )
    agg_exprs = (
        "sum(ads) AS n_ads",
        "sum(closings) AS closed_ads",
        "sum(cuts) AS cut_ads",
        "try_divide(sum(closings * days), sum(closings)) AS avg_closed_days",
        "min(days) FILTER (WHERE round(survival, 9) <= 0.5) AS median_days",
        "try_divide(sum(cut_closings), sum(cut_days)) AS rate_after_cut",
        "try_divide(sum(closings - cut_closings), sum(ads * days - cut_days)) AS rate_uncut",
    )
    return survival_curves.groupBy(*SEGMENT_KEY).agg(*map(F.expr, agg_exprs))


def ad_time_on_market(
    spark: SparkSession, data_dir: str, closed_after_days: int = 14
) -> DataFrame:
    """Measure how long ads stay listed, per location and type, and whether they close faster after a price cut.

    An ad counts as closed if it was last seen more than ``closed_after_days`` before its portal's latest scrape.
    """
    raw, aliases = read_tables(spark, data_dir, "raw_listings", "place_aliases")
    return estimate_time_on_market(
        compute_ad_lifetimes(raw, aliases, closed_after_days)
    )
