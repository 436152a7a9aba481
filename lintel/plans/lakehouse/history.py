"""Incrementally loaded tables and historical views of the market."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import (
    nested_literal,
    to_calendar_date,
    to_exact_decimal,
    safe_mean,
    to_year_month,
)
from lintel.functions.numbers import amount
from lintel.operators.frames import (
    materialise,
    repartition_for_parallelism,
    with_columns_once,
)
from lintel.operators.runs import find_value_runs
from lintel.plans.lakehouse.silver import clean_listings
from lintel.schemas import INPUT_SCHEMAS, RAW_FIELDS, SEGMENT_KEY, SILVER_FIELDS
from lintel.session import temporary_steps
from lintel.sources.inputs import read_table, read_tables
from lintel.sources.warehouse import BatchLog, Table, Warehouse, check_schema

ADS_TABLE = "silver_ads"
SUMMARY_TABLE = "gold_running_summary"
AD_KEY = ("source", "ad_id")

Transform = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """One month of a delivery. The name is a checksum of the row ids, so it only recurs for the same rows."""

    name: str
    month: str
    condition: str


def split_into_monthly_batches(
    df: DataFrame, timestamp_col: str, key_col: str
) -> list[Batch]:
    """Return one batch per month, with a range filter for file skipping. Empty input yields one empty batch."""
    batches = []
    checksum_exprs = (
        F.sum(to_exact_decimal(F.xxhash64(F.lit(seed), key_col))) for seed in "ab"
    )
    for month, *checksums in sorted(
        df.groupBy(to_year_month(timestamp_col)).agg(*checksum_exprs).collect()
    ):
        start = date.fromisoformat(f"{month}-01")
        end = (start + timedelta(days=31)).replace(day=1)
        name = f"{month}-{hashlib.sha256(repr(checksums).encode()).hexdigest()[:32]}"
        batches.append(
            Batch(
                name,
                month,
                f"{timestamp_col} >= TIMESTAMP_NTZ'{start}' AND {timestamp_col} < TIMESTAMP_NTZ'{end}'",
            )
        )
    return batches or [Batch("none", "none", "false")]


def merge_pending_batches(
    batch_log: BatchLog, table: Table, to_changes: Transform, combine: Transform
) -> None:
    """Merge every logged batch not yet applied to the table, including any left by an interrupted run.

    The log deduplicates rows, so deliveries may overlap, be replayed, or arrive out of order.
    """
    for batch_name in batch_log.batches():
        if not table.has_batch(batch_name):
            table.merge(
                to_changes(batch_log.read_batch(batch_name)), combine, batch_name
            )


def _collect_distinct_months(df: DataFrame, timestamp_col: str) -> list[str]:
    return sorted(
        month
        for (month,) in df.select(to_year_month(timestamp_col)).distinct().collect()
    )


def bronze_history(warehouse: Warehouse) -> BatchLog:
    return warehouse.log("bronze_history", partition_by="ingest_date", rebalance=True)


def append_deliveries(raw: DataFrame, history: BatchLog) -> None:
    """Append new daily deliveries to the history without modifying their rows.

    A delivery is all rows with the same ingest date. The append is atomic, and input with a mismatched
    schema is rejected.
    """
    check_schema(raw, INPUT_SCHEMAS["raw_listings"])
    ingested_dates = [date.fromisoformat(day) for day in history.partitions()]
    new_rows = raw.withColumn("ingest_date", to_calendar_date("landed_at")).filter(
        ~F.col("ingest_date").isin(ingested_dates)
    )
    if not (history.exists() and new_rows.isEmpty()):
        history.append(new_rows, batch=f"after-{len(ingested_dates)}-deliveries")


def build_delivery_report(history: DataFrame) -> DataFrame:
    """Report row, record and late-record (over 24 hours) counts and the oldest scrape per ingest date and source."""
    is_late = F.col("landed_at") > F.col("scraped_at") + F.expr("INTERVAL 24 HOURS")
    return (
        history.groupBy(
            "ingest_date",
            "source",
            "record_id",
            is_late.alias("late"),
            to_calendar_date("scraped_at").alias("scraped"),
        )
        .count()
        .groupBy("ingest_date", "source")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("records"),
            F.count_if("late").alias("late_records"),
            F.min("scraped").alias("oldest_scrape"),
        )
    )


def build_month_end_snapshots(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate silver by location as of the end of each month in which data landed.

    Every distinct raw row is cleaned once and counted from the month in which it first landed, so the cost
    doesn't grow with the number of snapshots.
    """
    months = nested_literal(_collect_distinct_months(raw, "landed_at"), "array<string>")
    first_landed = raw.groupBy(*RAW_FIELDS).agg(
        to_year_month(F.min("landed_at")).alias("month")
    )
    return (
        clean_listings(first_landed, aliases, keep=["month"])
        .groupBy("location", "month")
        .agg(
            F.count("*").alias("rows"),
            F.sum(to_exact_decimal("price")).alias("price_total"),
        )
        .withColumn(
            "as_of_month",
            F.explode(F.filter(months, lambda month: month >= F.col("month"))),
        )
        .groupBy("as_of_month", "location")
        .agg(
            F.sum("rows").alias("total_properties"),
            F.sum(
                F.when(F.col("month") == F.col("as_of_month"), F.col("rows")).otherwise(
                    0
                )
            ).alias("new_properties"),
            safe_mean(F.sum("price_total"), F.sum("rows")).alias("avg_price"),
        )
    )


def _merge_ad_states(states: DataFrame) -> DataFrame:
    return states.groupBy(*AD_KEY).agg(
        F.max("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("sightings").alias("sightings"),
    )


def get_valid_observations(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the cleaned records that have an ad id and pass silver validation."""
    with_ad_id = raw.filter("ad_id IS NOT NULL").withColumn(
        "landed_month", to_year_month("landed_at")
    )
    return clean_listings(
        with_ad_id, aliases, keep=["record_id", *AD_KEY, "scraped_at", "landed_month"]
    )


def _get_observation_log(warehouse: Warehouse) -> BatchLog:
    return warehouse.log("ad_sightings", partition_by="landed_month")


def _to_ad_states(sightings: DataFrame) -> DataFrame:
    latest = F.struct("scraped_at", "record_id", *SILVER_FIELDS).alias("latest")
    return sightings.select(
        *AD_KEY,
        latest,
        to_calendar_date("scraped_at").alias("first_seen"),
        F.expr("1L AS sightings"),
    )


def upsert_ads(sightings: DataFrame, batch_name: str, warehouse: Warehouse) -> None:
    """Upsert a batch of valid observations into the ad state table, deduplicating on ``record_id``."""
    _get_observation_log(warehouse).append_unseen(sightings, "record_id", batch_name)
    _merge_pending_ads(warehouse)


def _merge_pending_ads(warehouse: Warehouse) -> None:
    merge_pending_batches(
        _get_observation_log(warehouse),
        warehouse.table(ADS_TABLE),
        _to_ad_states,
        _merge_ad_states,
    )


def read_current_ads(warehouse: Warehouse) -> DataFrame:
    """Return each ad's latest valid record, first and last seen dates, and observation count."""
    return (
        warehouse.table(ADS_TABLE)
        .read()
        .select(
            *AD_KEY,
            *(f"latest.{field}" for field in ("record_id", *SILVER_FIELDS)),
            "first_seen",
            to_calendar_date("latest.scraped_at").alias("last_seen"),
            "sightings",
        )
    )


def get_priced_observations(raw: DataFrame) -> DataFrame:
    """Return the records that have an ad id and a valid price."""
    priced = with_columns_once(
        raw.filter("ad_id IS NOT NULL"), amount=amount(F.col("price"), "bigint")
    )
    return priced.filter("amount >= 1").selectExpr(
        *AD_KEY, "scraped_at", "record_id", "amount AS price"
    )


def build_price_periods(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per run of consecutive observations of an ad at one price."""
    runs = find_value_runs(
        get_priced_observations(raw), AD_KEY, "scraped_at", "record_id", "price"
    )
    return runs.select(
        *AD_KEY,
        F.col("run_no").alias("version"),
        "price",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_rows").alias("sightings"),
        (F.col("price") - F.col("previous_value")).alias("price_change"),
    )


def _to_partial_aggregates(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("total_properties"),
        F.sum(to_exact_decimal("price")).alias("price_total"),
        F.count("price").alias("priced"),
        F.sum(to_exact_decimal("area")).alias("area_total"),
        F.count("area").alias("sized"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def _merge_partial_aggregates(sums: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name)
        for name in ("total_properties", "price_total", "priced", "area_total", "sized")
    )
    price_bounds = F.min("min_price").alias("min_price"), F.max("max_price").alias(
        "max_price"
    )
    return sums.groupBy(*SEGMENT_KEY).agg(*totals, *price_bounds)


def merge_into_summary(listings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge new listings, in monthly batches, into the running aggregates by location and property type."""
    batch_log = warehouse.log("summed_listings", partition_by="listed_month")
    summary = warehouse.table(SUMMARY_TABLE)
    log_columns = (
        "listing_id",
        *SEGMENT_KEY,
        "price",
        "area",
        to_year_month("listed_at").alias("listed_month"),
    )
    for batch in split_into_monthly_batches(listings, "listed_at", "listing_id"):
        if not batch_log.has_batch(batch.name):
            batch_log.append_unseen(
                listings.filter(batch.condition).select(*log_columns),
                "listing_id",
                batch.name,
            )
    merge_pending_batches(
        batch_log, summary, _to_partial_aggregates, _merge_partial_aggregates
    )
    return summary.read().select(
        *SEGMENT_KEY,
        "total_properties",
        safe_mean("price_total", "priced").alias("avg_price"),
        safe_mean("area_total", "sized").alias("avg_area"),
        "min_price",
        "max_price",
    )


def bronze_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new daily deliveries to the bronze history and report on the full history."""
    history = bronze_history(Warehouse.of(spark))
    append_deliveries(read_table(spark, data_dir, "raw_listings"), history)
    return build_delivery_report(history.read())


def silver_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of the silver listings, aggregated by location."""
    return build_month_end_snapshots(
        *read_tables(spark, data_dir, "raw_listings", "place_aliases")
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ad's latest valid state in monthly batches; late-arriving rows never overwrite newer ones."""
    raw, aliases = read_tables(spark, data_dir, "raw_listings", "place_aliases")
    warehouse = Warehouse.of(spark)
    batch_log = _get_observation_log(warehouse)
    _merge_pending_ads(warehouse)
    if pending := [
        batch
        for batch in split_into_monthly_batches(raw, "landed_at", "record_id")
        if not batch_log.has_batch(batch.name)
    ]:
        pending_rows = repartition_for_parallelism(raw).filter(
            " OR ".join(batch.condition for batch in pending)
        )
        with temporary_steps(spark):
            observations = materialise(get_valid_observations(pending_rows, aliases))
            for batch in pending:
                upsert_ads(
                    observations.filter(F.col("landed_month") == batch.month),
                    batch.name,
                    warehouse,
                )
    return read_current_ads(warehouse)


def ad_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ad's price periods, with the price change from one period to the next."""
    periods = build_price_periods(read_table(spark, data_dir, "raw_listings"))
    return Warehouse.of(spark).table("ad_price_history").overwrite(periods)


def gold_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the location and property type summary by merging in each month's listings."""
    return merge_into_summary(
        read_table(spark, data_dir, "listings"), Warehouse.of(spark)
    )
