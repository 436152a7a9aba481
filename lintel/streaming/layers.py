"""Incremental updates to the silver layer, daily market metrics and per-ad prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import (
    to_calendar_date,
    digest,
    to_exact_decimal,
    safe_mean,
)
from lintel.operators.frames import (
    materialise,
    repartition_for_parallelism,
    with_columns_once,
)
from lintel.plans.lakehouse.history import AD_KEY, get_priced_observations
from lintel.plans.lakehouse.silver import clean_listings, passes, with_failure_reasons
from lintel.schemas import RAW_FIELDS, SILVER_SCHEMA
from lintel.session import temporary_steps
from lintel.sources.inputs import read_table, stream_table
from lintel.sources.warehouse import BatchLog, Warehouse
from lintel.streaming.runner import process_available_batches


def filter_new_records(raw_df: DataFrame, dedup_log: BatchLog) -> DataFrame:
    """Return distinct rows whose ``digest`` is not in ``dedup_log``.

    Valid rows are deduplicated on their raw fields; invalid rows also retain ``record_id`` and ``source``.
    """
    validated_df = with_columns_once(raw_df, failed=~passes()).selectExpr(
        *RAW_FIELDS,
        "IF(failed, record_id, NULL) AS record_id",
        "IF(failed, source, NULL) AS source",
    )
    deduped_df = validated_df.distinct().withColumn(
        "digest", digest(*RAW_FIELDS, "record_id")
    )
    if not dedup_log.exists():
        return deduped_df
    # Semi-join the log to this batch's digests first, so that a small batch doesn't shuffle the whole log.
    deduped_df = materialise(deduped_df)
    return deduped_df.join(
        dedup_log.read().join(deduped_df.select("digest"), "digest", "left_semi"),
        "digest",
        "left_anti",
    )


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally clean bronze rows into silver, deduplicating ads and quarantining invalid rows.

    An ad may reappear after any length of time, so deduplication uses a persisted digest log, not streaming state.
    """
    warehouse = Warehouse.of(spark)
    aliases_df = read_table(spark, data_dir, "place_aliases")
    silver_log = warehouse.log("live_silver", schema=SILVER_SCHEMA)
    quarantine_log = warehouse.log("live_quarantine")
    dedup_log = warehouse.log("live_silver_digests")

    @temporary_steps(spark)
    def write_batch(raw_df: DataFrame, batch: str) -> None:
        new_df = materialise(
            filter_new_records(repartition_for_parallelism(raw_df), dedup_log)
        )
        silver_log.append(clean_listings(new_df, aliases_df), batch)
        quarantine_log.append(
            with_failure_reasons(new_df.filter("record_id IS NOT NULL")), batch
        )
        # Write the digests last, so that a retried batch identifies the same rows as new.
        dedup_log.append(new_df.select("digest"), batch)

    process_available_batches(
        stream_table(spark, data_dir, "raw_listings"), "silver", warehouse, write_batch
    )
    return silver_log.read()


def _aggregate_daily_market(rows: DataFrame) -> DataFrame:
    sum_columns = (
        "total_properties",
        "price_total",
        "priced",
        "unit_price_total",
        "unit_priced",
    )
    return rows.groupBy("listed_date", "location").agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def stream_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily market metrics per location, correcting past days for late-arriving data."""
    warehouse = Warehouse.of(spark)
    market_table = warehouse.table("live_daily_market")
    unit_price = F.when(F.col("area") > 0, F.col("price") / F.col("area"))
    listing_metrics_df = stream_table(spark, data_dir, "listings").select(
        to_calendar_date("listed_at").alias("listed_date"),
        "location",
        F.lit(1).alias("total_properties"),
        to_exact_decimal("price").alias("price_total"),
        F.isnotnull("price").cast("int").alias("priced"),
        unit_price.alias("unit_price_total"),
        unit_price.isNotNull().cast("int").alias("unit_priced"),
        F.col("price").alias("min_price"),
        F.col("price").alias("max_price"),
    )
    process_available_batches(
        listing_metrics_df,
        "market",
        warehouse,
        lambda rows, batch: market_table.merge(
            _aggregate_daily_market(rows), _aggregate_daily_market, batch
        ),
    )
    return market_table.read().select(
        "listed_date",
        "location",
        "total_properties",
        safe_mean("price_total", "priced").alias("avg_price"),
        "min_price",
        "max_price",
        safe_mean("unit_price_total", "unit_priced").alias("avg_price_per_sqm"),
    )


def _aggregate_ad_prices(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*AD_KEY).agg(
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
    )


def stream_ad_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ad prices from possibly out-of-order observations, and flag ads now below their first price."""
    warehouse = Warehouse.of(spark)
    prices_table = warehouse.table("live_ad_prices")
    observation = F.struct("scraped_at", "record_id", "price")
    observations_df = get_priced_observations(
        stream_table(spark, data_dir, "raw_listings")
    ).select(
        *AD_KEY,
        observation.alias("first"),
        observation.alias("latest"),
        F.col("price").alias("lowest_price"),
        F.col("price").alias("highest_price"),
    )
    process_available_batches(
        observations_df,
        "ad_prices",
        warehouse,
        lambda rows, batch: prices_table.merge(rows, _aggregate_ad_prices, batch),
    )
    return prices_table.read().selectExpr(
        *AD_KEY,
        "first.price AS first_price",
        "latest.price AS latest_price",
        "lowest_price",
        "highest_price",
        "latest.scraped_at AS last_seen",
        "latest.price < first.price AS reduced",
    )
