"""Streaming ingestion of scraped records and files, with daily ingestion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import to_calendar_date, to_year_month
from lintel.operators.frames import repartition_for_parallelism
from lintel.plans.lakehouse.bronze import parse_file_records, refused_files
from lintel.schemas import RAW_FIELDS
from lintel.sources.inputs import stream_table
from lintel.sources.landing import landing_path, stream_landing
from lintel.sources.warehouse import Warehouse
from lintel.streaming.runner import process_available_batches

# Records that land over a week after being scraped are excluded from their scrape date's on-time metrics.
_IS_LATE = "landed_at - scraped_at > INTERVAL 168 HOURS"


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scraped rows into bronze exactly once, handling duplicate and late deliveries."""
    warehouse = Warehouse.of(spark)
    bronze_log = warehouse.log(
        "live_bronze", partition_by="ingest_date", rebalance=True
    )
    records_df = stream_table(spark, data_dir, "raw_listings").withColumn(
        "ingest_date", to_calendar_date("landed_at")
    )
    process_available_batches(
        records_df,
        "bronze",
        warehouse,
        lambda rows, batch: bronze_log.append_unseen(rows, "record_id", batch),
    )
    return bronze_log.read()


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landed CSV file's records to bronze once, and count files and records per portal and day."""
    warehouse = Warehouse.of(spark)
    bronze_log = warehouse.log("live_bronze_files")
    rejected_log = warehouse.log("live_refused_files")

    def write_batch(files_df: DataFrame, batch: str) -> None:
        rejected_log.append(refused_files(files_df), batch)
        dated_df = repartition_for_parallelism(files_df).withColumn(
            "ingest_date", to_calendar_date("landed_at")
        )
        bronze_log.append(
            parse_file_records(dated_df, keep=("file_id", "source", "ingest_date")),
            batch,
        )

    process_available_batches(
        stream_landing(spark, landing_path(spark, data_dir)),
        "landing",
        warehouse,
        write_batch,
    )
    is_complete = " AND ".join(
        f"{field} IS NOT NULL" for field in RAW_FIELDS if field != "title"
    )
    return (
        bronze_log.read()
        .groupBy("source", "ingest_date")
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count("*").alias("records"),
            F.count_if(F.expr(is_complete)).alias("complete_records"),
        )
    )


def _aggregate_intake(rows: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("on_time", "late", "with_price"))
    return rows.groupBy("source", "scrape_date").agg(
        *counts, F.max("max_delay_seconds").alias("max_delay_seconds")
    )


def _compute_intake_metrics(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        "source",
        "date(scraped_at) AS scrape_date",
        f"bigint(NOT {_IS_LATE}) AS on_time",
        f"bigint({_IS_LATE}) AS late",
        f"bigint(has_price AND NOT {_IS_LATE}) AS with_price",
        f"IF({_IS_LATE}, NULL, (landed_at - scraped_at) div INTERVAL 1 SECOND) AS max_delay_seconds",
    )


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per source and scrape date, routing those over a week late to a separate table."""
    warehouse = Warehouse.of(spark)
    dedup_log = warehouse.log("live_intake_ledger", "landed_month")
    late_log = warehouse.log("live_late_records")
    intake_table = warehouse.table("live_daily_intake")

    def write_batch(rows: DataFrame, batch: str) -> None:
        late_log.append_unseen(rows.filter(_IS_LATE), "record_id", batch)
        entries_df = rows.selectExpr(
            "record_id",
            "source",
            "scraped_at",
            "landed_at",
            "coalesce(price RLIKE '[0-9]', false) AS has_price",
        )
        dedup_log.append_unseen(
            entries_df.withColumn("landed_month", to_year_month("landed_at")),
            "record_id",
            batch,
        )
        intake_table.merge(
            _compute_intake_metrics(dedup_log.read_batch(batch)),
            _aggregate_intake,
            batch,
        )

    process_available_batches(
        stream_table(spark, data_dir, "raw_listings"), "intake", warehouse, write_batch
    )
    return intake_table.read()
