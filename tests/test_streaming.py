"""Test that streaming jobs match the batch results regardless of arrival order, including after a crash and restart."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from lintel.plans.lakehouse import sql as lakehouse_sql
from lintel.sources.inputs import BATCH_BYTES_SETTING
from lintel.sources.landing import PART_BYTES_SETTING
from lintel.sources.warehouse import WAREHOUSE_SETTING
from lintel.streaming import ingest, layers, sql
from tests.landed_files import extract_fields, write_landing_files
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows,
    settings,
    stopped_before_publishing,
    read_table_rows,
)


@pytest.fixture
def roughly(spark, tables, data_dir, warehouse):
    """Run a job on three micro-batches of randomly ordered rows, injecting one crash while it writes the given table."""

    def run(job, source_table: str, crash_table: str, predicate=lambda row: True):
        rows = list(filter(predicate, read_table_rows(tables, source_table)))
        random.Random(1).shuffle(rows)
        add_rows(data_dir, source_table, rows[0::3])
        add_rows(data_dir, source_table, rows[1::3])
        with settings(spark, {BATCH_BYTES_SETTING: 1}):
            with stopped_before_publishing(crash_table, after=1):
                job(spark, data_dir)
            add_rows(data_dir, source_table, rows[2::3])
            job(spark, data_dir)
            return job(spark, data_dir)

    return run


def test_bronze_ingests_each_record_exactly_once(roughly, data_dir):
    bronze_df = roughly(
        ingest.stream_bronze_ingest,
        "raw_listings",
        "live_bronze",
        lambda row: row["landed_at"].day == 9,
    )
    assert_matches_sql(bronze_df, sql.INGESTED_RECORDS, data_dir)


def test_each_landing_file_is_loaded_exactly_once(roughly, tables, warehouse):
    counts_df = roughly(
        ingest.stream_landing_files, "landing_files", "live_bronze_files"
    )
    files = read_table_rows(tables, "landing_files")
    rows_by_source_date = defaultdict(list)
    for file in files:
        for fields in extract_fields(file):
            rows_by_source_date[file["source"], file["landed_at"].date()].append(
                (file["file_id"], all(fields[1:]))
            )
    expected = [
        (*key, len(dict(rows)), len(rows), sum(is_complete for _, is_complete in rows))
        for key, rows in rows_by_source_date.items()
    ]
    assert_rows(counts_df, expected)
    rejected_count = sum(not file["file_name"].endswith(".csv") for file in files)
    assert warehouse.log("live_refused_files").read().count() == rejected_count


def test_landing_directory_source_matches_table_source(
    spark, tables, data_dir, tmp_path
):
    files = read_table_rows(tables, "landing_files")
    expected_df = ingest.stream_landing_files(spark, tables)
    with settings(
        spark, {WAREHOUSE_SETTING: tmp_path / "warehouse", PART_BYTES_SETTING: 8000}
    ):
        for batch in (files[::2], files[1::2]):
            write_landing_files(batch, data_dir)
            counts_df = ingest.stream_landing_files(spark, data_dir)
    assert_rows(counts_df, expected_df)


def test_daily_intake_counts_each_record_once_and_logs_late_records(
    roughly, data_dir, warehouse
):
    intake_df = roughly(ingest.stream_daily_intake, "raw_listings", "live_daily_intake")
    assert_matches_sql(intake_df, sql.DAILY_INTAKE, data_dir)
    assert (
        warehouse.log("live_late_records").read().count()
        == sum(row.late for row in intake_df.collect())
        > 0
    )


def test_silver_deduplicates_ads_and_quarantines_invalid_records_once(
    roughly, data_dir, warehouse
):
    silver_df = roughly(layers.stream_silver_clean, "raw_listings", "live_quarantine")
    assert_matches_sql(silver_df, lakehouse_sql.SILVER, data_dir)
    assert_matches_sql(
        warehouse.log("live_quarantine").read(), lakehouse_sql.QUARANTINE, data_dir
    )
    assert warehouse.log("live_silver_digests").read().dtypes == [("digest", "binary")]
    assert not Path(warehouse.path("progress/silver/state")).exists()


def test_daily_market_updates_past_days_with_late_data(roughly, data_dir):
    assert_matches_sql(
        roughly(layers.stream_gold_summary, "listings", "live_daily_market"),
        sql.DAILY_MARKET,
        data_dir,
    )


def test_ad_prices_handle_out_of_order_records(roughly, data_dir):
    assert_matches_sql(
        roughly(layers.stream_ad_prices, "raw_listings", "live_ad_prices"),
        sql.AD_PRICES,
        data_dir,
    )
