"""Test that incremental loads produce the same tables regardless of batching, ordering and retries."""

import pytest

from lintel.plans.lakehouse import history, sql
from lintel.sources.inputs import read_table, read_tables
from lintel.sources.warehouse import SchemaMismatchError
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows,
    copy_tables,
    stopped_before_publishing,
    read_table_rows,
)


def test_bronze_append_is_idempotent_and_enforces_schema(spark, tables, warehouse):
    raw_df = read_table(spark, tables, "raw_listings").filter("month(landed_at) = 3")
    bronze_table = history.bronze_history(warehouse)
    history.append_deliveries(raw_df.filter("day(landed_at) < 15"), bronze_table)
    with stopped_before_publishing("bronze_history"):
        history.append_deliveries(raw_df, bronze_table)
    for _ in range(2):
        history.append_deliveries(raw_df, bronze_table)
    assert_rows(bronze_table.read().drop("ingest_date"), raw_df)
    with pytest.raises(SchemaMismatchError):
        history.append_deliveries(raw_df.drop("title"), bronze_table)


def test_ad_upsert_handles_overlapping_out_of_order_and_interrupted_batches(
    spark, tables, warehouse
):
    observations_df = history.get_valid_observations(
        *read_tables(spark, tables, "raw_listings", "place_aliases")
    )
    history.upsert_ads(
        observations_df.filter("landed_month > '2025-03'"), "late", warehouse
    )
    with stopped_before_publishing(history.ADS_TABLE):
        history.upsert_ads(
            observations_df.filter("record_id % 2 = 0"), "even", warehouse
        )
    for batch_id, condition in (
        ("even", "record_id % 2 = 0"),
        ("all", "true"),
        ("all", "true"),
    ):
        history.upsert_ads(observations_df.filter(condition), batch_id, warehouse)
    assert_matches_sql(history.read_current_ads(warehouse), sql.LATEST_ADS, tables)


def test_summary_merges_late_arriving_listings_for_existing_months(
    spark, tables, data_dir, warehouse
):
    listings = [
        row
        for row in read_table_rows(tables, "listings")
        if row["listed_at"].month in (2, 3)
    ]
    add_rows(data_dir, "listings", listings[::2])
    with stopped_before_publishing(history.SUMMARY_TABLE, after=1):
        history.gold_summary_merge(spark, data_dir)
    add_rows(data_dir, "listings", listings[1::2])
    for _ in range(2):
        assert_matches_sql(
            history.gold_summary_merge(spark, data_dir),
            sql.LOCATION_TYPE_SUMMARY,
            data_dir,
        )


@pytest.mark.parametrize(
    ("job", "table", "moment", "statement"),
    [
        (history.silver_upsert, "raw_listings", "landed_at", sql.LATEST_ADS),
        (
            history.gold_summary_merge,
            "listings",
            "listed_at",
            sql.LOCATION_TYPE_SUMMARY,
        ),
    ],
    ids=["ads", "summary"],
)
def test_batches_are_identified_by_content(
    spark, samples, warehouse, tmp_path, job, table, moment, statement
):
    rows = [
        row
        for row in read_table_rows(samples / "sf0.01", table)
        if row[moment].month == 2
    ]
    same_size = rows[150:300]
    late = rows[300:350]
    superset = rows[:400]
    replayed = rows[:150]
    rows_by_id = {}
    for index, batch in enumerate([rows[:150], same_size, late, superset, replayed]):
        rows_by_id |= {next(iter(row.values())): row for row in batch}
        batch_dir = tmp_path / f"alone{index}"
        cumulative_dir = tmp_path / f"so_far{index}"
        for directory, contents in (
            (batch_dir, batch),
            (cumulative_dir, rows_by_id.values()),
        ):
            add_rows(directory, table, contents)
            copy_tables(samples / "sf0.01", directory, "place_aliases")
        assert_matches_sql(job(spark, batch_dir), statement, cumulative_dir)
