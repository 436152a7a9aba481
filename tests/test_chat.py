"""Tests for executing untrusted SQL. All chat turns are synthetic."""

import pytest

from lintel.plans.chat import asks, statements
from lintel.sources.inputs import read_table
from tests.odd_rows import BASE_TIMESTAMP
from tests.support import add_rows, copy_tables, index_rows_by, read_table_rows


def test_logged_sql_is_read_only_and_restricted_to_gold_tables(
    spark, tables, data_dir, warehouse, tmp_path
):
    copy_tables(tables, data_dir, "listings")
    listing_count = len(read_table_rows(tables, "listings"))
    spark.range(1).createOrReplaceTempView("private")
    spark.range(1).createOrReplaceGlobalTempView("shared")
    refused = ("refused", None, None)
    failed = ("failed", None, None)
    expected = {
        "select * from gold_df;": ("ok", 9, listing_count),
        "SELECT price AS `Price (EGP)`, area, area FROM gold_top_expensive LIMIT 3": (
            "ok",
            3,
            3,
        ),
        "WITH t AS (SELECT * FROM gold_df WHERE title = 'x; DROP TABLE y') SELECT title FROM t": (
            "ok",
            1,
            0,
        ),
        "SELECT replace(title, 'a', 'b') FROM gold_df WHERE false": ("ok", 1, 0),
        "SELECT r'\\' AS a, ';' AS b FROM gold_df": ("ok", 2, listing_count),
        "SELECT count(*) OVER () FROM gold_df WHERE price NOT IN (SELECT * FROM VALUES (-1)) LIMIT 1": (
            "ok",
            1,
            1,
        ),
        "DELETE FROM gold_df": refused,
        "Selection is poor today.": refused,
        "SELECT 1; DROP VIEW gold_df": refused,
        f"WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/leak' USING csv SELECT * FROM t": refused,
        "SELECT java_method('java.lang.System', 'getProperty', 'user.dir')": refused,
        "SELECT TRANSFORM(title) USING 'cat' FROM gold_df": refused,
        "SELECT finishing FROM gold_df": failed,
        "SELECT title, FROM gold_df WHERE ORDER BY": failed,
        "SELECT raise_error(coalesce(title, '')) FROM gold_df": failed,
        "SELECT * FROM private": failed,
        "SELECT * FROM range(1000000000000)": failed,
        "SELECT 1 FROM gold_df WHERE price IN (SELECT id FROM range(5))": failed,
        "SELECT price / (area - area) FROM gold_df": failed,
        "SELECT int(title) FROM gold_df": failed,
        "SELECT (SELECT price FROM gold_df)": failed,
        "SELECT (SELECT max(id) FROM global_temp.shared)": failed,
        f"SELECT * FROM parquet.`{data_dir}/places.parquet`": failed,
    }
    replies = [*expected, *(f"```sql\n{statement}\n```" for statement in expected)]
    add_rows(
        data_dir,
        "questions",
        [(n, BASE_TIMESTAMP, "?", reply) for n, reply in enumerate(replies)],
    )

    results = index_rows_by(statements.chat_sql_run(spark, data_dir), "statement")
    assert {sql: row[1:] for sql, row in results.items()} == {
        sql: (2, *row) for sql, row in expected.items()
    }
    warehouse = warehouse.section("chat")
    assert (
        not (tmp_path / "leak").exists()
        and warehouse.table("gold_df").read().count() == listing_count
    )

    stored_rows = warehouse.table(statements.STATEMENTS_TABLE).read().collect()
    assert all(bool(row.error) == (row.status != "ok") for row in stored_rows)
    (aliased_query,) = (
        row for row in stored_rows if row.columns == ["Price (EGP)", "area", "area"]
    )
    assert [
        len(row.cells)
        for row in spark.read.parquet(aliased_query.result_folder).collect()
    ] == [3, 3, 3]


def test_display_labels_include_units(spark, tables):
    display_df = asks.rename_to_display_labels(
        asks.ask_listings_in_place(spark, tables)
    )
    assert display_df.columns == [
        "listing_id",
        "title",
        "location",
        "Price (EGP)",
        "Area (sqm)",
        "property_type",
    ]
