"""Test the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest

from lintel.operators.joins import null_safe_join
from lintel.operators.ranges import top_k_in_range, aggregate_in_range
from lintel.plans.chat import asks
from lintel.plans.lakehouse import silver
from lintel.plans.market import titles
from lintel.plans.scraping import html_pages
from lintel.sources.inputs import read_table, read_tables
from tests.support import settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_shuffles_once_and_text_processing_avoids_python_udfs(
    spark, tables, plan_of
):
    cleaning_plan = plan_of(
        silver.to_silver(*read_tables(spark, tables, "raw_listings", "place_aliases"))
    )
    signals_plan = plan_of(titles.title_signals(spark, tables))
    extraction_plan = plan_of(
        html_pages.labelled_listings(read_table(spark, tables, "crawl_pages"))
    )
    assert list(map(shuffles, (cleaning_plan, signals_plan, extraction_plan))) == [
        1,
        0,
        0,
    ]
    assert "Python" not in cleaning_plan + signals_plan + extraction_plan


def test_counts_by_place_filter_before_shuffle(spark, tables, plan_of):
    plan_nodes = re.findall(
        r"^\(\d+\) (Filter|Exchange)",
        plan_of(asks.ask_type_counts(spark, tables)),
        re.MULTILINE,
    )
    assert plan_nodes[:2] == ["Filter", "Exchange"]


def test_top_k_applies_partial_window_group_limit_before_shuffle(
    spark, tables, plan_of
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(asks.ask_cheapest_by_place(spark, tables)),
    )


def test_null_safe_join_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, plan_of, as_if_large
):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "sha2(string(id), 256)"
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "400k",
    }
    with settings(spark, scaled_down_conf):
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_many_range_queries_are_not_broadcast_despite_small_size_estimate(
    spark, plan_of
):
    homes_df = spark.range(5).selectExpr(
        "array(id) AS scopes", "100 AS area", "id + 1 AS price"
    )
    queries_df = spark.range(5_000).selectExpr(
        "id AS scope", "1L AS area_from", "9L AS price_to"
    )
    lower_bounds = {"area": "area_from"}
    for result_df in (
        top_k_in_range(homes_df, queries_df, lower_bounds, 1, ["price"]),
        aggregate_in_range(homes_df, queries_df, lower_bounds, "price", "price_to"),
    ):
        assert re.findall(r"SortMergeJoin (Inner|LeftSemi)", plan_of(result_df)) == [
            "Inner",
            "LeftSemi",
        ]
        assert sorted(row.scope for row in result_df.collect()) == [0, 1, 2, 3, 4]
