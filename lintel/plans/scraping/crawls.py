"""Crawl reports: which pages were fetched successfully and which need to be refetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.frames import (
    materialise,
    with_size_stats,
    repartition_for_parallelism,
)
from lintel.operators.joins import null_safe_join
from lintel.operators.ranking import top_per_group
from lintel.plans.scraping.json_pages import parse_catalogue
from lintel.plans.scraping.portal import HTTP_OK
from lintel.sources.inputs import read_table

CATALOGUE_PAGE_SIZE = 50


def build_fetch_report(pages: DataFrame) -> DataFrame:
    """Count each crawl's fetch attempts and its successful, retried, failed and never-requested pages."""
    succeeded = F.col("status").eqNullSafe(HTTP_OK)
    page_stats = pages.groupBy("source", "crawl_id", "page_no").agg(
        F.min("fetched_at").alias("first_fetch"),
        F.count_if(succeeded).alias("good"),
        F.count_if(~succeeded).alias("failed"),
    )
    return page_stats.groupBy("source", "crawl_id").agg(
        F.min("first_fetch").cast("date").alias("crawl_date"),
        F.expr("sum(good + failed) AS fetches"),
        F.expr("sum(failed) AS failed_fetches"),
        F.expr("count_if(good > 0) AS pages_ok"),
        F.expr("count_if(good > 0 AND failed > 0) AS pages_retried"),
        F.expr("count_if(good = 0) AS pages_lost"),
        F.expr("greatest(max(page_no), 0) - count_if(page_no > 0) AS pages_skipped"),
    )


def _find_page_gaps(fetched_pages: DataFrame, declared_totals: DataFrame) -> DataFrame:
    """Return ``gaps`` as inclusive ``first, last`` ranges for each crawl missing some of its ``expected_pages``.

    Each fetched page and the expected range emit a lower and an upper boundary. Boundaries that occur only once
    delimit the gaps. The cost therefore scales with the number of pages fetched, not the number a portal declares.
    """
    expected_counts = declared_totals.filter("expected_pages > 0").select(
        "crawl_id", "expected_pages"
    )
    pages_in_range = null_safe_join(
        fetched_pages, expected_counts, ["crawl_id"], "inner"
    ).filter("page_no BETWEEN 1 AND expected_pages")
    gaps_expr = "transform(sequence(0, size(borders) - 2, 2), at -> (borders[at] + 1 AS first, borders[at + 1] AS last))"
    return (
        pages_in_range.selectExpr(
            "crawl_id", "explode(array(page_no - 1, page_no)) AS border"
        )
        .union(
            expected_counts.selectExpr("crawl_id", "explode(array(0, expected_pages))")
        )
        .groupBy("crawl_id", "border")
        .count()
        .filter("count = 1")
        .groupBy("crawl_id")
        .agg(F.sort_array(F.collect_list("border")).alias("borders"))
        .selectExpr("crawl_id", f"{gaps_expr} AS gaps")
    )


def check_catalogue_completeness(
    pages: DataFrame, page_size: int = CATALOGUE_PAGE_SIZE
) -> DataFrame:
    """Return the portal's declared total, missing page ranges and received ad counts for each catalogue crawl."""
    valid_pages = parse_catalogue(pages).filter("total IS NOT NULL")
    valid_pages = valid_pages.selectExpr(
        "crawl_id", "page_no", "page_id", "total", "records.id AS ids"
    )
    deduplicated_pages = materialise(
        top_per_group(valid_pages, ["crawl_id", "page_no"], 1, "page_id")
    )

    declared_totals = with_size_stats(
        deduplicated_pages.groupBy("crawl_id")
        .agg(
            F.min_by("total", "page_no").alias("declared_total"),
            F.sum(F.array_size("ids")).alias("records"),
        )
        .withColumn(
            "expected_pages",
            F.ceil(F.col("declared_total") / page_size).try_cast("int"),
        )
    )
    ad_ids = deduplicated_pages.selectExpr("crawl_id", "explode(ids) AS id")
    distinct_counts = ad_ids.groupBy("crawl_id").agg(
        F.count_distinct("id").alias("distinct_ids")
    )

    crawls = pages.filter("source = 'apisite'").select("crawl_id").distinct()
    for crawl_stats in (
        declared_totals,
        _find_page_gaps(deduplicated_pages, declared_totals),
        distinct_counts,
    ):
        crawls = null_safe_join(crawls, crawl_stats, ["crawl_id"])
    return crawls.fillna(0, ["records", "distinct_ids"]).selectExpr(
        "crawl_id",
        "declared_total",
        "expected_pages",
        "IF(expected_pages IS NULL, NULL, coalesce(gaps, array())) AS missing_ranges",
        "records",
        "distinct_ids",
        "coalesce(gaps IS NULL AND distinct_ids >= declared_total, false) AS complete",
    )


def crawl_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pages in each crawl were fetched, recovered by a retry, lost or skipped."""
    return build_fetch_report(read_table(spark, data_dir, "crawl_pages"))


def api_crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each catalogue crawl against the portal's declared total and list the pages to refetch."""
    crawls = check_catalogue_completeness(
        repartition_for_parallelism(read_table(spark, data_dir, "crawl_pages"))
    )
    missing_pages = F.flatten(
        F.transform("missing_ranges", lambda gap: F.sequence(gap["first"], gap["last"]))
    )
    return crawls.withColumn("missing_ranges", missing_pages).withColumnRenamed(
        "missing_ranges", "missing_pages"
    )
