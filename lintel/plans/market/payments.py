"""Developer payment plans from the catalogue portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.frames import repartition_for_parallelism
from lintel.operators.ranking import top_per_group
from lintel.plans.scraping.json_pages import extract_catalogue_listings, parse_catalogue
from lintel.sources.inputs import read_table


def summarise_plans_by_developer(catalogue: DataFrame) -> DataFrame:
    """Compute each developer's unit counts, mean price, and average payment terms for non-cash units.

    Units are deduplicated by ``id``, keeping the most recently fetched record.
    """
    latest_units = top_per_group(
        catalogue.filter("id IS NOT NULL"),
        ["id"],
        1,
        F.desc("page_id"),
        F.desc("item_no"),
    )
    return latest_units.groupBy("developer").agg(
        F.expr("count(*) AS units"),
        F.expr("avg(price) AS avg_price"),
        F.expr("count_if(is_cash) AS cash_units"),
        F.expr(
            "avg(down_payment_pct) FILTER (WHERE is_cash IS NOT TRUE) AS avg_down_payment_pct"
        ),
        F.expr(
            "avg(payment_years) FILTER (WHERE is_cash IS NOT TRUE) AS avg_payment_years"
        ),
    )


def payment_plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare developers by the prices, down payments and instalment periods of their units in the catalogue."""
    return summarise_plans_by_developer(
        extract_catalogue_listings(
            parse_catalogue(
                repartition_for_parallelism(read_table(spark, data_dir, "crawl_pages"))
            )
        )
    )
