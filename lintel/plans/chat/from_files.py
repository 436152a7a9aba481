"""Answer chat questions from the gold tables built from the scraped files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.joins import null_safe_join, avoid_broadcast_if_large
from lintel.plans.chat.answers import cheapest_offers, offer_statistics
from lintel.plans.chat.statements import route_turns, run_statements
from lintel.plans.lakehouse.standardised import (
    get_files_warehouse,
    build_gold_from_files,
    read_record_keys,
)
from lintel.session import run_concurrently
from lintel.sources.inputs import read_tables


def files_to_chat_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build gold from the landed files and answer each chat turn with its logged SQL or the cheapest offers.

    The layers are built only if ``output`` doesn't already have them for these files. Answering never modifies them.
    """
    warehouse = get_files_warehouse(spark, output)
    gold = build_gold_from_files(data_dir, warehouse)
    questions, terms = read_tables(spark, data_dir, "questions", "question_terms")
    routed_turns = route_turns(questions, keep=["question"])
    unanswered = routed_turns.filter("route = 'no_reply'")

    def write_offers() -> DataFrame:
        record_keys = avoid_broadcast_if_large(read_record_keys(warehouse))
        offers_with_keys = null_safe_join(
            cheapest_offers(unanswered, terms, gold), record_keys, ["listing_id"]
        )
        return warehouse.table("chat_offers").overwrite(offers_with_keys)

    steps = (
        lambda: run_statements(routed_turns, warehouse),
        lambda: offer_statistics(unanswered, terms, gold),
        write_offers,
    )
    outcomes, statistics, offers = run_concurrently(spark, lambda step: step(), steps)
    prices = offers.groupBy("question_id").agg(
        F.sort_array(F.collect_list("price")).alias("prices")
    )
    outcome_expr = """CASE
        WHEN route = 'sql' THEN status WHEN route != 'no_reply' THEN route
        WHEN matches IS NULL THEN 'declined' WHEN matches = 0 THEN 'no_match' ELSE 'offers'
    END AS outcome"""
    return (
        null_safe_join(routed_turns, outcomes, ["statement"])
        .join(statistics.hint("merge"), "question_id", "left")
        .join(prices.hint("merge"), "question_id", "left")
        .selectExpr(
            "question_id",
            outcome_expr,
            "coalesce(n_rows, matches) AS n_rows",
            "IF(matches IS NULL, NULL, coalesce(prices, array())) AS offer_prices",
        )
    )
