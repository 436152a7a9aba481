"""Streaming scoring of price requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.functions.basics import to_year_month
from lintel.operators.frames import repartition_for_parallelism
from lintel.plans.pricing.requests import parse_requests
from lintel.plans.pricing.scoring import score_parsed_requests
from lintel.plans.pricing.training import get_or_train_model
from lintel.sources.inputs import stream_table
from lintel.sources.warehouse import Warehouse
from lintel.streaming.runner import process_available_batches


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming price requests with the exported model, writing one result per request."""
    warehouse = Warehouse.of(spark)
    model = get_or_train_model(data_dir, warehouse)
    predictions_table = warehouse.log("live_request_prices", "received_month")

    def write_batch(requests_df: DataFrame, batch_name: str) -> None:
        with_month_df = repartition_for_parallelism(requests_df).withColumn(
            "received_month", to_year_month("received_at")
        )
        unscored_df = predictions_table.unseen(with_month_df, "request_id")
        predictions_table.append(
            score_parsed_requests(
                parse_requests(unscored_df), model, keep=["received_month"]
            ),
            batch_name,
        )

    process_available_batches(
        stream_table(spark, data_dir, "price_requests"),
        "requests",
        warehouse,
        write_batch,
    )
    return predictions_table.read().select(
        "request_id", "received_at", "status", "price_egp"
    )
