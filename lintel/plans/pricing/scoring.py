"""Batch scoring of price requests and market listings with the released model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.frames import repartition_for_parallelism
from lintel.plans.market.titles import with_title_signals
from lintel.plans.pricing.features import (
    FEATURES,
    MODEL_INPUTS,
    prepare_model_data,
    to_price,
    with_features,
)
from lintel.plans.pricing.frame import ModelRowFilter, split_of_listing
from lintel.plans.pricing.registry import PriceModel
from lintel.plans.pricing.requests import NUMBER_FIELDS, read_requests
from lintel.plans.pricing.training import get_or_train_model
from lintel.sources.inputs import read_tables
from lintel.sources.warehouse import Warehouse


def to_rounded_price(log_price: Column | str = "predicted_log_price") -> Column:
    """Convert a log price to whole EGP, rounding half to even."""
    return F.rint(F.expm1(log_price)).try_cast("bigint")


def score_parsed_requests(
    requests: DataFrame, model: PriceModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each parsed request with its predicted price in whole EGP, or its rejection reason."""
    # Score rejected requests with zero-filled values to avoid a second pass over the requests.
    scored = model.score(requests.fillna(0.0, list(NUMBER_FIELDS)))
    price = F.when(F.col("status") == "ok", to_rounded_price())
    return scored.select(
        "request_id", "received_at", "status", price.alias("price_egp"), "reason", *keep
    )


def score_listings(
    listings: DataFrame, compounds: DataFrame, model: PriceModel
) -> DataFrame:
    """Predict ``fair_price`` for every listing with valid inputs, including outliers and unknown property types."""
    row_filter = ModelRowFilter(listings)
    valid_listings = (
        row_filter.with_fences(repartition_for_parallelism(listings))
        .filter("price > 0 AND area > 0 AND bedrooms >= 0 AND bathrooms >= 0")
        .filter("location IS NOT NULL AND property_type IS NOT NULL")
        .withColumn(
            "in_training",
            (row_filter.passes & (split_of_listing() == "train")).eqNullSafe(True),
        )
    )
    return (
        model.score(with_title_signals(valid_listings, compounds))
        .withColumn("fair_price", to_price("predicted_log_price"))
        .selectExpr(
            "listing_id",
            "price",
            "in_training",
            "fair_price",
            "price / fair_price AS price_ratio",
        )
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate price requests and compute features for the valid ones, using the exported encoding maps."""
    features = with_features(
        read_requests(spark, data_dir),
        prepare_model_data(data_dir, Warehouse.of(spark)).encodings,
    )
    feature_exprs = (f"IF(status = 'ok', {name}, NULL) AS {name}" for name in FEATURES)
    return features.selectExpr("request_id", "status", *feature_exprs)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a batch of price requests with the exported model, and store the rejected ones with their reasons."""
    warehouse = Warehouse.of(spark)
    scored = score_parsed_requests(
        read_requests(spark, data_dir), get_or_train_model(data_dir, warehouse)
    )
    stored = warehouse.table("request_prices").overwrite(scored)
    warehouse.table("rejected_requests").overwrite(
        stored.filter("status != 'ok'").drop("price_egp")
    )
    return stored.select("request_id", "status", "price_egp")


def fair_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's estimated fair price and the ratio of its asking price to that estimate."""
    warehouse = Warehouse.of(spark)
    estimates = score_listings(
        *read_tables(spark, data_dir, *MODEL_INPUTS),
        get_or_train_model(data_dir, warehouse),
    )
    return warehouse.table("gold_fair_prices").overwrite(estimates)
