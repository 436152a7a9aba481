"""Price model staleness: walk-forward backtesting of monthly retraining, and feature drift in price requests."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import nested_literal, let, to_year_month
from lintel.operators.frames import create_local_dataframe, materialise
from lintel.operators.quantiles import exact_quantiles
from lintel.operators.trees import Boosting
from lintel.plans.market.titles import with_title_signals
from lintel.plans.pricing.encodings import Encodings, fit_encoding_maps
from lintel.plans.pricing.features import (
    FEATURES,
    LABEL,
    MODEL_INPUTS,
    prepare_model_data,
    price_error_metrics,
    with_features,
)
from lintel.plans.pricing.frame import model_rows
from lintel.plans.pricing.learners import for_boosting, predict
from lintel.plans.pricing.registry import Run, record_runs
from lintel.plans.pricing.requests import read_requests
from lintel.session import run_concurrently
from lintel.sources.inputs import read_tables
from lintel.sources.warehouse import Warehouse

DRIFT_BINS = 10
MAX_CONCURRENT_FITS = 8
_BACKTEST_SCHEMA = (
    "cutoff_month string, test_month string, train_rows bigint, test_rows bigint, "
    "log_rmse double, log_bias double, yardstick_rmse double, yardstick_bias double"
)


def _log_price_error_metrics(prediction_col: str) -> list[Column]:
    error = F.col(prediction_col) - F.col(LABEL)
    return [F.sqrt(F.avg(error * error)), F.avg(error)]


def _compute_core_shares(rows_by_month: Mapping[str, int]) -> dict[str, float]:
    """Map each month after the first, in order, to its share of the training rows in its batch of concurrent fits."""
    months, core_shares = sorted(rows_by_month), {}
    for batch in batched(
        zip(months[1:], accumulate(map(rows_by_month.get, months))), MAX_CONCURRENT_FITS
    ):
        total_rows = sum(train_rows for _, train_rows in batch)
        core_shares |= {cutoff: train_rows / total_rows for cutoff, train_rows in batch}
    return core_shares


def backtest(listings: DataFrame, params: Boosting, warehouse: Warehouse) -> DataFrame:
    """For each ``month`` after the first, fit encodings and a model on prior months and evaluate on each other one."""
    core_shares = _compute_core_shares(
        dict(listings.groupBy("month").count().collect())
    )

    def evaluate_cutoff(cutoff: str) -> tuple[Run, list[tuple]]:
        is_train = F.col("month") < cutoff
        features = with_features(
            listings,
            Encodings(materialise(fit_encoding_maps(listings.filter(is_train)))),
        )
        train_data = for_boosting(features.filter(is_train))
        log_metrics = F.struct(
            F.count("*"),
            *_log_price_error_metrics("predicted_log_price"),
            *_log_price_error_metrics("loc_type_encoded"),
        )
        predictions_by_month = predict(
            train_data.fit(params, core_shares[cutoff]), features.filter(~is_train)
        ).rollup("month")
        price_metrics = F.struct(*price_error_metrics("predicted_log_price"))
        metrics_by_month = {
            month: metrics
            for month, *metrics in predictions_by_month.agg(
                log_metrics, price_metrics
            ).collect()
        }
        run = Run(
            f"backtest {cutoff}",
            asdict(params),
            train_data.fitted,
            *metrics_by_month.pop(None)[1],
        )
        return run, [
            (cutoff, month, train_data.fitted, *log_values)
            for month, (log_values, _) in sorted(metrics_by_month.items())
        ]

    results = run_concurrently(
        warehouse.spark, evaluate_cutoff, core_shares, MAX_CONCURRENT_FITS
    )
    record_runs([run for run, _ in results], warehouse)
    return create_local_dataframe(
        warehouse.spark, [row for _, rows in results for row in rows], _BACKTEST_SCHEMA
    )


def compute_feature_drift(
    requests: DataFrame, train: DataFrame, threshold: float
) -> DataFrame:
    """Compute both means and the population stability index over training deciles, per request month and feature."""
    request_values, train_values = (
        df.unpivot(keys, list(FEATURES), "feature", "value")
        for df, keys in ((requests, ["month"]), (train, []))
    )
    rounded = F.round("value", 9)
    deciles = {f"edge_{k}": k / DRIFT_BINS for k in range(1, DRIFT_BINS)}
    decile_rows = exact_quantiles(
        train_values, ["feature"], rounded, deciles, interpolate=False
    ).collect()
    edges_by_feature = {
        feature: sorted(set(feature_edges))
        for feature, _, *feature_edges in decile_rows
    }
    edges = nested_literal(edges_by_feature, "map<string,array<double>>")[
        F.col("feature")
    ]

    def build_histogram(
        values: DataFrame, keys: list[str], count_col: str, side: str
    ) -> DataFrame:
        bin_counts = F.array(
            *(F.count_if(F.col("bin") == bin_index) for bin_index in range(DRIFT_BINS))
        )
        n_bins = F.size(edges) + 1
        return (
            values.withColumn(
                "bin",
                let(
                    rounded,
                    lambda value: F.size(F.filter(edges, lambda edge: edge < value)),
                ),
            )
            .groupBy(*keys)
            .agg(
                F.count("*").alias(count_col),
                F.avg("value").alias(f"{side}_mean"),
                bin_counts.alias(side),
            )
            .withColumn(
                side,
                F.transform(
                    F.slice(side, 1, n_bins),
                    lambda n: (n + 0.5) / (F.col(count_col) + 0.5 * n_bins),
                ),
            )
        )

    psi_terms = F.zip_with(
        "request",
        "train",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        build_histogram(request_values, ["month", "feature"], "n_requests", "request")
        .join(
            build_histogram(train_values, ["feature"], "train_rows", "train"), "feature"
        )
        .withColumn(
            "psi", F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        .select(
            "month",
            "feature",
            "n_requests",
            "train_rows",
            "request_mean",
            "train_mean",
            "psi",
        )
        .withColumn("drifted", F.col("psi") > threshold)
    )


def price_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining on historical data, evaluating each model on all later months."""
    listings, compounds = read_tables(spark, data_dir, *MODEL_INPUTS)
    model_input = with_title_signals(
        model_rows(listings, to_year_month("listed_at").alias("month")), compounds
    )
    return backtest(
        materialise(model_input.drop("title")), Boosting(), Warehouse.of(spark)
    )


def request_drift(
    spark: SparkSession, data_dir: str, threshold: float = 0.25
) -> DataFrame:
    """Measure feature drift between each month's price requests and the training data, to signal when to retrain."""
    model_data = prepare_model_data(data_dir, Warehouse.of(spark))
    valid_requests = (
        read_requests(spark, data_dir)
        .filter("status = 'ok'")
        .withColumn("month", to_year_month("received_at"))
    )
    return compute_feature_drift(
        with_features(valid_requests, model_data.encodings),
        materialise(model_data.train.select(*FEATURES)),
        threshold,
    )
