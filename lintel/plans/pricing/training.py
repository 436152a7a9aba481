"""Training jobs: the baseline model, model comparison, and the release used for scoring."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.boosting import TreeEnsemble
from lintel.operators.frames import create_local_dataframe, materialise
from lintel.operators.trees import Boosting
from lintel.plans.pricing.features import (
    FEATURES,
    HOME_COLUMNS,
    LABEL,
    ModelData,
    prepare_model_data,
    price_error_metrics,
    rank_features,
    to_price,
)
from lintel.plans.pricing.learners import (
    Forest,
    Regressor,
    as_vectors,
    fit_forest,
    fit_linear,
    for_boosting,
    predict,
)
from lintel.plans.pricing.registry import ModelExport, PriceModel, Run, record_runs
from lintel.plans.pricing.tuning import best_settings
from lintel.session import run_concurrently
from lintel.sources.warehouse import Warehouse

BASELINE_MODEL = "price_model_baseline"


def _train_boosted_trees(
    data: ModelData, settings: Boosting
) -> tuple[TreeEnsemble, dict, int]:
    """Fit boosted trees on all training rows; return the model, the parameters to log and the training row count."""
    train_set = for_boosting(data.train)
    model = train_set.fit(settings)
    return model, {**asdict(settings), "trees_built": model.n_trees}, train_set.fitted


def _evaluate_on_test(regressor: Regressor, data: ModelData) -> dict:
    return (
        predict(regressor, data.test)
        .agg(*price_error_metrics("predicted_log_price"))
        .first()
        .asDict()
    )


def release(
    data: ModelData, settings: Boosting, export: ModelExport, warehouse: Warehouse
) -> tuple[PriceModel, DataFrame]:
    """Fit and export the model; return the reloaded model and its run record.

    The new export replaces the previous one only if its test set predictions exactly match those of the
    fitted model.
    """
    fitted_model, parameters, train_rows = _train_boosted_trees(data, settings)

    def validate_export(loaded_model: PriceModel) -> tuple[PriceModel, dict]:
        expected = predict(fitted_model, data.test, "expected").select(
            *HOME_COLUMNS, "price", "expected"
        )
        mismatch_count = F.count_if(
            F.col("predicted_log_price") != F.col("expected")
        ).alias("deviating")
        metrics = (
            loaded_model.score(expected)
            .agg(mismatch_count, *price_error_metrics("predicted_log_price"))
            .first()
            .asDict()
        )
        if metrics.pop("deviating"):
            raise RuntimeError(
                "The exported model doesn't predict like the fitted one; it was not released."
            )
        return loaded_model, metrics

    model, metrics = export.publish(
        PriceModel(fitted_model, data.encodings), validate_export
    )
    return model, record_runs(
        [Run("final", parameters, train_rows, **metrics)], warehouse
    )


def get_or_train_model(data_dir: str, warehouse: Warehouse) -> PriceModel:
    """Load the exported model, or train and release one if none exists."""
    export = ModelExport.served(warehouse.spark, data_dir)
    if export.exists():
        return export.load()
    return release(
        prepare_model_data(data_dir, warehouse),
        best_settings(warehouse),
        export,
        warehouse,
    )[0]


def price_model_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the baseline boosted-tree model, record its metrics, and return its test set predictions."""
    warehouse = Warehouse.of(spark)
    data = prepare_model_data(data_dir, warehouse)
    model, parameters, train_rows = _train_boosted_trees(data, Boosting())
    ModelExport(warehouse, BASELINE_MODEL).publish(PriceModel(model, data.encodings))
    predictions = materialise(
        predict(model, data.test).select(
            "listing_id", "price", LABEL, "predicted_log_price"
        )
    )
    metrics = (
        predictions.agg(*price_error_metrics("predicted_log_price")).first().asDict()
    )
    record_runs([Run("baseline", parameters, train_rows, **metrics)], warehouse)
    return predictions.withColumn("predicted_price", to_price("predicted_log_price"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their share of the baseline model's total split gain."""
    model, _, _ = _train_boosted_trees(
        prepare_model_data(data_dir, Warehouse.of(spark)), Boosting()
    )
    importances = zip(FEATURES, model.importances(len(FEATURES)), strict=True)
    return rank_features(
        create_local_dataframe(spark, importances, "feature string, importance double"),
        "importance",
    )


def model_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a linear model, a random forest and boosted trees on the test set, and publish the best for serving."""
    warehouse = Warehouse.of(spark)
    data = prepare_model_data(data_dir, warehouse)
    train_set = for_boosting(data.train)
    vectors = as_vectors(data.train, train_set.fitted)
    learners = {
        "boosted_trees": (lambda: train_set.fit(Boosting()), asdict(Boosting())),
        "linear": (lambda: fit_linear(vectors), {}),
        "random_forest": (lambda: fit_forest(vectors, Forest()), asdict(Forest())),
    }

    def fit_and_evaluate(name: str) -> tuple[Run, Regressor]:
        fit, parameters = learners[name]
        model = fit()
        return (
            Run(name, parameters, train_set.fitted, **_evaluate_on_test(model, data)),
            model,
        )

    results = run_concurrently(spark, fit_and_evaluate, learners)
    best_run, best_model = min(
        results, key=lambda result: (result[0].rmse or 0.0, result[0].name)
    )
    ModelExport.served(spark, data_dir).publish(PriceModel(best_model, data.encodings))
    runs = record_runs([run for run, _ in results], warehouse).withColumnRenamed(
        "run_name", "model"
    )
    is_best = (F.col("model") == best_run.name).alias("is_best")
    return runs.select("model", "train_rows", "test_rows", "rmse", "mae", "r2", is_best)


def price_model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline, from listings to an exported final model, and record its test metrics."""
    warehouse = Warehouse.of(spark)
    settings = best_settings(warehouse)
    model, run = release(
        prepare_model_data(data_dir, warehouse),
        settings,
        ModelExport.served(spark, data_dir),
        warehouse,
    )
    n_features = F.lit(len(model.features)).alias("n_features")
    return run.select(
        "run_name", "train_rows", "test_rows", n_features, "rmse", "mae", "r2"
    )
