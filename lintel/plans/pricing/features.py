"""The model's 13 features, computed the same way for training and for scoring."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.statistics import correlation, error_metrics
from lintel.operators.ranking import top
from lintel.plans.market.titles import with_title_signals
from lintel.plans.pricing.encodings import Encodings, fit_encoding_maps
from lintel.plans.pricing.frame import model_rows, split_of_listing
from lintel.sources.inputs import fingerprint_inputs, read_tables
from lintel.sources.warehouse import Warehouse

FEATURES_TABLE = "model_features"
MODEL_INPUTS = ("listings", "compounds")
# Input columns required to compute a home's features.
HOME_COLUMNS = (
    "area",
    "bedrooms",
    "bathrooms",
    "location",
    "property_type",
    "compound",
    "is_ready",
)
FEATURES = (
    "area",
    "log_area",
    "bedrooms",
    "bathrooms",
    "bed_bath_ratio",
    "sqm_per_room",
    "location_encoded",
    "loc_type_encoded",
    "compound_encoded",
    "location_count",
    "property_type_enc",
    "log_area_x_location",
    "is_ready",
)
LABEL = "log_price"
# Log predictions are capped at this value (about 72 billion EGP) before being converted back to prices.
MAX_LOG_PRICE = 25.0


def to_price(log_price: Column | str) -> Column:
    return F.expm1(F.least(log_price, F.lit(MAX_LOG_PRICE)))


def price_error_metrics(log_prediction: Column | str) -> list[Column]:
    """Return the ``test_rows``, ``rmse``, ``mae`` and ``r2`` aggregates for a log prediction converted to EGP."""
    return [
        F.count("*").alias("test_rows"),
        *error_metrics(F.col("price"), to_price(log_prediction)),
    ]


def with_features(df: DataFrame, encodings: Encodings) -> DataFrame:
    """Add the feature columns to a DataFrame that contains ``HOME_COLUMNS``."""
    numeric_columns = {
        name: F.col(name).cast("double")
        for name in ("area", "bedrooms", "bathrooms", "is_ready")
    }
    return encodings.apply(df.withColumns(numeric_columns)).selectExpr(
        "*",
        "log1p(area) AS log_area",
        "bedrooms / (bathrooms + 1) AS bed_bath_ratio",
        "area / (bedrooms + bathrooms + 1) AS sqm_per_room",
        "log1p(area) * location_encoded AS log_area_x_location",
    )


@dataclass(frozen=True)
class ModelData:
    """The model dataset with ``split`` and feature columns, and the encodings fitted on its training rows."""

    rows: DataFrame
    encodings: Encodings

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")


def prepare_model_data(data_dir: str, warehouse: Warehouse) -> ModelData:
    """Prepare the model dataset and encodings from the listings table."""

    def build_rows() -> DataFrame:
        listings, compounds = read_tables(warehouse.spark, data_dir, *MODEL_INPUTS)
        enriched = with_title_signals(model_rows(listings), compounds)
        return enriched.withColumn("split", split_of_listing()).drop("title")

    return load_or_build_model_data(
        build_rows,
        fingerprint_inputs(warehouse.spark, data_dir, *MODEL_INPUTS),
        warehouse,
    )


def load_or_build_model_data(
    build_rows: Callable[[], DataFrame], fingerprint: str, warehouse: Warehouse
) -> ModelData:
    """Load the stored model rows and encoding maps, rebuilding any that don't match the input fingerprint."""
    rows = warehouse.table("model_rows").refresh(fingerprint, build_rows)
    maps = warehouse.table("model_maps").refresh(
        fingerprint, lambda: fit_encoding_maps(rows.filter("split = 'train'"))
    )
    encodings = Encodings(maps)
    return ModelData(
        with_features(rows, encodings).filter(F.lit(encodings.global_mean is not None)),
        encodings,
    )


def rank_features(scores: DataFrame, score_column: str) -> DataFrame:
    return top(
        scores, len(FEATURES), F.desc_nulls_last(score_column), "feature"
    ).select("feature", score_column, "rank")


def compute_label_correlations(train: DataFrame) -> DataFrame:
    correlations = train.agg(
        *(correlation(feature, LABEL).alias(feature) for feature in FEATURES)
    )
    return rank_features(
        correlations.unpivot([], list(FEATURES), "feature", "correlation"),
        "correlation",
    )


def evaluate_baselines(data: ModelData) -> DataFrame:
    """Evaluate each target encoding and the global mean as a predictor on the test set, in a single pass."""
    test = data.test.withColumn(
        "global_mean", F.lit(data.encodings.global_mean).cast("double")
    )
    predictors = (
        "location_encoded",
        "loc_type_encoded",
        "compound_encoded",
        "global_mean",
    )
    metrics = (
        F.struct(F.lit(name).alias("predictor"), *price_error_metrics(name))
        for name in predictors
    )
    return test.agg(F.array(*metrics).alias("errors")).select(F.inline("errors"))


def model_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model's encoding maps on the training rows only and export them for scoring."""
    return prepare_model_data(data_dir, Warehouse.of(spark)).encodings.maps


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 13 features for the training and test rows, using encodings fitted on the training rows."""
    warehouse = Warehouse.of(spark)
    features = prepare_model_data(data_dir, warehouse).rows.select(
        "listing_id", "split", *FEATURES, LABEL
    )
    return warehouse.table(FEATURES_TABLE).overwrite(features)


def choice_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations, property types and compounds in the exported encoding maps, in form display order."""
    return prepare_model_data(data_dir, Warehouse.of(spark)).encodings.choices()


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the log price on the training set."""
    return compute_label_correlations(
        prepare_model_data(data_dir, Warehouse.of(spark)).train
    )


def encoding_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the target encodings and the global mean, as baselines for the models."""
    return evaluate_baselines(prepare_model_data(data_dir, Warehouse.of(spark)))
