"""End-to-end pipeline from scraped files to a released price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.plans.lakehouse.gold import GOLD_FACTS
from lintel.plans.lakehouse.standardised import (
    RECORD_KEY,
    get_files_warehouse,
    build_gold_from_files,
    read_record_keys,
)
from lintel.plans.market.titles import with_title_signals
from lintel.plans.pricing.features import (
    FEATURES_TABLE,
    HOME_COLUMNS,
    ModelData,
    load_or_build_model_data,
    to_price,
)
from lintel.plans.pricing.frame import NUM_FOLDS, model_rows
from lintel.plans.pricing.registry import ModelExport
from lintel.plans.pricing.training import release
from lintel.plans.pricing.tuning import best_settings
from lintel.schemas import SEGMENT_KEY
from lintel.sources.inputs import fingerprint_inputs, read_table
from lintel.sources.warehouse import Warehouse


def files_to_price_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the gold layer from landed files, train and release a price model on it, and score its listings.

    Tables, runs and the exported model are written to ``output``, by default a separate section of the warehouse,
    so the serving model is not replaced. An interrupted run resumes after the last completed layer.
    """
    warehouse = get_files_warehouse(spark, output)
    gold = build_gold_from_files(data_dir, warehouse)

    def build_rows() -> DataFrame:
        enriched = with_title_signals(
            model_rows(gold), read_table(spark, data_dir, "compounds")
        ).drop("title")
        split = F.expr(
            f"IF((pmod(file_id, {NUM_FOLDS}) + record_no) % {NUM_FOLDS} = 0, 'test', 'train')"
        )
        return enriched.join(read_record_keys(warehouse), "listing_id").withColumn(
            "split", split
        )

    fingerprint = f"{warehouse.table(GOLD_FACTS).stamp()}:{fingerprint_inputs(spark, data_dir, 'compounds')}"
    data = load_or_build_model_data(build_rows, fingerprint, warehouse)
    features = warehouse.table(FEATURES_TABLE).refresh(fingerprint, lambda: data.rows)
    if data.encodings.global_mean is None:
        scored = features.withColumn("predicted_log_price", F.lit(None).cast("double"))
    else:
        settings = best_settings(Warehouse.of(spark))
        model, _ = release(
            ModelData(features, data.encodings),
            settings,
            ModelExport(warehouse),
            warehouse,
        )
        scored = model.score(
            features.select(*RECORD_KEY, "split", "price", *HOME_COLUMNS)
        )
    area = F.col("area").cast("int")
    predicted_price = to_price("predicted_log_price").alias("predicted_price")
    return scored.select(
        *RECORD_KEY,
        "split",
        *SEGMENT_KEY,
        "price",
        area,
        "loc_type_encoded",
        predicted_price,
    )
