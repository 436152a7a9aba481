"""Corpus table schemas and DataFrame helpers shared by all operators."""

from __future__ import annotations

import os
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.frames import is_small, repartition_for_parallelism
from lintel.session import new_step_folder
from lintel.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
NUM_FOLDS = 5
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return repartition_for_parallelism(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def add_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it only once. Columns with the same name are replaced."""
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def add_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    return add_struct_fields(df, F.struct(value.alias(name)))


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet (in the shared scratch folder by default), free its shuffle files and read it back."""
    spark = df.sparkSession
    folder = folder or new_step_folder(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and broadcast it if its files are small, so the join avoids shuffling document text."""
    materialized = materialize(df)
    return F.broadcast(materialized) if is_small(materialized) else materialized


def with_deterministic_order(df: DataFrame) -> DataFrame:
    """Sort partitions after a shuffle so retried tasks see the same row order. File scans are already deterministic."""
    is_shuffled = re.search(
        r"\bExchange\b", df._jdf.queryExecution().executedPlan().toString()
    )
    return df.sortWithinPartitions(*df.columns) if is_shuffled else df


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % NUM_FOLDS == 0


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for up to ``max_documents`` non-holdout documents, sampled by id hash.

    Documents with null or conflicting labels are excluded. Texts are deduplicated so that a model does not overfit
    to one that is heavily duplicated.
    """
    consistent_labels = (
        labels.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(
            F.min(F.col(label_col) != 0).alias("label"),
            F.max(F.col(label_col) != 0).alias("highest"),
        )
        .filter("label = highest")
    )
    # Downsample first so that each task does not send a full top-N to the single task that applies the limit.
    downsampled = consistent_labels.filter(
        F.xxhash64("doc_id") / 2.0**64 + 0.5
        <= 2 * max_documents / max(consistent_labels.count(), 1)
    )
    sampled_labels = downsampled.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    unique_documents = texts.groupBy("doc_id", "label").agg(
        F.max(sanitize_text("text")).alias("text")
    )
    return unique_documents.groupBy("text", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
