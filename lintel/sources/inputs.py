"""Input table readers. Each table is a Parquet file or folder named ``<table>.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.schemas import INPUT_SCHEMAS
from lintel.sources import files

BATCH_BYTES_SETTING = "spark.lintel.stream.batchBytes"
BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def fingerprint_inputs(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a combined fingerprint of the given tables, which jobs use to detect stale output."""
    return "-".join(
        files.fingerprint(spark, table_path(data_dir, name)) for name in names
    )


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that cap micro-batch size and prevent old files from being skipped."""
    return {
        "maxBytesPerTrigger": spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)),
        "maxFileAge": "36500d",
    }


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**file_stream_options(spark))
    # The file source requires a folder or a glob, so convert a single-file path to a glob.
    return reader.parquet(
        path if files.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, processing each Parquet file once."""
    return stream_parquet(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])
