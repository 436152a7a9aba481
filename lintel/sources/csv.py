"""CSV I/O: read a small number of large listing files and export tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.operators.frames import union_by_name
from lintel.sources.warehouse import Versions

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task per file), so cap the size of exported files.
RECORDS_PER_FILE = 2_000_000


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read CSV files with the same header. Without a schema, all columns are strings."""
    return spark.read.options(**CSV_DIALECT, multiLine=True).csv(path, schema=schema)


def union_sources(
    source_dfs: Iterable[DataFrame], column_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Union sources with different schemas, casting all output columns to string.

    ``column_aliases`` maps each output field to its candidate source columns in priority order. Matching is
    case-insensitive, and missing fields are null.
    """

    def align_schema(df: DataFrame) -> DataFrame:
        index_by_name = {
            name.lower(): index for index, name in reversed(list(enumerate(df.columns)))
        }
        positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
        columns = []
        for field, aliases in column_aliases.items():
            matches = [
                f"_{index_by_name[name.lower()]}"
                for name in aliases
                if name.lower() in index_by_name
            ]
            columns.append(
                (F.col(matches[0]) if matches else F.lit(None))
                .cast("string")
                .alias(field)
            )
        return positional_df.select(columns)

    return union_by_name(map(align_schema, source_dfs))


class CsvExport:
    """A versioned CSV export for downstream teams. Each export atomically replaces the previous one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def write(self, df: DataFrame) -> str:
        """Export the DataFrame and return the output folder."""
        previous = self.versions.latest()
        load_id = self.versions.new_load()
        folder = self.versions.folder(load_id)
        df.write.options(**CSV_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE).csv(folder)
        self.versions.publish(
            {"load": load_id, "schema": df.schema.jsonValue()}, previous
        )
        return folder

    def folder(self) -> str:
        return self.versions.folder(self.versions.current()["load"])

    def read(self) -> DataFrame:
        """Read the current export with its original schema. CSV can't distinguish empty strings from nulls."""
        manifest = self.versions.current()
        return read_csv(
            self.spark,
            self.versions.folder(manifest["load"]),
            StructType.fromJson(manifest["schema"]),
        )
