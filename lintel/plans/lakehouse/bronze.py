"""Bronze layer: raw scraped records as strings, unioned by column name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions import csv
from lintel.functions.basics import nested_literal, digest
from lintel.operators.frames import (
    materialise,
    with_size_stats,
    repartition_for_parallelism,
    with_columns_once,
)
from lintel.operators.joins import null_safe_join
from lintel.schemas import RAW_FIELDS
from lintel.sources.landing import landing_path, read_landing
from lintel.sources.warehouse import Warehouse

BRONZE_TABLE = "bronze_properties"
REJECTED_FILES_TABLE = "refused_files"

# Header aliases for each field, in order of precedence. Matching is case-insensitive.
PLAIN_HEADERS = {field: (field,) for field in RAW_FIELDS}
PORTAL_HEADERS = {
    "title": ("title",),
    "price": ("price", "price (egp)"),
    "area": ("area", "area (sqm)"),
    "location": ("location", "full address"),
    "bedrooms": ("bedrooms", "beds"),
    "bathrooms": ("bathrooms", "baths"),
    "property_type": ("property_type", "type"),
}


def _is_csv() -> Column:
    return F.col("file_name").endswith(".csv")


def _with_parsed_csv(files: DataFrame) -> DataFrame:
    """Add each CSV file's ``header`` names and ``body`` records; both are null if it has no header line."""
    files_with_lines = with_columns_once(
        files, lines=F.when(_is_csv(), csv.records("content"))
    )
    header = F.get("lines", 0)
    body = F.when(header.isNotNull(), F.slice("lines", 2, F.size("lines")))
    return files_with_lines.withColumns(
        {"header": csv.parse_header(header), "body": body}
    ).drop("lines")


def parse_file_records(
    files: DataFrame,
    header_aliases: Mapping[str, Sequence[str]] = PLAIN_HEADERS,
    keep: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Parse CSV files into one row per data record, resolving columns from each file's own header.

    Values remain untrimmed strings. A field is null if the file lacks its column, the record is too short or the
    cell is empty. ``keep`` lists the file-level columns to pass through, and may include ``record_no``, the
    record's 1-based position in its file.
    """
    alias_arrays = nested_literal(
        [[name.lower() for name in aliases] for aliases in header_aliases.values()],
        "array<array<string>>",
    )

    def find_column_position(aliases: Column) -> Column:
        matched_positions = F.filter(
            F.transform(aliases, lambda name: F.array_position("header", name)),
            lambda pos: pos > 0,
        )
        return F.get(matched_positions, 0).cast("int")

    values = F.transform(
        "positions", lambda pos: csv.parse_cell(F.try_element_at("cells", pos))
    )
    return (
        _with_parsed_csv(files.filter(_is_csv()))
        .withColumn("positions", F.transform(alias_arrays, find_column_position))
        .select("*", F.posexplode_outer("body").alias("index", "record"))
        .withColumn("record_no", F.col("records_before") + F.col("index") + 1)
        .select(*keep, "positions", "record")
        .filter(F.col("record").isNotNull())
        .transform(with_columns_once, cells=csv.cells(F.col("record")))
        .withColumn("values", values)
        .select(
            *keep,
            *(
                F.col("values")[index].alias(field)
                for index, field in enumerate(header_aliases)
            ),
        )
    )


def refused_files(files: DataFrame) -> DataFrame:
    """Return the rejected non-CSV files, such as spreadsheets, which would yield corrupt records if parsed as CSV."""
    return files.filter(~_is_csv()).select(
        "file_id", "source", "file_name", "landed_at"
    )


def load_bronze(
    landing_dir: str,
    warehouse: Warehouse,
    header_aliases: Mapping[str, Sequence[str]] = PLAIN_HEADERS,
    keep: Sequence[str] = ("file_id",),
    **metadata: str,
) -> DataFrame:
    """Overwrite the bronze table with the records in a landing directory, and record the rejected files."""
    rejected_files = refused_files(
        read_landing(
            warehouse.spark, landing_dir, ending=r"(?<!\.csv)", include_empty=True
        )
    )
    warehouse.table(REJECTED_FILES_TABLE).overwrite(rejected_files)
    records = parse_file_records(
        repartition_for_parallelism(read_landing(warehouse.spark, landing_dir)),
        header_aliases,
        keep,
    )
    schema = ", ".join(
        [
            *(f"{name} {dict(records.dtypes)[name]}" for name in keep),
            *(f"{field} string" for field in header_aliases),
        ]
    )
    return warehouse.table(BRONZE_TABLE, schema=schema).overwrite(records, **metadata)


def check_files(files: DataFrame) -> DataFrame:
    """Report each file's format status, missing columns, record counts, and the earlier file it duplicates, if any."""
    missing_columns = F.when(
        F.col("header").isNotNull(),
        F.array_except(nested_literal(RAW_FIELDS, "array<string>"), "header"),
    )
    status = (
        F.when(~_is_csv(), "not_csv")
        .when(F.col("header").isNull(), "empty")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .otherwise("ok")
    )
    ragged_records = F.filter(
        "body", lambda record: F.size(csv.cells(record)) != F.size("header")
    )

    chunk_stats = _with_parsed_csv(files).select(
        "file_id",
        digest("file_name", "content").alias("part"),
        status.alias("status"),
        missing_columns.alias("missing"),
        F.array_size("body").alias("records"),
        F.array_size(ragged_records).alias("ragged"),
        "records_before",
    )
    file_stats = materialise(
        chunk_stats.groupBy("file_id", "status", "missing").agg(
            digest(
                F.sort_array(F.collect_list(F.struct("records_before", "part")))
            ).alias("delivery"),
            F.sum("records").alias("records"),
            F.sum("ragged").alias("ragged"),
        )
    )
    originals = file_stats.groupBy("delivery").agg(
        F.min("file_id").alias("original"), F.count("*").alias("deliveries")
    )
    return null_safe_join(
        file_stats, with_size_stats(originals.filter("deliveries > 1")), ["delivery"]
    ).select(
        "file_id",
        "status",
        "missing",
        "records",
        "ragged",
        F.nullif("original", "file_id").alias("copy_of"),
    )


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze table with the six listing fields of every landed CSV file, unioned by column name."""
    return load_bronze(landing_path(spark, data_dir), Warehouse.of(spark))


def bronze_load_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bronze table, mapping portal-specific headers so that rooms, prices and addresses are retained."""
    return load_bronze(
        landing_path(spark, data_dir),
        Warehouse.of(spark),
        PORTAL_HEADERS,
        keep=("file_id", "source"),
    )


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file's format and header, and detect duplicate deliveries."""
    report = check_files(
        repartition_for_parallelism(
            read_landing(spark, landing_path(spark, data_dir), include_empty=True)
        )
    )
    return Warehouse.of(spark).table("landing_file_check").overwrite(report)
