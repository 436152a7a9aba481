"""Readers for the landing folder, where scrapers write their output files.

Each scraper has a subfolder named after its portal. Files are named ``<file_id>@<landed at>@<name>``, e.g.
``17@20250131T081500@cardsite_4.csv``, so that a redelivery under the same name is a separate file.
Plain file names are also accepted: ``file_id`` is then a hash of the path and ``landed_at`` is the modification time.

Each file has its own header, so files are read as rows of raw text. A small file becomes one row. A large file is
streamed into parts split on record boundaries, each with a copy of the header, so no task holds it all in memory.
Listing millions of small files is slow, so they may also be compacted into a Parquet table with one row per file;
paths ending in ``.parquet`` are read that way.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.csv import RECORD
from lintel.operators.frames import create_local_dataframe
from lintel.schemas import INPUT_SCHEMAS
from lintel.sources import files
from lintel.sources.inputs import file_stream_options, stream_parquet, table_path

PART_BYTES_SETTING = "spark.lintel.landing.partBytes"
PART_BYTES = 16 * 2**20
LANDED_AT_FORMAT = "yyyyMMdd'T'HHmmss"
_LANDED_FILE_PATTERN = r"^(?:([0-9]{1,19})@([0-9]{8}T[0-9]{6})@)?(.*)"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_PART_SCHEMA = (
    "path string, modificationTime timestamp, content binary, records_before bigint"
)
_ZERO_OFFSET_EXPR = "0L AS records_before"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def landing_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the ``landing`` folder, falling back to the compacted ``landing_files`` table."""
    folder = f"{str(data_dir).rstrip('/')}/landing"
    return (
        folder
        if files.is_folder(spark, folder)
        else table_path(data_dir, "landing_files")
    )


def _parse_landing_metadata(files_df: DataFrame) -> DataFrame:
    basename = F.substring_index("path", "/", -1)
    file_id, timestamp, file_name = (
        F.regexp_extract(basename, _LANDED_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")
    )
    return files_df.select(
        F.coalesce(file_id.try_cast("bigint"), F.xxhash64("path")).alias("file_id"),
        F.substring_index(F.substring_index("path", "/", -2), "/", 1).alias("source"),
        file_name.alias("file_name"),
        F.when(timestamp != "", F.to_timestamp_ntz(timestamp, F.lit(LANDED_AT_FORMAT)))
        .otherwise(modified_at)
        .alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
        "records_before",
    )


def _iter_record_chunks(stream: io.TextIOBase, size: int) -> Iterator[list[str]]:
    """Yield chunks of complete CSV records. Quoted fields must be shorter than the ``size``-character lookahead."""
    buffer = stream.read(size)
    while lookahead := stream.read(size):
        boundary = len(buffer)
        buffer = buffer + lookahead
        records = []
        position = 0
        for record in re.finditer(RECORD, buffer):
            if record.end() > boundary:
                break
            records.append(record[0])
            position = record.end()
        yield records
        buffer = buffer[position:]
    yield re.findall(RECORD, buffer)


def _iter_file_parts(path: str, size: int) -> Iterator[tuple[str, int]]:
    """Yield each part's text and the number of preceding data records. Always yields at least one part."""
    header, record_offset = [], 0
    if path.endswith(".csv"):
        fs, fs_path = FileSystem.from_uri(
            quote(path, safe=":/@").replace("s3a://", "s3://", 1)
        )
        with io.TextIOWrapper(
            fs.open_input_file(fs_path), "utf-8-sig", "replace", newline=""
        ) as stream:
            for records in _iter_record_chunks(stream, size):
                header, records = (
                    (header, records) if header else (records[:1], records[1:])
                )
                if records:
                    yield "\r\n".join(header + records), record_offset
                    record_offset += len(records)
    if not record_offset:
        yield "".join(header), 0


def _split_file_batches(
    listed: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in listed:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            for text, record_offset in _iter_file_parts(path, size):
                part = batch.slice(row_index, 1).append_column(
                    "content", pa.array([text.encode()])
                )
                yield part.append_column("records_before", pa.array([record_offset]))


def _read_contents(files_df: DataFrame) -> DataFrame:
    part_bytes = int(
        files_df.sparkSession.conf.get(PART_BYTES_SETTING, str(PART_BYTES))
    )
    small_files_df = files_df.filter(f"length <= {part_bytes}").selectExpr(
        "path", "modificationTime", "content", _ZERO_OFFSET_EXPR
    )
    large_files_df = files_df.filter(f"length > {part_bytes}").select(
        "path", "modificationTime"
    )
    return small_files_df.union(
        large_files_df.mapInArrow(
            partial(_split_file_batches, size=part_bytes), _PART_SCHEMA
        )
    )


def _list_empty_files(files_df: DataFrame, names: str) -> DataFrame:
    """Build rows for zero-byte files, which Spark includes in its file listing but omits from the scan."""
    paths = (
        unquote(uri).replace(":///", ":/", 1)
        for uri in files_df.inputFiles()
        if re.search(names, uri)
    )
    paths_df = create_local_dataframe(files_df.sparkSession, zip(paths), "path string")
    return paths_df.join(files_df, "path", "left_anti").selectExpr(
        "path", _ZERO_OFFSET_EXPR
    )


def read_landing(
    spark: SparkSession, path: str, ending: str = "", include_empty: bool = False
) -> DataFrame:
    """Return ``file_id, source, file_name, landed_at, content, records_before`` for each landing file part.

    ``records_before`` is 0 only for a file's first part. ``ending`` is a regex matched against the end of the file
    name. When reading a folder, zero-byte files are skipped unless ``include_empty`` is set, which adds a join.
    """
    name_pattern = f"{ending}$"
    if path.endswith(".parquet"):
        compacted_df = spark.read.schema(INPUT_SCHEMAS["landing_files"]).parquet(path)
        return compacted_df.filter(F.col("file_name").rlike(name_pattern)).selectExpr(
            "*", _ZERO_OFFSET_EXPR
        )
    files_df = files.read_binary_files(spark, path).filter(
        F.col("path").rlike(name_pattern)
    )
    parts_df = _read_contents(files_df)
    if include_empty:
        parts_df = parts_df.unionByName(
            _list_empty_files(files_df, name_pattern), allowMissingColumns=True
        )
    return _parse_landing_metadata(parts_df)


def stream_landing(spark: SparkSession, path: str) -> DataFrame:
    """Stream the same rows as :func:`read_landing`, processing each file once."""
    if path.endswith(".parquet"):
        return stream_parquet(spark, path, INPUT_SCHEMAS["landing_files"]).selectExpr(
            "*", _ZERO_OFFSET_EXPR
        )
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return _parse_landing_metadata(
        _read_contents(reader.options(**file_stream_options(spark)).load(path))
    )
