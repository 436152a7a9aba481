"""Read and write directories of Zstandard-compressed WARC files on any file system that Spark supports."""

from __future__ import annotations

import io
import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.llm import warc_format
from lintel.llm.batches import iter_slices
from lintel.llm.corpus import materialize_for_join, quoted
from lintel.operators.joins import null_safe_join
from lintel.session import run_concurrently
from lintel.sources import files

ARCHIVE_BYTES = 32 * 2**20
BATCH_BYTES = 4 * 2**20
MIN_REVISIT_BYTES = 100
SUFFIX = ".warc.zst"
RENAMES_PER_PAGE = 1024

PAGE_ID_HEADER = "Lintel-Page-ID"
LINK_HEADERS = ("warc-type", "warc-record-id", "warc-refers-to")
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The WARC standard's profile URI for a revisit with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "path string, offset bigint, headers map<string,string>, http_headers string, payload binary, error string"


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = warc_format.MAX_RECORD_BYTES,
    stream_from_bytes: int = 2 * ARCHIVE_BYTES,
) -> DataFrame:
    """Read WARC files recursively, one row per record: ``path, offset, headers, http_headers, payload, error``.

    A record that has a bad checksum, header, length or digest, or exceeds ``max_record_bytes``, produces a row with
    an ``error`` and no content. So does a framing error. Empty files and directories produce no rows. Files are read
    in parallel: Spark loads small files whole, while files of at least ``stream_from_bytes`` are streamed through
    Arrow's file systems so that a task holds only a few records in memory.
    """
    files_df = files.read_binary_files(spark, path)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    is_large = F.col("length") >= stream_from_bytes
    large_files = files_df.filter(is_large).select("path", F.lit(None))
    archives = files_df.filter(~is_large).select("path", "content").union(large_files)
    return archives.mapInArrow(
        partial(
            _read_record_batches, schema=to_arrow_schema(schema), limit=max_record_bytes
        ),
        schema,
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it refers to, or with nulls if that response is missing.

    Only the ``LINK_HEADERS`` headers are required. All rows and columns are preserved, and only revisits change. If
    responses share a record id, the one with the smallest values is used. Skewed join keys are split across tasks.
    """
    record_type, record_id, refers_to = (
        F.col("headers")[name] for name in LINK_HEADERS
    )
    responses = records.filter(record_type == "response").groupBy(
        record_id.alias("response")
    )
    originals = responses.agg(F.min(F.struct(*map(quoted, columns))).alias("original"))
    revisits = records.filter(record_type == "revisit").select(
        F.struct("*").alias("row"), refers_to.alias("response")
    )
    resolved_columns = (
        F.col("original" if name in columns else "row")[name].alias(name)
        for name in records.columns
    )
    return records.filter(~record_type.eqNullSafe("revisit")).union(
        null_safe_join(revisits, originals, ["response"]).select(*resolved_columns)
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new folder, with about ``archive_bytes`` of records per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response and
    the others become revisits of it. A page without an id is always a response, and duplicate rows are not dropped.
    Null html becomes an empty payload, a missing URL becomes ``about:blank``, and other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    pages = pages.withColumn("length", F.octet_length("payload"))
    by_digest = pages.filter(F.col("length") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    ).filter("original < last")
    records = pages.join(
        materialize_for_join(originals.drop("last")), "digest", "left"
    ).selectExpr(
        "page_id",
        "CAST(url AS binary) AS url",
        "digest",
        "length",
        "if(original < page_id, original, NULL) AS original",
        "if(original < page_id, X'', payload) AS payload",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives = records.mapInArrow(
        partial(_build_archives, date=date, archive_bytes=archive_bytes),
        "archive binary",
    )
    _write_files(archives, folder)


def _write_files(archives: DataFrame, folder: str) -> None:
    """Write each archive to its own file using Spark's text sink, which commits only one attempt per task.

    The sink writes bytes unchanged but appends a line separator, so the separator is set to a skippable frame.
    """
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        folder,
        compression="none",
        lineSep=warc_format.EMPTY_SKIPPABLE_FRAME.decode("ascii"),
    )
    spark = archives.sparkSession
    for paths in batched(_list_text_files(spark, folder), RENAMES_PER_PAGE):
        run_concurrently(
            spark,
            lambda path: files.move_into_place(
                spark, path, path.removesuffix(".txt") + SUFFIX
            ),
            paths,
        )


def _list_text_files(spark: SparkSession, folder: str) -> Iterator[str]:
    root = files.hadoop_path(spark, folder)
    listing = files.get_file_system(spark, root).listStatusIterator(root)
    while listing.hasNext():
        if (path := listing.next().getPath().toString()).endswith(".txt"):
            yield path


def _batch_by_size(
    items: Iterable, size_of: Callable[..., int], size: int
) -> Iterator[list]:
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_of(item)
        if batch_size >= size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _build_archives(
    pages: Iterator[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        page
        for batch in pages
        for row_slice in iter_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for records in _batch_by_size(
        (_format_page_record(date, **page) for page in rows), len, archive_bytes
    ):
        yield pa.record_batch({"archive": [warc_format.compress_archive(records)]})


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Derive the record id from the page, so that a revisit can reference a response written by another task."""
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')).urn}>"


def _format_page_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    digest: str,
    length: int,
    original: int | None,
    payload: bytes,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page_id,
    }
    if original is not None:
        response_id = _make_record_id(original, digest)
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": response_id,
        }
    return warc_format.format_record(headers, HTTP_HEADER_TEMPLATE % length + payload)


def _open_archive(path: str, content: bytes | None) -> io.BufferedIOBase:
    if content is not None:
        return io.BytesIO(content)
    file_system, file_path = FileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(file_system.open_input_file(file_path), BATCH_BYTES)


def _read_record_batches(
    archives: Iterator[pa.RecordBatch], schema: pa.Schema, limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in archives:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            with _open_archive(path, content.as_py()) as stream:
                records = warc_format.read_archive(stream, limit)
                for chunk in _batch_by_size(
                    records,
                    lambda record: 512 + len(record.payload or b""),
                    BATCH_BYTES,
                ):
                    yield pa.record_batch(
                        [[path] * len(chunk), *map(list, zip(*chunk, strict=True))],
                        schema=schema,
                    )
