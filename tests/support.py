"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lintel.plans.lakehouse.sql import SILVER
from lintel.schemas import INPUT_SCHEMAS, RAW_FIELDS
from lintel.sources.warehouse import BatchLog, Versions

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def add_rows(
    data_dir: Path | str, table: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Append rows to an input table as a new Parquet part file."""
    columns = (column.split() for column in INPUT_SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_table_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def copy_tables(source_dir: Path | str, target_dir: Path | str, *tables: str) -> None:
    for table in tables:
        add_rows(target_dir, table, read_table_rows(source_dir, table))


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_silver_listings(
    bronze_rows: Iterable[Sequence], query: str, data_dir: Path | str
) -> list[tuple]:
    """Build a silver ``listings`` table in DuckDB from six-field bronze rows and run ``query`` against it."""
    schema = pa.schema((field, pa.string()) for field in RAW_FIELDS)
    records = [dict(zip(RAW_FIELDS, row, strict=True)) for row in bronze_rows]
    with duckdb.connect() as connection:
        connection.register("raw_listings", pa.Table.from_pylist(records, schema))
        connection.register(
            "place_aliases",
            pa.Table.from_pylist(read_table_rows(data_dir, "place_aliases")),
        )
        connection.execute(
            f"CREATE TABLE listings AS SELECT row_number() OVER () AS listing_id, * FROM ({SILVER})"
        )
        return connection.sql(query).fetchall()


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles use a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _duckdb_type(dtype: str) -> str:
    if dtype.startswith("array<"):
        return _duckdb_type(dtype[len("array<") : -1]) + "[]"
    return _DUCKDB_TYPES.get(dtype, dtype.upper())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the DataFrame's column names, types and rows match the result of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = list(zip(expected.columns, map(str, expected.types), strict=True))
        assert [
            (name, _duckdb_type(dtype)) for name, dtype in actual.dtypes
        ] == columns, f"{actual.dtypes} != {columns}"
        assert_rows(actual, expected.fetchall())


def index_rows_by(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that its values are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def get_shuffle_row_counts(df: DataFrame, *columns: str) -> list[int]:
    """Return the row count written by each shuffle that includes all ``columns``. Collect ``df`` before calling."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        while node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange" and set(columns) <= set(
            node.schema().fieldNames()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing and publishing a version or batch of ``table``, and expect the block to raise.

    The first ``after`` publishes of the table are allowed to succeed.
    """
    publish_counter = count()

    def patch_publish(store_cls: type):
        def publish_or_fail(store, *args, original_publish=store_cls.publish) -> None:
            if store.path.endswith(f"/{table}") and next(publish_counter) >= after:
                raise SimulatedJobFailure("stopped on purpose")
            original_publish(store, *args)

        return mock.patch.object(store_cls, "publish", publish_or_fail)

    with patch_publish(Versions), patch_publish(BatchLog), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
