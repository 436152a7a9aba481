from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lintel.operators.frames import SMALL_BYTES_SETTING
from lintel.schemas import INPUT_SCHEMAS
from lintel.session import CHECKPOINT_SETTING, build_session
from lintel.sources.warehouse import WAREHOUSE_SETTING, Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import add_rows, copy_tables, settings

# Tests run many short queries, which are fastest with only the C1 JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # Jobs must run without the package installed on executors, so keep its directory off their path.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("scratch")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(samples, tmp_path_factory) -> str:
    """Create a data directory with the smallest sample tables plus the edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_tables(samples / "sf0.001", tables_dir, *INPUT_SCHEMAS)
    for table, rows in EDGE_CASE_ROWS.items():
        add_rows(tables_dir, table, rows)
    return str(tables_dir)


@pytest.fixture
def data_dir(tables, tmp_path) -> str:
    """Create a data directory seeded with only the lookup tables."""
    copy_tables(
        tables,
        tmp_path / "data",
        "place_aliases",
        "places",
        "compounds",
        "question_terms",
        "unit_rates",
    )
    return str(tmp_path / "data")


@pytest.fixture
def warehouse(spark, tmp_path) -> Iterator[Warehouse]:
    """Provide an empty warehouse shared by all jobs in the test."""
    with settings(spark, {WAREHOUSE_SETTING: tmp_path / "warehouse"}):
        yield Warehouse.of(spark)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-input query plans by disabling size-based broadcast and single-task optimizations."""
    with settings(
        spark, {SMALL_BYTES_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
