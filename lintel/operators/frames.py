"""DataFrame utilities for truncating lineage, estimating sizes and tuning parallelism."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.session import new_step_folder
from lintel.sources import files

# Maximum size of a DataFrame that may be broadcast or ranked in a single task. Just under Spark's broadcast threshold.
SMALL_BYTES_SETTING = "spark.lintel.smallBytes"
SMALL_BYTES = 8 * 2**20

# By default Spark reads files in splits between these two sizes.
MIN_SPLIT_BYTES = 4 * 2**20
MAX_SPLIT_BYTES = 128 * 2**20
MIN_BYTES_PER_TASK = 128 * 2**10
MAX_SKETCHES = 16_384


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch folder and read it back.

    The result survives executor loss, has no lineage to recompute, and has accurate size statistics.
    """
    folder = new_step_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, as shown by ``explain("cost")``."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's size, estimated from its source files, is small enough for a single task."""
    return _estimate_size_bytes(rows) <= int(
        rows.sparkSession.conf.get(SMALL_BYTES_SETTING, str(SMALL_BYTES))
    )


def with_size_stats(aggregate_df: DataFrame) -> DataFrame:
    """Materialise an aggregate before joining it to a large table, unless it is already known to be small.

    Spark estimates an aggregate's size from its input, so it would shuffle the large table even if the
    aggregate is tiny. Once materialised, its actual size determines whether the join broadcasts or shuffles.
    """
    return aggregate_df if is_small(aggregate_df) else materialise(aggregate_df)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table by its first column (the id) if scanning it would leave many cores idle.

    Each Parquet row group is read by a single task, so this helps tables with few row groups before expensive
    per-row work. Larger tables are returned unchanged.
    """
    spark = df.sparkSession
    size_bytes = _estimate_size_bytes(df)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_cores, math.ceil(size_bytes / MIN_BYTES_PER_TASK))
    if n_partitions <= 1 or size_bytes >= n_cores * MAX_SPLIT_BYTES:
        return df
    paths = [unquote(path) for path in df.inputFiles()]
    min_splits = n_partitions * 3 / 4
    if len(paths) >= min_splits:
        return df
    n_splits = sum(
        files.count_row_groups(spark, path) if path.endswith(".parquet") else 1
        for path in paths
    )
    return (
        df
        if min(n_splits, size_bytes / MIN_SPLIT_BYTES) >= min_splits
        else df.repartition(n_partitions, df.columns[0])
    )


def limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count, because each partition builds a sketch per group and a single task merges them all."""
    return rows.coalesce(MAX_SKETCHES)


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a way that stops predicate pushdown from evaluating them twice."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. The result has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_if_at_most(rows: DataFrame, limit: int) -> list | None:
    """Collect the rows, or return ``None`` if there are more than ``limit``. Fetches at most ``limit + 1`` rows."""
    collected = rows.limit(limit + 1).collect()
    return collected if len(collected) <= limit else None
