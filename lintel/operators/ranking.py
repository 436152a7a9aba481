"""Top-k selection and row numbering without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.operators.frames import is_small, materialise
from lintel.operators.joins import null_safe_join


def top(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows in the given order, with a 1-based ``rank`` as the first column."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[Column | str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For k up to 1000, Spark limits each group to k rows per task before the shuffle, so a skewed group
    costs no more than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_range_slice(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``slice``, which is non-decreasing in the sort order."""
    return materialise(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def with_row_number(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add each row's 1-based ``position`` in its group. Large inputs are range-partitioned and numbered in parallel."""
    if is_small(df):
        return df.withColumn(
            "position",
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(order_by))
            .cast("bigint"),
        )
    sliced_df = with_range_slice(df, *keys, order_by)
    rows_before = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("slice")
    ) - F.col("count")
    offsets = (
        sliced_df.groupBy(*keys, "slice")
        .count()
        .select(*keys, "slice", rows_before.alias("_before"))
    )
    position = F.col("_before") + F.row_number().over(
        Window.partitionBy(*keys, "slice").orderBy(order_by)
    )
    return null_safe_join(sliced_df, offsets, [*keys, "slice"]).select(
        *df.columns, position.alias("position")
    )
