"""Helpers for joining per-key lookup data onto large DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.operators.frames import is_small, with_size_stats
from lintel.session import set_conf_if_unset

ROWS_PER_SALT = 500
MAX_SALTS = 4096
MAX_BROADCAST_ROWS = 100_000


def avoid_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a materialised DataFrame if it has too many rows to broadcast.

    Spark chooses broadcast joins by file size. A few megabytes of Parquet can hold millions of id rows, and
    their hash table, which is built on the driver, is then a hundred times as large.
    """
    return df.hint("merge") if df.count() > MAX_BROADCAST_ROWS else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``.

    No broadcast is forced: Spark broadcasts ``right`` if it is small enough. Otherwise both sides are
    shuffled, and adaptive query execution splits skewed keys across tasks. That only works if neither side
    is already partitioned by the join key, which the null-safe comparison guarantees.
    """
    set_conf_if_unset(left.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin")
    key_aliases = {key: f"_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_back(subset_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Join a subset of rows back to its large source table. If the subset is small, the table isn't shuffled."""
    return null_safe_join(
        (
            subset_df
            if is_small(source_df)
            else avoid_broadcast_if_large(with_size_stats(subset_df))
        ),
        source_df,
        [key],
        "inner",
    )


def with_lookup_value(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str, default: Column
) -> DataFrame:
    """Add ``output_col`` by looking up ``key`` in a two-column (key, value) table, falling back to ``default``."""
    joined = df.join(lookup_df.toDF("_key", "_value"), key == F.col("_key"), "left")
    return joined.withColumn(output_col, F.coalesce("_value", default)).drop(
        "_key", "_value"
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: str, left_id: Column
) -> DataFrame:
    """Salt an inner join whose output is far larger than its input, which adaptive query execution can't detect.

    Both sides must have the ``size`` column, holding the row count per key. For a large key, left rows are salted
    by their id and right rows are replicated for every salt value, which spreads the output across many tasks.
    """
    n_salts = F.least(F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(MAX_SALTS))
    salted_left = left.withColumn("_lane", F.pmod(F.xxhash64(left_id), n_salts))
    replicated_right = right.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop(size)
    # An explicit partition count stops Spark from coalescing the salted partitions because of their small input.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "_lane"]
    return (
        salted_left.repartition(n_partitions, *salted_keys)
        .join(replicated_right.repartition(n_partitions, *salted_keys), salted_keys)
        .drop("_lane")
    )
