"""Runs of consecutive equal values within ordered groups (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.operators.frames import materialise
from lintel.operators.joins import null_safe_join
from lintel.operators.ranking import with_range_slice

MAX_ROWS_PER_WINDOW = 100_000


def find_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    value_col: str,
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Return one row per run of equal, non-null values, ordering each group by ``time_col`` then ``tie_break_col``.

    The output has the keys, a 1-based ``run_no``, the value, ``previous_value``, ``run_start``, ``next_start`` (null
    for the last run) and ``run_rows``. Duplicate rows are counted once. Groups larger than ``max_rows_per_window``
    are range-partitioned into slices.
    """
    df = materialise(df.select(*keys, time_col, tie_break_col, value_col))
    skewed_keys = materialise(
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_rows_per_window)
        .drop("count")
    )
    # Repartition by key so that deduplication and the window functions share one shuffle.
    unskewed_df = (
        null_safe_join(df, skewed_keys, keys, "left_anti").repartition(*keys).distinct()
    )
    run_starts = _find_run_starts(unskewed_df, keys, time_col, tie_break_col, value_col)
    if not skewed_keys.isEmpty():
        sliced_df = with_range_slice(
            null_safe_join(df, skewed_keys, keys, "left_semi").distinct(),
            *keys,
            time_col,
            tie_break_col,
        )
        run_starts = run_starts.unionByName(
            _find_run_starts_sliced(sliced_df, keys, time_col, tie_break_col, value_col)
        )
    return run_starts.select(
        *keys,
        F.col("run_no").cast("int"),
        value_col,
        "previous_value",
        F.col("start.time").alias("run_start"),
        F.col("next.time").alias("next_start"),
        (
            F.coalesce("next.position", F.col("group_rows") + 1)
            - F.col("start.position")
        ).alias("run_rows"),
    )


def _filter_value_changes(
    df: DataFrame,
    partition_keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    value_col: str,
) -> DataFrame:
    """Keep the first row of each window partition and every row whose value differs from the previous row's."""
    window = Window.partitionBy(*partition_keys).orderBy(time_col, tie_break_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(window).cast("bigint")
    return df.select(
        *partition_keys,
        value_col,
        F.lag(value_col).over(window).alias("previous_value"),
        F.struct(position.alias("position"), F.col(time_col).alias("time")).alias(
            "start"
        ),
        F.count("*").over(full_window).alias("part_rows"),
    ).filter(~F.col(value_col).eqNullSafe(F.col("previous_value")))


def _find_run_starts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    value_col: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start.position")
    return (
        _filter_value_changes(df, keys, time_col, tie_break_col, value_col)
        .withColumns(
            {
                "run_no": F.row_number().over(window),
                "next": F.lead("start").over(window),
            }
        )
        .withColumnRenamed("part_rows", "group_rows")
    )


def _find_run_starts_sliced(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    value_col: str,
) -> DataFrame:
    """Find runs within each slice, then merge them across slice boundaries using one summary row per slice."""
    partition_keys = [*keys, "slice"]
    changes = materialise(
        _filter_value_changes(df, partition_keys, time_col, tie_break_col, value_col)
    )

    def add_slice_offset(start_col: str) -> Column:
        position = F.col(f"{start_col}.position") + F.col("rows_before")
        return F.when(
            F.col(start_col).isNotNull(),
            F.col(start_col).withField("position", position),
        )

    slice_window = Window.partitionBy(*keys).orderBy("slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    following_slices = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_run = ~F.col("first_value").eqNullSafe(F.col("value_before"))
    slice_summaries = (
        changes.groupBy(*partition_keys, "part_rows")
        .agg(
            F.min_by(value_col, "start").alias("first_value"),
            F.max_by(value_col, "start").alias("last_value"),
            F.min("start").alias("first_row"),
            F.min(F.when(F.col("start.position") > 1, F.col("start"))).alias(
                "first_change"
            ),
            (F.count("*") - 1).alias("inner_changes"),
        )
        .withColumns(
            {
                "value_before": F.lag("last_value").over(slice_window),
                "rows_before": F.coalesce(
                    F.sum("part_rows").over(preceding_slices), F.lit(0)
                ),
                "group_rows": F.sum("part_rows").over(Window.partitionBy(*keys)),
            }
        )
        .withColumn(
            "first_start",
            F.when(starts_new_run, add_slice_offset("first_row")).otherwise(
                add_slice_offset("first_change")
            ),
        )
        .select(
            *partition_keys,
            "value_before",
            "rows_before",
            "group_rows",
            F.sum(F.col("inner_changes") + starts_new_run.cast("int"))
            .over(preceding_slices)
            .alias("runs_before"),
            F.min("first_start").over(following_slices).alias("later_start"),
        )
    )

    window = Window.partitionBy(*partition_keys).orderBy("start.position")
    return (
        null_safe_join(changes, slice_summaries, partition_keys, "inner")
        .withColumns(
            {
                "previous_value": F.coalesce("previous_value", "value_before"),
                "start": add_slice_offset("start"),
            }
        )
        .filter(~F.col(value_col).eqNullSafe(F.col("previous_value")))
        .select(
            *keys,
            value_col,
            "previous_value",
            "start",
            "group_rows",
            (F.coalesce("runs_before", F.lit(0)) + F.row_number().over(window)).alias(
                "run_no"
            ),
            F.coalesce(F.lead("start").over(window), "later_start").alias("next"),
        )
    )
