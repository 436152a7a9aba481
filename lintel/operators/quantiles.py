"""Exact quantiles without collecting a large group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.operators.frames import is_small, with_size_stats
from lintel.operators.joins import null_safe_join

# Buckets per natural log unit. Each is about 0.1% wide, and fewer than 50,000 cover all 64-bit magnitudes.
BUCKETS_PER_E = 1024


def log_bucket(value: Column, buckets_per_log_unit: int = BUCKETS_PER_E) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * buckets_per_log_unit
    )


def _contains_rank_sql(rank: str) -> str:
    """Build a SQL predicate for whether a bucket or value, preceded by ``_before`` rows, covers the zero-based rank."""
    return f"{rank} - _before BETWEEN 0 AND _rows - 1"


def _window_spec_sql(keys: Sequence[str], order_by: str) -> str:
    return f"{'PARTITION BY ' + ', '.join(keys) if keys else ''} ORDER BY {order_by}"


def _filter_to_target_ranks(
    values: DataFrame,
    keys: Sequence[str],
    bin_col: str,
    ranks: Sequence[str],
    totals: Sequence[str],
) -> DataFrame:
    """Count each group's rows by ``bin_col`` (a bucket or a value) and keep the bins that contain a target rank."""
    running_window = _window_spec_sql(keys, bin_col)
    full_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        values.groupBy(*keys, bin_col)
        .agg(F.count("*").alias("_rows"), *(F.sum(name).alias(name) for name in totals))
        .selectExpr(
            *keys,
            bin_col,
            "_rows",
            f"sum(_rows) OVER ({running_window}) - _rows AS _before",
            f"sum(_rows) OVER ({full_window}) AS n",
            *(f"sum({name}) OVER ({full_window}) AS {name}" for name in totals),
        )
        .filter(" OR ".join(map(_contains_rank_sql, ranks)))
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    scale: str = "double",
    totals: Mapping[str, Column] | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Return each group's count ``n`` of non-null values and their quantiles, interpolated at rank q(n - 1).

    Spark's ``percentile`` holds all of a group's distinct values in one task. This function uses two passes instead:
    the first builds a fine-grained histogram to locate the buckets containing the target ranks, and the second
    shuffles only the distinct values in those buckets. Small inputs are counted by value directly.

    ``scale`` names a monotonically increasing SQL function applied before interpolation, such as ``log1p``.
    ``totals`` are additional columns to sum per group. Without ``interpolate``, a quantile is the ceil(qn)-th value.
    """
    totals = totals or {}
    values = rows.select(
        *keys,
        value.alias("_value"),
        *(column.alias(name) for name, column in totals.items()),
    )
    values = values.filter("_value IS NOT NULL")
    # Decimal arithmetic keeps integer ranks exact, so a quantile at such a rank equals an input value exactly.
    positions = {
        name: f"(n - 1) * {q}BD" if interpolate else f"(ceil(n * {q}BD) - 1)"
        for name, q in quantiles.items()
    }
    ranks = [
        f"{round_fn}({position})"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]

    if is_small(rows):
        ranked = _filter_to_target_ranks(values, keys, "_value", ranks, list(totals))
    else:
        values = values.withColumn("_bucket", log_bucket(F.col("_value")))
        bucket_keys = [*keys, "_bucket"]
        target_buckets = with_size_stats(
            _filter_to_target_ranks(values, keys, "_bucket", ranks, list(totals))
        )
        ranked = (
            null_safe_join(values.drop(*totals), target_buckets, bucket_keys, "inner")
            .groupBy(*bucket_keys, "_value", "_before", "n", *totals)
            .agg(F.count("*").alias("_rows"))
            .withColumn(
                "_before",
                F.expr(
                    f"_before + sum(_rows) OVER ({_window_spec_sql(bucket_keys, '_value')}) - _rows"
                ),
            )
        )

    def interpolate_quantile(name: str, position: str) -> Column:
        lower, upper = (
            f"{scale}(max(_value) FILTER (WHERE {_contains_rank_sql(f'{round_fn}({position})')}))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * double({position} % 1) AS {name}"
        )

    return ranked.groupBy(*keys, "n", *totals).agg(
        *(interpolate_quantile(*item) for item in positions.items())
    )
