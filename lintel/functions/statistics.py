"""Statistics that return null when undefined, rather than an error or floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def smoothed_mean(
    total: Column, count: Column, prior: Column, weight: Column | float
) -> Column:
    """Shrink a group's mean toward ``prior`` with ``weight`` pseudo-observations, to stabilize small groups."""
    return (total + prior * weight) / (count + weight)


def _has_variance(value: Column | str) -> Column:
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation as an aggregate, or null if either column is constant."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        _has_variance(x) & _has_variance(y),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient)),
    )


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2`` aggregates. ``r2`` is null if the actual values are constant."""
    mse = F.avg((actual - predicted) ** 2)
    return [
        F.sqrt(mse).alias("rmse"),
        F.least(F.avg(F.abs(actual - predicted)), F.sqrt(mse)).alias("mae"),
        F.when(_has_variance(actual), 1 - F.try_divide(mse, F.var_pop(actual))).alias(
            "r2"
        ),
    ]
