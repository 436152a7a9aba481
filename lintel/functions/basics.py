"""General-purpose column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a nested Python value, which is far cheaper to plan than one literal per element."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def digest(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest of the columns. Nulls and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def row_hash(*names: str) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, accounts for which of them are null."""
    return F.xxhash64(*names, *(F.isnull(name) for name in names))


def to_year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM``, casting to date first to avoid depending on the session time zone."""
    return F.substring(to_calendar_date(timestamp).cast("string"), 1, 7)


def to_calendar_date(timestamp: Column | str) -> Column:
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def to_exact_decimal(number: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)`` so that sums are order-independent and don't overflow."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(38,0)")


def safe_mean(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` as a double, or null if the count is zero."""
    return F.try_divide(
        (F.col(total) if isinstance(total, str) else total).cast("double"), count
    )
