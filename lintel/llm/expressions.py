"""Row-level helpers for operators implemented purely as column expressions."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.basics import nested_literal, let

KEYS_PER_BUCKET = 4


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in log2(n) passes, doubling the stride each pass."""

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        strides = F.transform(passes, lambda n: F.pow(2, n).cast("int"))
        return F.aggregate(strides, array, combine_at_stride)

    def combine_at_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str, context_chars: int) -> Column:
    """Return regex matches as ``start, end, value, before, after`` structs.

    ``before`` and ``after`` each hold up to ``context_chars`` characters of adjacent unmatched text.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(value: Column, i: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                F.substring(gaps[i], -context_chars, context_chars).alias("before"),
                F.substring(gaps[i + 1], 1, context_chars).alias("after"),
            )

        end_offsets = prefix_scan(
            F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value)),
            add,
        )
        return F.transform(end_offsets, lambda end, i: build_span(matches[i], i, end))

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_if_matched)


def build_lookup(
    table: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a key in a small table, returning null if the key is missing.

    Spark map lookups are linear scans, so the keys are hashed into many small buckets.
    """
    buckets = [{} for _ in range(len(table) // KEYS_PER_BUCKET + 1)]
    for key, value in table.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    literal = nested_literal(buckets, f"array<map<string, {value_type}>>")
    return lambda key: literal[
        (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    ][key]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, terms))


def extract_lowercase_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
