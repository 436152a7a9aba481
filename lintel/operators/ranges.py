"""Batch range queries that avoid a cross join between queries and rows.

A *row* belongs to a few ``scopes`` and has integer measures. A *query* targets one ``scope`` and may set a positive,
inclusive lower bound on each measure; ``lower_bounds`` maps each measure to the column holding its bound.

Lower bounds are decomposed as in a Fenwick tree. Node ``x`` covers the values from ``x`` up to ``x`` plus its
lowest set bit, and node 0 covers all values, including null. A value belongs to one node per set bit, and
"at least m" decomposes into a few disjoint nodes. Rows are aggregated per node and queries equi-join to their nodes,
so the cost scales with rows plus queries rather than with their product.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.functions.basics import nested_literal
from lintel.operators.frames import materialise, with_size_stats
from lintel.operators.joins import null_safe_join, avoid_broadcast_if_large
from lintel.operators.quantiles import log_bucket
from lintel.operators.ranking import top_per_group

MAX_LONG = 2**63 - 1
BUCKETS_PER_E = 128
NUM_BUCKETS = math.ceil(math.log(MAX_LONG) * BUCKETS_PER_E) + 1

# The function used to merge each partial aggregate across groups.
_MERGE_AGGREGATES = {"n": F.sum, "total": F.sum, "lowest": F.min, "highest": F.max}


class _RangeBoundaries:
    """The query boundaries on a measure. Each boundary separates values at or below it from those above it.

    Regardless of the number of queries, only one *span* per bucket is collected, from the bucket's minimum boundary
    to its maximum. Values between two adjacent spans are equivalent for every query.
    """

    def __init__(self, queries: DataFrame, boundary: Column):
        by_bucket = queries.filter(boundary >= 0).groupBy(
            log_bucket(boundary, BUCKETS_PER_E)
        )
        spans = sorted(by_bucket.agg(F.min(boundary), F.max(boundary)).collect())
        buckets, self.firsts, self.lasts = zip(
            *spans, (NUM_BUCKETS, MAX_LONG, MAX_LONG), strict=True
        )
        self.next_span = [bisect_left(buckets, bucket) for bucket in range(NUM_BUCKETS)]
        self.widths = [
            last - first + 1
            for first, last in zip(self.firsts, self.lasts, strict=True)
        ]
        self.top_step = sum(self.widths[:-1])

    def _span(self, value: Column) -> Column:
        return _entry(
            self.next_span, log_bucket(F.greatest(value, F.lit(0)), BUCKETS_PER_E)
        )

    def rung(self, value: Column) -> Column:
        """Return the value's non-decreasing interval index: odd within a span's (first, last], even between spans."""
        span = self._span(value)
        return 2 * span + sum(
            (value > _entry(endpoints, span)).cast("int")
            for endpoints in (self.firsts, self.lasts)
        )

    def step(self, value: Column) -> Column:
        """Return the value's compressed coordinate: the number of smaller integers that fall within a span.

        The coordinate increases after every boundary. Null maps to 0.
        """
        span = self._span(value)
        offset = F.greatest(value, _entry(self.firsts, span)) - _entry(
            self.firsts, span
        )
        return _entry([0, *accumulate(self.widths[:-1])], span) + F.least(
            offset, _entry(self.widths, span)
        )


def _entry(numbers: Sequence[int], index: Column) -> Column:
    return nested_literal(numbers, "array<bigint>")[index.cast("int")]


def _node_keys(lower_bounds: Mapping[str, str]) -> list[str]:
    return ["scope", *(f"_{measure}_node" for measure in lower_bounds)]


def _explode_rows_to_nodes(
    df: DataFrame, lower_bounds: Mapping[str, str], probes: DataFrame
) -> DataFrame:
    """Explode each row into one row per node that contains it, pruning branches that no probe reaches.

    A row is replicated along a measure only where some query sets a bound on that measure.
    """
    df = df.withColumn("scope", F.explode("scopes")).drop("scopes")
    keys = _node_keys(lower_bounds)
    for level, measure in enumerate(lower_bounds, start=1):
        value_sql = f"greatest(bigint({measure}), 0)"
        node_col = keys[level]
        probed_keys = with_size_stats(
            probes.groupBy(keys[:level]).agg(F.expr(f"max({node_col}) > 0 AS _bounded"))
        )
        df = (
            null_safe_join(df, probed_keys, keys[:level], "inner")
            .selectExpr("*", f"length(bin({value_sql})) AS _bits")
            .selectExpr("*", "explode(sequence(IF(_bounded, 0, _bits), _bits)) AS _bit")
            .filter(f"_bit = _bits OR getbit({value_sql}, _bit) = 1")
            .selectExpr(
                "* EXCEPT (_bounded, _bits, _bit)",
                f"shiftleft(shiftright({value_sql}, _bit), _bit) AS {node_col}",
            )
        )
    return df


def _explode_queries_to_nodes(
    queries: DataFrame, lower_bounds: Mapping[str, str], df: DataFrame
) -> DataFrame:
    for measure, bound in lower_bounds.items():
        top_bit = 62 if dict(df.dtypes)[measure] == "bigint" else 30
        rounded_up = f"transform(sequence(0, {top_bit}), bit -> shiftleft(shiftright({bound} - 1L, bit) + 1, bit))"
        nodes = f"IF({bound} IS NULL, array(0L), array_distinct({rounded_up}))"
        queries = queries.selectExpr("*", f"explode({nodes}) AS _{measure}_node")
    return queries


def _semi_join_probes(df: DataFrame, probes: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(
        avoid_broadcast_if_large(materialise(probes.select(keys).distinct())),
        keys,
        "left_semi",
    )


def top_k_in_range(
    df: DataFrame,
    queries: DataFrame,
    lower_bounds: Mapping[str, str],
    k: int,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the ``order_by`` columns and ``rank`` of the top ``k`` rows for each distinct query (scope and bounds)."""
    query_keys = ["scope", *lower_bounds.values()]
    node_keys = _node_keys(lower_bounds)
    probes = materialise(
        _explode_queries_to_nodes(
            queries.select(query_keys).distinct(), lower_bounds, df
        )
    )
    candidates = df.select("scopes", *dict.fromkeys([*lower_bounds, *order_by]))
    if order_by[0] not in lower_bounds:
        # In this case many rows share the same scopes and measures, and only the first k of them can be in a result.
        candidates = top_per_group(candidates, [*lower_bounds, "scopes"], k, *order_by)
    node_rows = _semi_join_probes(
        _explode_rows_to_nodes(candidates, lower_bounds, probes).select(
            *node_keys, *order_by
        ),
        probes,
        node_keys,
    )
    matches = null_safe_join(
        avoid_broadcast_if_large(probes),
        top_per_group(node_rows, node_keys, k, *order_by),
        node_keys,
        "inner",
    )
    return top_per_group(
        matches.select(*query_keys, *order_by), query_keys, k, *order_by
    )


def aggregate_in_range(
    df: DataFrame,
    queries: DataFrame,
    lower_bounds: Mapping[str, str],
    value_col: str,
    upper_bound_col: str,
) -> DataFrame:
    """Return ``n``, ``total``, ``lowest`` and ``highest`` of ``value_col`` for each distinct query (scope and bounds).

    Values must be positive. Queries that match no rows are omitted. A query may also set an inclusive upper bound on
    the value in ``upper_bound_col``. This is evaluated as a running aggregate within each node, on two levels to keep
    window partitions small: over whole value intervals (``shelf`` 0), and over individual values within the interval
    that contains the bound (``shelf`` set to that interval's index).

    Rows that are equivalent under every bound are pre-aggregated before being exploded by scope and node. Nodes are
    built on each measure's compressed coordinates, which have far lower cardinality than its raw values.
    """
    query_keys = ["scope", *lower_bounds.values(), upper_bound_col]
    node_keys = _node_keys(lower_bounds)
    partition_keys = [*node_keys, "shelf"]
    upper_bound = F.greatest(F.coalesce(upper_bound_col, F.lit(MAX_LONG)), F.lit(0))
    value_boundaries = _RangeBoundaries(queries, upper_bound)
    measure_boundaries = {
        measure: _RangeBoundaries(queries, F.col(bound) - 1)
        for measure, bound in lower_bounds.items()
    }
    compressed_bounds = {measure: f"_{measure}_from" for measure in lower_bounds}

    def with_interval_index(input_df: DataFrame, value: Column) -> DataFrame:
        in_span = F.col("_rung") % 2 == 1
        return input_df.withColumn("_rung", value_boundaries.rung(value)).withColumn(
            "_value", F.when(in_span, value)
        )

    bound_exprs = {
        compressed_bounds[measure]: measure_boundaries[measure].step(F.col(bound))
        for measure, bound in lower_bounds.items()
    }
    distinct_queries = queries.select(query_keys).dropna(subset="scope").distinct()
    probes = _explode_queries_to_nodes(
        with_interval_index(distinct_queries, upper_bound).withColumns(bound_exprs),
        compressed_bounds,
        df,
    )
    for measure in lower_bounds:
        probes = probes.filter(
            F.col(f"_{measure}_node") <= measure_boundaries[measure].top_step
        )
    levels = "inline(array((0L AS shelf, _rung - _rung % 2 AS position), (_rung AS shelf, _value AS position)))"
    probes = materialise(
        probes.selectExpr(*query_keys, *node_keys[1:], levels).filter(
            "position IS NOT NULL"
        )
    )

    merge_aggs = [
        agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()
    ]
    initial_aggs = {
        "n": F.lit(1),
        "total": F.col(value_col).cast("double"),
        "lowest": F.col(value_col),
        "highest": F.col(value_col),
    }
    partial_aggs = materialise(
        with_interval_index(df.withColumns(initial_aggs), F.col(value_col))
        .withColumns(
            {
                measure: measure_boundaries[measure].step(F.col(measure))
                for measure in lower_bounds
            }
        )
        .groupBy(*lower_bounds, "scopes", "_rung", "_value")
        .agg(*merge_aggs)
    )
    # Materialise the probed nodes separately so Spark knows they are small and doesn't broadcast the aggregates instead.
    node_aggs = _explode_rows_to_nodes(
        partial_aggs, lower_bounds, materialise(probes.select(node_keys).distinct())
    )
    coarse = node_aggs.selectExpr(
        *node_keys, *_MERGE_AGGREGATES, "0L AS shelf", "_rung AS position"
    )
    fine = node_aggs.dropna(subset="_value").selectExpr(
        *node_keys, *_MERGE_AGGREGATES, "_rung AS shelf", "_value AS position"
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The probes grow with the number of queries, so both joins against them use a merge hint to prevent a broadcast.
    running_aggs = (
        coarse.unionByName(
            _semi_join_probes(
                fine.hint("merge"), probes.filter("shelf > 0"), partition_keys
            )
        )
        .unionByName(
            probes.selectExpr(*partition_keys, "position", "true AS asked"),
            allowMissingColumns=True,
        )
        .groupBy(*partition_keys, "position")
        .agg(F.max("asked").alias("asked"), *merge_aggs)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in _MERGE_AGGREGATES.items()
            }
        )
        .filter("asked AND n IS NOT NULL")
    )
    matches = null_safe_join(
        probes.hint("merge"), running_aggs, [*partition_keys, "position"], "inner"
    )
    return matches.groupBy(query_keys).agg(*merge_aggs)
