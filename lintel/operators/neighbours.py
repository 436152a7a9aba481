"""Exact k-nearest-neighbour search by area, bedrooms and bathrooms, without comparing all homes in a group.

Homes with the same room counts form a *line* along the area axis, and each group has few such lines. A query
first derives an upper bound on the distance to its ``k``-th neighbour from one well-populated line. It then
equi-joins on area buckets to fetch only the interval of each line within that radius. Denser lines use narrower
buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.operators.frames import materialise, with_size_stats
from lintel.operators.joins import null_safe_join, avoid_broadcast_if_large
from lintel.operators.quantiles import log_bucket
from lintel.operators.ranking import top_per_group

ROOM_COLUMNS = ("bedrooms", "bathrooms")
DISTANCE_COLUMNS = ("area", *ROOM_COLUMNS)

# Distances that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9
# Per unit of log area, a line gets one bucket for every HOMES_PER_BUCKET homes, capped at AREA_BUCKETS_PER_E.
AREA_BUCKETS_PER_E = 32
HOMES_PER_BUCKET = 32
# Any line gives a valid search radius, so only the most populated lines of each group are considered.
ROOM_GROUPS_FOR_RADIUS = 32
# Query rows are collected per query point. Lines with more query rows than this are salted to keep the arrays small.
WANTED_PER_LANE = 20_000


def _bucket(area: Column | str) -> Column:
    """Return the area bucket, sized by the line's ``homes`` count. A sparse line has one bucket and needs one probe."""
    buckets_per_log_unit = F.least(
        F.floor(F.col("homes") / HOMES_PER_BUCKET), F.lit(AREA_BUCKETS_PER_E)
    )
    return log_bucket(
        F.col(area) if isinstance(area, str) else area, buckets_per_log_unit
    )


class _StandardisedDistance:
    """Distance from the query point (``at_area``, ``at_bedrooms``, ``at_bathrooms``), in standard deviations."""

    def __init__(self, deviations: Mapping[str, float | None]):
        self.deviations = deviations

    def squared(self, dimension: str, value: Column) -> Column:
        if not self.deviations[dimension]:
            return F.lit(0.0)
        delta = (F.col(f"at_{dimension}") - value) / self.deviations[dimension]
        return delta * delta

    def squared_to_line(self, bedrooms: Column, bathrooms: Column) -> Column:
        return self.squared("bedrooms", bedrooms) + self.squared("bathrooms", bathrooms)


def _with_area_intervals(homes: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Add each line's ``homes`` count, and start an area interval ending at ``next_area`` on every k-th home.

    Each interval start also gets ``around``, the neighbouring areas, which include the line's ``k`` nearest to
    any point in the interval.
    """
    line_window = Window.partitionBy(*keys, *ROOM_COLUMNS).orderBy("area")
    is_interval_start = (F.row_number().over(line_window) - 1) % k == 0
    return homes.withColumns(
        {
            "homes": F.count("*").over(
                line_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "next_area": F.when(is_interval_start, F.lead("area", k).over(line_window)),
            "around": F.when(
                is_interval_start,
                F.collect_list("area").over(line_window.rowsBetween(1 - k, 2 * k - 1)),
            ),
        }
    )


def _with_search_radius(
    queries: DataFrame,
    homes: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    metric: _StandardisedDistance,
    k: int,
) -> DataFrame:
    """Add a search ``radius`` that contains at least ``k`` homes, or null if no line in the group has that many."""
    top_lines = top_per_group(
        lines.filter(F.col("homes") >= k),
        keys,
        ROOM_GROUPS_FOR_RADIUS,
        F.desc("homes"),
        *ROOM_COLUMNS,
    )
    line_struct = F.struct(*ROOM_COLUMNS, "homes", "smallest", "largest")
    candidate_lines = top_lines.groupBy(*keys).agg(
        F.collect_list(line_struct).alias("lines")
    )

    def project_onto_line(line: Column) -> Column:
        clamped_area = F.greatest(line["smallest"], F.least(line["largest"], "at_area"))
        squared_distance = metric.squared_to_line(
            line["bedrooms"], line["bathrooms"]
        ) + metric.squared("area", clamped_area)
        line_fields = (line[name].alias(name) for name in (*ROOM_COLUMNS, "homes"))
        return F.struct(
            squared_distance.alias("squared"),
            *line_fields,
            clamped_area.alias("landing"),
        )

    buckets = F.sequence(
        _bucket("area"), _bucket(F.coalesce("next_area", F.array_max("around")))
    )
    interval_starts = homes.filter("around IS NOT NULL")
    intervals = interval_starts.select(
        *keys,
        *DISTANCE_COLUMNS,
        "next_area",
        "around",
        F.explode(buckets).alias("bucket"),
    )
    join_keys = [*keys, *ROOM_COLUMNS, "bucket"]
    query_intervals = (
        null_safe_join(queries, candidate_lines, keys)
        .select(
            *queries.columns,
            F.inline(F.array(F.array_min(F.transform("lines", project_onto_line)))),
        )
        .withColumn("bucket", _bucket("landing"))
        .join(
            intervals.withColumnsRenamed({name: f"_{name}" for name in join_keys}),
            [F.expr(f"{name} <=> _{name}") for name in join_keys]
            + [
                F.expr("area <= landing AND (landing < next_area OR next_area IS NULL)")
            ],
            "left",
        )
    )
    kth_squared_distance = F.get(
        F.sort_array(F.transform("around", lambda area: metric.squared("area", area))),
        k - 1,
    )
    radius = F.sqrt(
        metric.squared_to_line(F.col("bedrooms"), F.col("bathrooms"))
        + kth_squared_distance
    )
    return query_intervals.select(
        *queries.columns,
        (radius * (1 + 1e-12) + 2 * 10.0**-TIE_DECIMALS).alias("radius"),
    )


def _join_within_radius(
    queries: DataFrame,
    homes: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    metric: _StandardisedDistance,
) -> DataFrame:
    """Join each query to every home within its search radius and add their ``distance``."""
    radius = F.coalesce("radius", F.lit(float("inf")))
    squared_line_distance = metric.squared_to_line(
        F.col("bedrooms"), F.col("bathrooms")
    )
    # A null half-width means the whole line is searched.
    half_width = F.when(
        radius < 1e150,
        F.sqrt(radius * radius - squared_line_distance)
        * F.lit(metric.deviations["area"] or None),
    )
    probes = (
        null_safe_join(queries, lines, keys, "inner")
        .filter(squared_line_distance <= radius * radius)
        .withColumn("from_area", F.greatest("smallest", F.col("at_area") - half_width))
        .withColumn("to_area", F.least("largest", F.col("at_area") + half_width))
        .filter("from_area <= to_area")
        .withColumn(
            "bucket", F.explode(F.sequence(_bucket("from_area"), _bucket("to_area")))
        )
    )
    candidates = null_safe_join(
        probes,
        homes.withColumn("bucket", _bucket("area")),
        [*keys, *ROOM_COLUMNS, "bucket"],
        "inner",
    )
    distance = F.sqrt(metric.squared("area", F.col("area")) + squared_line_distance)
    return candidates.withColumn("distance", distance).filter(
        F.col("distance") <= radius
    )


def _group_by_query_point(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect rows into ``_rows`` per query point and assign an ``_ask`` ID, materialised to keep the IDs stable."""
    line_keys = [*keys, *ROOM_COLUMNS]
    salt_counts = df.groupBy(*line_keys).agg(
        F.ceil(F.count("*") / WANTED_PER_LANE).alias("_lanes")
    )
    skewed_lines = avoid_broadcast_if_large(
        materialise(salt_counts.filter("_lanes > 1"))
    )
    salt = F.pmod(F.xxhash64(*df.columns), F.coalesce("_lanes", F.lit(1)))
    point_columns = {
        f"at_{name}": F.col(name).cast("double") for name in (*ROOM_COLUMNS, "area")
    }
    return materialise(
        null_safe_join(df, skewed_lines, line_keys)
        .withColumns({**point_columns, "_lane": salt})
        .groupBy(*keys, *point_columns, "_lane")
        .agg(F.collect_list(F.struct(*df.drop(*keys).columns)).alias("_rows"))
        .select(
            F.monotonically_increasing_id().alias("_ask"),
            *keys,
            *point_columns,
            "_rows",
        )
    )


def with_nearest_neighbours(
    df: DataFrame, homes: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Add ``nearest`` to ``df``: each row's ``k`` closest ``homes`` with the same keys, or null if there are none.

    Both inputs need ``area``, ``bedrooms`` and ``bathrooms``, each of which is scaled by its standard deviation over
    all homes. The array holds structs of ``rank``, ``distance`` and the homes' other columns. Ties are broken by
    the lower ``id``.
    """
    detail_columns = [
        name for name in homes.columns if name not in (*keys, *DISTANCE_COLUMNS)
    ]
    metric = _StandardisedDistance(
        homes.agg(*(F.stddev_pop(name).alias(name) for name in DISTANCE_COLUMNS))
        .first()
        .asDict()
    )
    # Among homes with identical coordinates, only the first k can be nearest neighbours.
    eligible_homes = top_per_group(homes, [*keys, *ROOM_COLUMNS, "area"], k, "id").drop(
        "rank"
    )
    indexed_homes = materialise(_with_area_intervals(eligible_homes, keys, k))
    line_aggs = (
        F.count("*").alias("homes"),
        F.min("area").alias("smallest"),
        F.max("area").alias("largest"),
    )
    lines = with_size_stats(indexed_homes.groupBy(*keys, *ROOM_COLUMNS).agg(*line_aggs))

    query_points = _group_by_query_point(df, keys)
    queries = _with_search_radius(
        query_points.drop("_rows"), indexed_homes, lines, keys, metric, k
    )
    nearby_homes = _join_within_radius(queries, indexed_homes, lines, keys, metric)
    # A radius rarely contains many more than k homes, so rank only after the shuffle to save a sort.
    candidates = nearby_homes.select("_ask", "distance", *detail_columns).repartition(
        "_ask"
    )
    ranked_neighbours = F.collect_list(
        F.struct("rank", "distance", *detail_columns)
    ).over(Window.partitionBy("_ask"))
    nearest = (
        top_per_group(
            candidates,
            ["_ask"],
            k,
            F.rint(F.col("distance") * 10.0**TIE_DECIMALS),
            "id",
        )
        .withColumn("nearest", ranked_neighbours)
        .filter("rank = 1")
        .select("_ask", F.sort_array("nearest").alias("nearest"))
    )
    result = query_points.join(nearest, "_ask", "left").select(
        *keys, F.inline("_rows"), "nearest"
    )
    return result.select(*df.columns, "nearest")
