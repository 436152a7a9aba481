"""Connected components for graphs of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.operators.frames import materialise
from lintel.operators.joins import null_safe_join, with_lookup_value
from lintel.operators.kernels import local_components


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(left_id, right_id, locality)`` edges with the smallest node id in its ``component``.

    Each task computes the components of its own edges. Nodes with multiple local roots link those roots into a
    contracted graph with at most half the diameter, which is solved recursively. ``locality`` only reduces the
    number of passes: edges with the same value go to the same partition, unless it is too large for one task.
    """
    partitioned_edges = edges.hint("rebalance", "locality").select(
        "left_id", "right_id"
    )
    local_roots = materialise(
        partitioned_edges.mapInArrow(local_components, "node bigint, root bigint")
    )
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    if (
        local_roots.groupBy("node")
        .agg(F.expr("min(root) < max(root) AS torn"))
        .filter("torn")
        .isEmpty()
    ):
        return min_roots

    root_edges = (
        null_safe_join(local_roots, min_roots, ["node"])
        .filter("root != component")
        .selectExpr(
            "root AS left_id",
            "component AS right_id",
            "explode(array(root, component)) AS locality",
        )
        .distinct()
    )
    return with_lookup_value(
        min_roots,
        F.col("component"),
        connected_components(root_edges),
        "component",
        F.col("component"),
    )
