"""Cosine similarity search: exact k-nearest neighbours, and approximate search over a persisted index.

Items and queries both have the columns ``id`` and ``vector``. Results are ``query_id, rank, id, similarity``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.operators.frames import (
    collect_if_at_most,
    create_local_dataframe,
    materialise,
    with_size_stats,
)
from lintel.operators.joins import null_safe_join
from lintel.operators.kernels import (
    TIE_DECIMALS,
    cell_ranks,
    assign_cells,
    find_nearest_centroids,
    search_nearest_cells,
    find_nearest_items,
    to_normalised_matrix,
)
from lintel.operators.ranking import top_per_group
from lintel.sources.warehouse import Versions

MAX_BROADCAST_QUERIES = 10_000
VECTORS_PER_TILE = 65_536
# Caps the broadcast centroids at 16 MB for 64-dimensional vectors.
MAX_SHARDS = 32_768
VECTORS_PER_SHARD = 32_768
SAMPLES_PER_SHARD = 1024
VECTORS_PER_CELL = 64
# Approximate number of candidates per query. Exceeded only if tuning shows that the target recall requires it.
CANDIDATES = 10_000
TUNING_QUERIES = 256

_CENTROIDS_SCHEMA = "shard int, centre array<double>"
_INDEX_SCHEMA = "shard int, tile bigint, id bigint, vector array<float>, cell bigint"
_MATCHES_SCHEMA = "query_id bigint, id bigint, similarity double"


def is_valid_vector(vector: str, dimensions: int) -> Column:
    """Check that a vector is non-zero and has exactly ``dimensions`` finite, non-null values."""
    return F.expr(
        f"size({vector}) = {dimensions} AND size(array_compact({vector})) = {dimensions}"
        f" AND greatest(array_max({vector}), -array_min({vector})) BETWEEN 1e-300D AND 1e300D"
    )


def _scan(items: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """Broadcast a bounded list of queries and return their top matches per batch, without shuffling the items."""
    if not queries:
        return create_local_dataframe(items.sparkSession, [], _MATCHES_SCHEMA)
    query_arrays = np.array(
        [query.id for query in queries], dtype=np.int64
    ), to_normalised_matrix([query.vector for query in queries])
    broadcast_queries = items.sparkSession.sparkContext.broadcast(query_arrays)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_nearest_items(
                *broadcast_queries.value, batch, k
            ).to_batches()

    return items.select("id", "vector").mapInArrow(search_batches, _MATCHES_SCHEMA)


def _compare_by_tile(
    items: DataFrame,
    queries: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = _MATCHES_SCHEMA,
) -> DataFrame:
    """Cogroup the items in each ``shard`` and ``tile`` with bounded batches of that shard's queries and compare them."""
    batch_counts = queries.groupBy("shard").agg(
        F.ceil(F.count("*") / VECTORS_PER_TILE).alias("turns")
    )
    shard_layout = with_size_stats(
        items.groupBy("shard")
        .agg(F.max("tile").alias("last_tile"))
        .join(batch_counts, "shard")
    )
    tiled_queries = null_safe_join(
        queries, shard_layout, ["shard"], "inner"
    ).withColumn("tile", F.expr("explode(sequence(0L, last_tile))"))
    tiled_queries = tiled_queries.withColumn(
        "turn", F.expr("pmod(xxhash64(id), turns)")
    )
    tiled_items = null_safe_join(items, shard_layout, ["shard"], "inner").withColumn(
        "turn", F.expr("explode(sequence(0L, turns - 1))")
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_if_nonempty(query_batch: pa.Table, item_batch: pa.Table) -> pa.Table:
        return (
            compare(query_batch, item_batch)
            if query_batch.num_rows and item_batch.num_rows
            else empty_result
        )

    left, right = (
        df.toDF(*df.columns).groupBy("shard", "tile", "turn")
        for df in (tiled_queries, tiled_items)
    )
    return left.cogroup(right).applyInArrow(compare_if_nonempty, schema)


def _assign_tiles(items: DataFrame) -> DataFrame:
    """Add a ``tile`` column that hash-partitions each shard into chunks that fit in one task's memory."""
    tile_counts = with_size_stats(
        items.groupBy("shard").agg(
            F.ceil(F.count("*") / VECTORS_PER_TILE).alias("tiles")
        )
    )
    return null_safe_join(items, tile_counts, ["shard"]).selectExpr(
        "shard", "pmod(xxhash64(id), tiles) AS tile", "id", "vector"
    )


def exact_search(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return the ``k`` most similar items per query, breaking ties (at 9 decimal places) by lowest id.

    Queries are broadcast if there are at most ``max_broadcast``. Otherwise both sides are shuffled by tile.
    """
    local_queries = collect_if_at_most(queries, max_broadcast)
    if local_queries is not None:
        matches = _scan(items, local_queries, k)
    else:
        items, queries = (
            df.withColumn("shard", F.lit(0)) for df in (items, materialise(queries))
        )

        def search_tile(query_batch: pa.Table, item_batch: pa.Table) -> pa.Table:
            return find_nearest_items(
                query_batch["id"].to_numpy(),
                to_normalised_matrix(query_batch["vector"]),
                item_batch,
                k,
            )

        matches = _compare_by_tile(_assign_tiles(items), queries, search_tile)
    rounded_similarity = F.rint(F.col("similarity") * 10.0**TIE_DECIMALS)
    nearest = top_per_group(matches, ["query_id"], k, rounded_similarity.desc(), "id")
    return nearest.select("query_id", "rank", "id", "similarity")


def _assign_shards(rows: DataFrame, centroids: np.ndarray, count: int) -> DataFrame:
    """Explode each row into one row per ``shard`` for the ``count`` centroids nearest to its vector."""
    broadcast_centroids = rows.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def find_nearest_shards(vectors: pa.Array) -> pa.Array:
        return find_nearest_centroids(vectors, broadcast_centroids.value, count)

    return rows.withColumn("shard", F.explode_outer(find_nearest_shards("vector")))


def _fit_shard_centroids(items: DataFrame, seed: int) -> list[list[float]]:
    """Fit the shard centroids with k-means. A sample is enough for training, although every vector is indexed."""
    num_items = items.count()
    num_shards = min(MAX_SHARDS, math.ceil(num_items / VECTORS_PER_SHARD))
    if num_shards <= 1:
        return [row.vector for row in items.head(1)] or [[0.0]]
    sample = items.sample(
        min(1.0, num_shards * SAMPLES_PER_SHARD / num_items), seed=seed
    )
    raw = sample.select(array_to_vector("vector").alias("raw"))
    normalised = Normalizer(inputCol="raw", outputCol="features").transform(raw)
    model = KMeans(k=num_shards, initMode="random", maxIter=8, seed=seed).fit(
        normalised.checkpoint()
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


class ProbeConfig(NamedTuple):
    """The number of shards, and of cells per shard, to probe for each query."""

    shards: int
    cells: int

    @property
    def candidates(self) -> int:
        return self.shards * self.cells * VECTORS_PER_CELL


class VectorIndex:
    """A two-level k-means (IVF) index: shards that fit in one task, split into cells of a few dozen vectors.

    Each query is routed to its nearest shards and compared with the vectors in its nearest cells. Shard and cell
    sizes stay constant as the index grows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def build(self, items: DataFrame, max_k: int, seed: int = 42) -> None:
        """Rebuild the index, keeping the first ``max_k`` duplicates of each vector, as no search returns the rest."""
        capped_items = top_per_group(
            items, [F.xxhash64("vector"), "vector"], max_k, "id"
        )
        items = materialise(capped_items.select("id", "vector"))
        centroids = _fit_shard_centroids(items, seed)
        cell_size = VECTORS_PER_CELL
        tiles = _assign_tiles(
            materialise(_assign_shards(items, to_normalised_matrix(centroids), 1))
        ).groupBy("shard", "tile")
        previous_version = self.versions.latest()
        load_id = self.versions.new_load()
        load_dir = self.versions.folder(load_id)
        create_local_dataframe(
            self.spark, enumerate(centroids), _CENTROIDS_SCHEMA
        ).write.parquet(f"{load_dir}/centres")
        tiles.applyInArrow(
            lambda tile: assign_cells(tile, cell_size, seed), _INDEX_SCHEMA
        ).write.parquet(f"{load_dir}/vectors")
        self.versions.publish({"load": load_id}, previous_version)

    def vectors(self) -> DataFrame:
        return self._read("vectors", _INDEX_SCHEMA)

    def search(self, queries: DataFrame, k: int, recall: float = 0.6) -> DataFrame:
        """Return ``k`` approximate nearest neighbours per query with exact similarities, targeting at least ``recall``.

        Duplicate query vectors are searched only once.
        """
        distinct_queries = materialise(
            queries.groupBy("vector").agg(F.min("id").alias("id"))
        )
        num_shards, num_cells = self.reach(distinct_queries, k, recall)
        routed_queries = materialise(
            _assign_shards(distinct_queries, self._centres(), num_shards)
        )
        matches = _compare_by_tile(
            self.vectors(),
            routed_queries,
            lambda query_batch, item_batch: search_nearest_cells(
                query_batch, item_batch, num_cells, k
            ),
        )
        nearest = top_per_group(
            matches.toDF("first", "id", "similarity"),
            ["first"],
            k,
            F.desc("similarity"),
            "id",
        )
        canonical_queries = distinct_queries.selectExpr("id AS first", "vector")
        query_id_map = null_safe_join(
            queries.selectExpr("id AS query_id", "vector"),
            canonical_queries,
            ["vector"],
        ).drop("vector")
        return null_safe_join(query_id_map, nearest, ["first"], "inner").select(
            "query_id", "rank", "id", "similarity"
        )

    def reach(self, queries: DataFrame, k: int, recall: float) -> ProbeConfig:
        """Tune the probe counts for the target recall, using the exact neighbours of a sample of queries.

        Enough shards are always probed that even the smallest ones hold at least ``k`` items in total.
        """
        items, centroids = self.vectors(), self._centres()
        sample_queries = (
            queries.select("id", "vector")
            .orderBy(F.xxhash64("id"))
            .head(TUNING_QUERIES)
        )
        # Exclude items identical to the query: they are always found and would inflate the measured recall.
        ground_truth = top_per_group(
            _scan(items, sample_queries, k), ["query_id"], k, F.desc("similarity"), "id"
        )
        neighbours = (
            items.drop("vector")
            .join(F.broadcast(ground_truth.filter("similarity < 1 - 1e-9")), "id")
            .collect()
        )
        vectors_by_id = dict(sample_queries)
        targets = [
            (row.query_id, vectors_by_id[row.query_id], row.shard, row.id)
            for row in neighbours
        ]
        targets = create_local_dataframe(
            self.spark,
            targets,
            "id bigint, vector array<float>, shard int, sought bigint",
        )
        ranked_targets = _compare_by_tile(
            items, targets, cell_ranks, "id bigint, shard int, cell_rank bigint"
        ).collect()

        shard_scores = {
            query_id: centroids @ np.array(vector)
            for query_id, vector in sample_queries
        }
        shard_ranks = np.array(
            [
                (shard_scores[row.id] >= shard_scores[row.id][row.shard]).sum()
                for row in ranked_targets
            ]
            or [1]
        )
        target_cell_ranks = np.array([row.cell_rank for row in ranked_targets] or [1])
        shard_sizes = dict(items.groupBy("shard").count().collect())
        min_shards = (
            int(
                np.searchsorted(
                    np.cumsum(
                        sorted(
                            shard_sizes.get(shard, 0) for shard in range(len(centroids))
                        )
                    ),
                    k,
                )
            )
            + 1
        )
        scored_configs = []
        for num_shards in np.unique(np.maximum(shard_ranks, min_shards)).tolist():
            covered_ranks = np.sort(target_cell_ranks[shard_ranks <= num_shards])
            if len(covered_ranks) >= recall * len(target_cell_ranks):
                cell_budget = CANDIDATES // (num_shards * VECTORS_PER_CELL)
                required_cells = covered_ranks[
                    math.ceil(recall * len(target_cell_ranks)) - 1
                ]
                config = ProbeConfig(
                    num_shards, int(max(k, cell_budget, required_cells))
                )
                scored_configs.append(
                    (
                        max(config.candidates, CANDIDATES),
                        -(covered_ranks <= config.cells).sum(),
                        config,
                    )
                )
        return min(scored_configs)[-1]

    def _centres(self) -> np.ndarray:
        return to_normalised_matrix(
            [
                row.centre
                for row in sorted(self._read("centres", _CENTROIDS_SCHEMA).collect())
            ]
        )

    def _read(self, subdir: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.versions.folder(self.versions.current()['load'])}/{subdir}"
        )
