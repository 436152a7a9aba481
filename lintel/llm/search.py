"""Exact top-k search by inner product.

Vectors are cut into blocks of bounded size, longest first. The first block gives every query a score to beat, and
a query then travels only to the blocks whose vectors are long enough to beat it. Within a block the same holds step
by step. A pair is also dropped if its partial sum over the leading singular directions, plus the product of the
lengths that remain (the Cauchy-Schwarz bound), falls short. What is left is scored in integers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import nested_literal, let
from lintel.llm.corpus import add_column, materialize
from lintel.operators.ranking import top_per_group

VALUES_PER_BLOCK = 4_000_000
QUERIES_PER_STEP, VECTORS_PER_STEP = 512, 2048
VALUES_PER_GATHER = 2_000_000
NORM_BANDS_PER_DOUBLING = 32

# The leading directions are those that hold this share of the vectors' squared length.
SVD_ENERGY_THRESHOLD = 0.8
# Bounds are widened by this share of the product of the lengths, far more than doubles can be off by.
ROUNDING_MARGIN = 1e-9
_INT64 = np.iinfo(np.int64)


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector`` with each component x as floor(scale * x), stored.

    Rows whose id or embedding is null, or that hold a null or non-finite component, are left out. Repeated rows
    count once.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = embeddings.filter(F.col("vec_id").isNotNull() & finite)
    return materialize(usable.select("vec_id", vector.alias("vector")).distinct())


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    rotation_sample: int = 4096,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products, ties to the smaller id.

    Both sides are ``vec_id, vector`` as from :func:`quantised`, and a query never finds its own id. Short vectors
    count as filled up with zeros, and scores beyond 64 bits stop at that range's ends. Queries that share an id
    are ranked together. An empty side gives no rows. The rotation is fitted on at most ``rotation_sample``
    vectors; it decides how much is pruned, never what is found.
    """
    queries, vectors = (
        side.select(F.col("vec_id").cast("bigint"), "vector")
        for side in (queries, vectors)
    )
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    bands = (
        vectors.groupBy(_norm_band(_l2_norm()))
        .agg(F.count("*"), F.max(F.size("vector")))
        .collect()
    )
    n_vectors = sum(count for _, count, _ in bands)
    width = max([query_width or 1, *(size for *_, size in bands)])
    sample = (
        vectors.sample(min(1.0, rotation_sample / max(n_vectors, 1)), seed=0)
        .limit(rotation_sample)
        .toArrow()
    )
    leading = _top_singular_vectors(_matrix(sample["vector"], width))

    per_core = math.ceil(
        n_vectors / vectors.sparkSession.sparkContext.defaultParallelism
    )
    blocks = _NormBlocks(
        {band: count for band, count, _ in bands},
        max(1, min(per_core, values_per_block // width)),
    )
    query_blocks = max(1, math.ceil(n_queries * width / values_per_block))

    def search(some_queries: pa.Table, some_vectors: pa.Table) -> pa.Table:
        return _search_block(
            _VectorBlock(some_queries, leading), _VectorBlock(some_vectors, leading), k
        )

    def best_in(asked: DataFrame, first: int, last: int) -> DataFrame:
        """Each pair of a block of queries and a block of vectors is one group of work."""
        asked = asked.withColumn(
            "turn",
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(query_blocks)).cast("int"),
        )
        offered = add_column(vectors, "block", blocks.of_vector()).filter(
            F.col("block").between(first, last)
        )
        offered = offered.withColumn(
            "turn", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
        )
        tiles = asked.groupBy("turn", "block").cogroup(
            offered.toDF(*offered.columns).groupBy("turn", "block")
        )
        return tiles.applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )

    def ranked(found: DataFrame) -> DataFrame:
        best = top_per_group(found, ["query_id"], k, F.desc("score"), "vec_id")
        return best.select("query_id", "rank", "vec_id", "score")

    among_longest = materialize(
        ranked(best_in(queries.selectExpr("*", "0L AS block"), 0, 0))
    )
    to_beat = among_longest.filter(f"rank = {k} AND score > {_INT64.min + 1}")
    asked = queries.join(
        to_beat.selectExpr("query_id AS vec_id", "double(score) AS to_beat"),
        "vec_id",
        "left",
    )
    least_length = F.when(
        F.col("to_beat") > 0,
        F.try_divide("to_beat", _l2_norm() * (1 + ROUNDING_MARGIN)),
    )
    asked = materialize(
        asked.withColumn(
            "last", blocks.last_with(F.coalesce(least_length, F.lit(0)))
        ).filter("last > 0")
    )
    last = asked.agg(F.max("last")).first()[0] or 0
    others = best_in(
        asked.selectExpr("*", "explode(sequence(1L, last)) AS block"), 1, last
    )
    return ranked(others.unionByName(among_longest.drop("rank")))


def _l2_norm() -> Column:
    return F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(x, 2))
    )


def _norm_band(length: Column) -> Column:
    return F.ceil(NORM_BANDS_PER_DOUBLING * F.log2(length + 1)).cast("int")


class _NormBlocks:
    """Blocks of about ``size`` vectors in descending order of length, from the counts in narrow bands of lengths."""

    def __init__(self, counts: dict[int, int], size: int):
        per_band = [counts.get(band, 0) for band in range(max(counts, default=0) + 2)]
        self._from_band = nested_literal(
            np.cumsum(per_band[::-1])[::-1].tolist(), "array<bigint>"
        )
        self._size = size

    def of_vector(self) -> Column:
        """A hash orders the vectors within a band, so even a third of all rows in one band fill blocks evenly."""

        def position(band: Column) -> Column:
            longer = self._from_band[band + 1]
            return longer + F.pmod(
                F.xxhash64("vec_id", "vector"), self._from_band[band] - longer
            )

        return F.floor(let(_norm_band(_l2_norm()), position) / self._size)

    def last_with(self, length: Column) -> Column:
        """The last block that may hold a vector this long; negative or null if none does."""
        return F.floor((F.get(self._from_band, _norm_band(length)) - 1) / self._size)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _top_singular_vectors(sample: np.ndarray) -> np.ndarray:
    """The leading right singular vectors, as columns."""
    _, spread, directions = np.linalg.svd(
        sample.astype(np.float64), full_matrices=False
    )
    energy = np.cumsum(spread**2)
    return directions[
        : np.searchsorted(energy, SVD_ENERGY_THRESHOLD * energy.max(initial=0)) + 1
    ].T


class _VectorBlock:
    """Vectors, longest first. The product of two rows of ``bounding`` is an upper bound of the vectors' product."""

    def __init__(self, rows: pa.Table, leading: np.ndarray):
        ids = rows["vec_id"].to_numpy()
        values = _matrix(rows["vector"], len(leading))
        lengths = np.linalg.norm(values, axis=1)
        order = np.lexsort((ids, -lengths))
        self.ids = ids[order]
        self.values = values[order]
        self.lengths = lengths[order]
        self.to_beat = np.full(len(ids), -np.inf)
        if "to_beat" in rows.column_names:
            self.to_beat = rows["to_beat"].fill_null(-np.inf).to_numpy()[order]
        head = self.values @ leading
        rest = np.linalg.norm(self.values - head @ leading.T, axis=1)
        self.bounding = np.column_stack(
            [head, rest, math.sqrt(ROUNDING_MARGIN) * self.lengths]
        )


def _search_block(queries: _VectorBlock, vectors: _VectorBlock, k: int) -> pa.Table:
    steps = np.array_split(
        np.arange(len(queries.ids)), len(queries.ids) // QUERIES_PER_STEP + 1
    )
    query, vec_id, score = np.concatenate(
        [_find_top_k(queries, rows, vectors, k) for rows in steps], axis=1
    )
    return pa.table({"query_id": queries.ids[query], "vec_id": vec_id, "score": score})


def _find_top_k(
    queries: _VectorBlock, active: np.ndarray, vectors: _VectorBlock, k: int
) -> np.ndarray:
    """Rows of query position, vector id and score for the ``k`` best vectors of each active query."""
    best = np.empty((3, 0), dtype=np.int64)
    to_beat = queries.to_beat
    start, step = 0, 2 * k
    while start < len(vectors.ids) and len(active):
        bounds = queries.bounding[active] @ vectors.bounding[start : start + step].T
        row, column = np.nonzero(bounds >= to_beat[active, None])
        others = queries.ids[active[row]] != vectors.ids[start + column]
        query = active[row[others]]
        vector = start + column[others]
        score = _products(queries, query, vectors, vector)
        best = np.hstack(
            [
                best,
                np.stack([query, vectors.ids[vector], score])[
                    :, score >= to_beat[query]
                ],
            ]
        )

        best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
        place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        kth = best[:, (place == k - 1) & (best[2] > _INT64.min)]
        best, to_beat[kth[0]] = best[:, place < k], kth[2]

        start = start + step
        step = min(2 * step, VECTORS_PER_STEP)
        longest_left = vectors.lengths[start : start + 1].sum() * (1 + ROUNDING_MARGIN)
        active = active[queries.lengths[active] * longest_left >= to_beat[active]]
    return best


def _products(
    queries: _VectorBlock, query: np.ndarray, vectors: _VectorBlock, vector: np.ndarray
) -> np.ndarray:
    """The exact inner products of the listed pairs."""
    parts = np.array_split(
        np.arange(len(query)),
        len(query) * queries.values.shape[1] // VALUES_PER_GATHER + 1,
    )
    scores = np.concatenate(
        [
            np.einsum("ij,ij->i", queries.values[query[p]], vectors.values[vector[p]])
            for p in parts
        ]
    )
    for pair in np.flatnonzero(
        queries.lengths[query] * vectors.lengths[vector] >= 2.0**62
    ):
        unbounded = queries.values[query[pair]].astype(object) @ vectors.values[
            vector[pair]
        ].astype(object)
        scores[pair] = min(max(unbounded, _INT64.min), _INT64.max)
    return scores
