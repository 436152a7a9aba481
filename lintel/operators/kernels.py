"""NumPy kernels that run inside Spark tasks, each on one bounded block of data."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

EDGES_PER_BLOCK = 4_000_000
PRODUCTS_PER_BLOCK = 2_000_000
TIE_DECIMALS = 9

# Pickle these functions by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_components(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of edges, yield every ``node`` with its ``root``, the smallest node connected to it in the block."""
    block, n_edges = [], 0
    for batch in edges:
        block.append(batch)
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_BLOCK:
            yield _find_component_roots(pa.Table.from_batches(block))
            block, n_edges = [], 0
    if n_edges:
        yield _find_component_roots(pa.Table.from_batches(block))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns[:2]]),
        return_inverse=True,
    )
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def to_normalised_matrix(vectors: pa.Array | pa.ChunkedArray | list) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors if isinstance(vectors, list) else vectors.flatten().to_numpy()
    matrix = np.array(values, dtype=np.float64).reshape(len(vectors), -1)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def top_k_by_dot_product(
    queries: np.ndarray, items: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and dot products of each query's top ``k`` items, highest first. Near ties go to the lower id."""
    k, results = min(k, len(ids)), []
    batch_size = max(1, PRODUCTS_PER_BLOCK // len(ids))
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ items.T
        threshold = np.partition(scores, -k, axis=1)[:, [-k]] - 10.0**-TIE_DECIMALS
        row, column = np.divmod(np.flatnonzero(scores >= threshold), len(ids))
        ranked = column[
            np.lexsort((ids[column], -scores[row, column].round(TIE_DECIMALS), row))
        ]
        top_indices = ranked[
            np.searchsorted(row, np.arange(len(scores)))[:, None] + np.arange(k)
        ]
        results.append(
            (ids[top_indices], np.take_along_axis(scores, top_indices, axis=1))
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def find_nearest_items(
    query_ids: np.ndarray, queries: np.ndarray, items: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return ``query_id, id, similarity`` for each query's ``k`` nearest items in a block."""
    ids, similarities = top_k_by_dot_product(
        queries, to_normalised_matrix(items["vector"]), items["id"].to_numpy(), k
    )
    repeated_query_ids = query_ids.repeat(ids.shape[1])
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "id": ids.ravel(),
            "similarity": similarities.ravel(),
        }
    )


def find_nearest_centroids(
    vectors: pa.Array, centroids: np.ndarray, k: int
) -> pa.Array:
    """Return the indices of each vector's ``k`` nearest centroids."""
    cells, _ = top_k_by_dot_product(
        to_normalised_matrix(vectors),
        centroids,
        np.arange(len(centroids), dtype=np.int32),
        k,
    )
    return _to_list_array(cells)


def _split_row_indices(n_rows: int, products_per_row: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(n_rows), n_rows * products_per_row // PRODUCTS_PER_BLOCK + 1
    )


def _compute_cell_centroids(vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
    sums = np.stack(
        [np.bincount(cells, coordinate) for coordinate in vectors.T], axis=1
    )
    return (
        sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)


def assign_cells(
    tile: pa.Table, cell_size: int, seed: int, iterations: int = 6
) -> pa.Table:
    """Assign each vector to a ``cell`` using spherical k-means. Cell ids are contiguous."""
    tile = tile.sort_by("id")
    vectors = to_normalised_matrix(tile["vector"]).astype(np.float32)
    centroids = np.random.default_rng(seed).permutation(vectors)[
        : len(vectors) // cell_size + 1
    ]
    for _ in range(iterations):
        nearest = [
            (vectors[rows] @ centroids.T).argmax(axis=1)
            for rows in _split_row_indices(len(vectors), len(centroids))
        ]
        cells = np.unique(np.concatenate(nearest), return_inverse=True)[1]
        centroids = _compute_cell_centroids(vectors, cells)
    return tile.append_column("cell", pa.array(cells))


def cell_ranks(asked: pa.Table, tile: pa.Table) -> pa.Table:
    """For each query whose ``sought`` item is in the tile, return how many cells must be probed to find that item."""
    asked = asked.filter(pc.is_in(asked["sought"], tile["id"]))
    cells, ranks = tile["cell"].to_numpy(), []
    if asked.num_rows:
        cell_scores = (
            to_normalised_matrix(asked["vector"])
            @ _compute_cell_centroids(to_normalised_matrix(tile["vector"]), cells).T
        )
        target_cells = cells[pc.index_in(asked["sought"], tile["id"]).to_numpy()]
        ranks = (
            cell_scores
            >= np.take_along_axis(cell_scores, target_cells[:, None], axis=1)
        ).sum(axis=1)
    return asked.select(["id", "shard"]).append_column(
        "cell_rank", pa.array(ranks, pa.int64())
    )


def search_nearest_cells(
    asked: pa.Table, tile: pa.Table, n_cells: int, k: int
) -> pa.Table:
    """Return ``query_id, id, similarity`` for each query's ``k`` nearest items within its ``n_cells`` nearest cells."""
    tile = tile.sort_by("cell")
    queries = to_normalised_matrix(asked["vector"])
    vectors = to_normalised_matrix(tile["vector"])
    cells = tile["cell"].to_numpy()
    centroids = _compute_cell_centroids(vectors, cells)
    ids = tile["id"].to_numpy()
    probe_mask = np.empty((len(centroids), len(queries)), dtype=bool)
    for rows in _split_row_indices(len(queries), len(centroids)):
        cell_scores = queries[rows].astype(np.float32) @ centroids.T
        cutoff_index = max(0, len(centroids) - n_cells)
        probe_mask[:, rows] = (
            cell_scores
            >= np.partition(cell_scores, cutoff_index, axis=1)[:, [cutoff_index]]
        ).T

    top_scores = np.full((len(queries), k), -np.inf)
    top_ids = np.zeros((len(queries), k), dtype=np.int64)
    members_by_cell = np.split(np.arange(len(ids)), np.cumsum(np.bincount(cells))[:-1])
    for query_indices, members in zip(
        map(np.flatnonzero, probe_mask), members_by_cell, strict=True
    ):
        for rows in (
            query_indices[chunk]
            for chunk in _split_row_indices(len(query_indices), len(members))
        ):
            scores = queries[rows] @ vectors[members].T
            improved = scores.max(axis=1) >= top_scores[rows, -1]
            rows, scores = rows[improved], scores[improved]
            top_indices = np.argsort(-scores, axis=1)[:, :k]
            merged_scores = np.hstack(
                [top_scores[rows], np.take_along_axis(scores, top_indices, axis=1)]
            )
            merged_ids = np.hstack([top_ids[rows], ids[members][top_indices]])
            order = np.lexsort((merged_ids, -merged_scores))[:, :k]
            top_scores[rows], top_ids[rows] = (
                np.take_along_axis(array, order, axis=1)
                for array in (merged_scores, merged_ids)
            )
    is_valid = np.isfinite(top_scores)
    repeated_query_ids = asked["id"].to_numpy().repeat(is_valid.sum(axis=1))
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "id": top_ids[is_valid],
            "similarity": top_scores[is_valid],
        }
    )


def minhash_bands(hashes: pa.Array, n_bands: int, rows_per_band: int) -> pa.Array:
    """For each non-empty list of word hashes, compute one signature per band of ``rows_per_band`` independent MinHashes."""
    word_hashes = hashes.flatten().to_numpy()
    offsets = hashes.offsets.to_numpy()[:-1] - hashes.offsets[0].as_py()
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=(n_bands, rows_per_band)) | 1
    )
    signatures = [
        sum(
            np.minimum.reduceat(word_hashes * multiplier, offsets)
            for multiplier in band
        )
        for band in multipliers
    ]
    return _to_list_array(np.stack(signatures, axis=1))


def sums_of_directions(senses: pa.Array) -> pa.Array:
    """For each non-empty list of ``(code, points)``, sum the 64-bit codes as -1/+1 vectors weighted by ``points``."""
    codes, weights = (field.to_numpy() for field in senses.flatten().flatten())
    offsets = senses.offsets.to_numpy()[:-1] - senses.offsets[0].as_py()
    sums = np.stack(
        [
            np.add.reduceat((((codes >> bit) & 1) * 2 - 1) * weights, offsets)
            for bit in range(64)
        ],
        axis=1,
    )
    return _to_list_array(sums.astype(np.float32))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )
