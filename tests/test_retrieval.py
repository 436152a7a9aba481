"""Test vector search against NumPy and text retrieval relevance on unseen questions."""

import numpy as np
import pytest

from lintel.operators import vectors
from lintel.operators.frames import create_local_dataframe
from lintel.plans.similar.retrieval import (
    embedding_index_search,
    listing_text_retrieval,
)
from tests.odd_rows import BASE_LISTING, BASE_TIMESTAMP
from tests.support import add_rows, assert_rows, read_table_rows


def cosine_similarities(queries: list, items: list) -> np.ndarray:
    left, right = (
        np.array(matrix) / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (queries, items)
    )
    return left @ right.T


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_exact_search_with_broadcast_and_tiled_strategies(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(vectors, "VECTORS_PER_TILE", 16)
    items, queries = (
        np.random.default_rng(size).normal(size=(size, 8)).tolist() for size in (70, 20)
    )
    items += [items[0]] * 5
    expected = [
        (query_id, rank, int(item_id), float(scores[item_id]))
        for query_id, scores in enumerate(cosine_similarities(queries, items))
        for rank, item_id in enumerate(
            np.argsort(-scores.round(9), kind="stable")[:4], start=1
        )
    ]
    input_dfs = (
        create_local_dataframe(
            spark, enumerate(matrix), "id bigint, vector array<double>"
        )
        for matrix in (items, queries)
    )
    assert_rows(vectors.exact_search(*input_dfs, 4, max_broadcast), expected)


def test_index_search_covers_all_valid_vectors_and_meets_recall_target(spark, tables):
    valid_vectors = {
        row["vec_id"]: vector
        for row in read_table_rows(tables, "embeddings")
        if len(vector := row["embedding"] or []) == 64
        and None not in vector
        and 0 < np.abs(vector).sum() < np.inf
    }
    matrix = cosine_similarities(*[list(valid_vectors.values())] * 2)
    np.fill_diagonal(matrix, -2)
    index_by_id = {vec_id: i for i, vec_id in enumerate(valid_vectors)}
    top_scores = np.sort(matrix)[:, -5:]

    results = embedding_index_search(spark, tables).collect()
    assert_rows(
        [row[:2] for row in results],
        [(vec_id, rank) for vec_id in valid_vectors for rank in range(1, 6)],
    )
    assert len({(row.vec_id, row.neighbour_id) for row in results}) == len(results)
    exact_scores = [
        matrix[index_by_id[row.vec_id], index_by_id[row.neighbour_id]]
        for row in results
    ]
    assert [row.similarity for row in results] == pytest.approx(exact_scores)
    assert np.mean(exact_scores) >= top_scores.mean() - 0.04
    assert (
        np.mean(
            [
                row.similarity >= top_scores[index_by_id[row.vec_id], 0] - 1e-9
                for row in results
            ]
        )
        >= 0.7
    )


def test_candidate_count_stays_bounded_as_the_index_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vectors, "VECTORS_PER_SHARD", 4096)
    monkeypatch.setattr(vectors, "VECTORS_PER_TILE", 5000)
    monkeypatch.setattr(vectors, "CANDIDATES", 600)
    candidate_counts = []
    for size in (3000, 30_000):
        items = (
            np.random.default_rng(size)
            .normal(size=(size, 16))
            .astype(np.float32)
            .tolist()
        )
        vectors_df = create_local_dataframe(
            spark, enumerate(items), "id bigint, vector array<float>"
        )
        index, queries_df = vectors.VectorIndex(
            spark, str(tmp_path / str(size))
        ), vectors_df.filter("id < 300")
        index.build(vectors_df.filter("id >= 300"), 5)
        true_neighbours = (
            np.argsort(-cosine_similarities(items[:300], items[300:]))[:, :5] + 300
        )
        hits = [
            row.id in true_neighbours[row.query_id]
            for row in index.search(queries_df, 5).collect()
        ]
        assert len(hits) == 1500 and np.mean(hits) >= 0.55
        candidate_counts.append(index.reach(queries_df, 5, recall=0.6).candidates)
    assert candidate_counts[1] <= 1.5 * candidate_counts[0]


def test_index_search_with_fewer_than_k_vectors(spark, data_dir):
    add_rows(data_dir, "embeddings", [(n, [1.0] * 64, None) for n in range(3)])
    expected_pairs = [(a, b) for a in range(3) for b in range(3) if a != b]
    assert_rows(
        embedding_index_search(spark, data_dir).select("vec_id", "neighbour_id"),
        expected_pairs,
    )


def test_arabic_question_retrieves_english_titles_by_semantic_similarity(
    spark, tmp_path
):
    titles_by_type = {
        "Villa": ("villa", "فيلا مميزة"),
        "Apartment": ("flat", "شقة مميزة"),
        "Chalet": ("chalet", None, "?"),
    }
    ads = [
        (title, property_type)
        for property_type, titles in titles_by_type.items()
        for title in titles
        for _ in range(4)
    ]
    rows = [
        {
            **BASE_LISTING,
            "listing_id": n,
            "title": title,
            "property_type": property_type,
        }
        for n, (title, property_type) in enumerate(ads)
    ]
    add_rows(tmp_path, "listings", rows)
    # Synthetic chat messages.
    add_rows(
        tmp_path,
        "questions",
        [(1, BASE_TIMESTAMP, "محتاج فيلا", None), (2, BASE_TIMESTAMP, None, None)],
    )
    results = listing_text_retrieval(spark, tmp_path).collect()
    assert [(row.question_id, row.property_type) for row in results] == [
        (1, "Villa")
    ] * 5
    assert "villa" in {row.title for row in results}
