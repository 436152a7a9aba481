import random
from itertools import combinations

import pytest

from lintel.llm import jaccard
from lintel.llm.jaccard import JaccardJoin
from lintel.llm.jobs import near_duplicate_documents
from lintel.llm.sql import SHINGLE_COMPONENTS_SQL
from lintel.operators.frames import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows


def shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def generate_near_duplicates(rng):
    """Generate chains and clusters of randomly edited texts, many of them near the similarity threshold."""
    texts = []
    for seed in range(25):
        versions = [generate_text(seed, rng.choice([8, 30, 90, 400])).split()]
        for _ in range(14):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 1 + len(words) // 50)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 2)] = rng.choices(
                    "xyz", k=rng.randint(0, 2)
                )
            versions.append(words)
        texts += map(" ".join, versions)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "percent", "fan"), [(5, 80, 64), (2, 55, 5)])
def test_components_and_pairs_match_brute_force(
    spark, as_if_large, monkeypatch, width, percent, fan
):
    monkeypatch.setattr(jaccard, "MAX_FAN", fan)
    texts = generate_near_duplicates(random.Random(width)) + 2 * EDGE_CASE_TEXTS
    texts += ["a b c d e f g h", "A  B c d e f g h i", "É b", "é b", "é\tB", "b é"]
    sets = [shingles(text, width) for text in texts]
    set_ids, component_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ], list(range(len(sets)))
    edges = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    ]
    for i, j, _ in edges:
        low, high = sorted((component_ids[i], component_ids[j]))
        component_ids = [low if label == high else label for label in component_ids]

    join = JaccardJoin(documents(spark, texts), width, percent)
    assert_rows(join.components(), zip(range(len(sets)), map(len, sets), component_ids))
    assert_rows(join.members(), enumerate(set_ids))
    assert_rows(
        join.pairs(),
        [
            (i, j, similarity)
            for i, j, similarity in edges
            if (set_ids[i], set_ids[j]) == (i, j)
        ],
    )


def test_sample_documents_match_reference_sql(spark, samples):
    assert_matches_sql(
        near_duplicate_documents(spark, str(samples / "sf0.01")),
        SHINGLE_COMPONENTS_SQL,
        samples / "sf0.01",
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    retained_rows = [
        (1, text_a),
        (2, text_b),
        (3, None),
        (4, None),
        (None, text_a),
        (7, text_c),
    ]
    duplicate_rows = [
        (1, text_a),
        (2, text_a + " more"),
        (5, text_b.upper()),
        (7, text_c),
    ]
    schema = "doc_id int, text string"
    input_df, expected_df = (
        with_clashing_columns(create_local_dataframe(spark, rows, schema))
        for rows in (retained_rows + duplicate_rows, retained_rows)
    )
    result_df = JaccardJoin(input_df).one_per_component()
    assert result_df.dtypes == input_df.dtypes
    assert_rows(result_df, expected_df)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_text(0, 150).split()
    size = 1500
    pair_counts = []
    texts = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(size)
    ]
    original_verify = JaccardJoin._verified

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    assert_rows(
        JaccardJoin(documents(spark, texts))
        .components()
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert sum(pair_counts) < 20 * size
