"""Test operators against brute-force reference implementations on skewed inputs."""

import math
import random
import re
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from lintel.operators import similar_sets
from lintel.operators.components import connected_components
from lintel.operators.frames import create_local_dataframe, materialise
from lintel.operators.joins import null_safe_join, salted_join
from lintel.operators.keywords import with_keywords
from lintel.operators.neighbours import with_nearest_neighbours
from lintel.operators.quantiles import exact_quantiles
from lintel.operators.ranges import top_k_in_range, aggregate_in_range
from lintel.operators.ranking import with_row_number
from lintel.operators.runs import find_value_runs
from tests.support import assert_rows, settings


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test inputs still run in multiple tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def reference_connected_components(edges) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_local_dataframe(spark, [("a",), (None,), ("c",)], "key string")
    lookup_df = create_local_dataframe(
        spark, [("a", 1), (None, 2)], "key string, fact int"
    )
    assert_rows(
        null_safe_join(left_df, lookup_df, ["key"]), [("a", 1), (None, 2), ("c", None)]
    )


def test_salted_join_returns_each_pair_exactly_once(spark):
    left_df = spark.range(1200).selectExpr("id AS a", "1 AS key", "1200 AS size")
    right_df = spark.range(3).selectExpr("id AS b", "1 AS key", "1200 AS size")
    pairs_df = salted_join(left_df, right_df, ["key"], "size", F.col("a")).select(
        "a", "b"
    )
    assert_rows(pairs_df, [(a, b) for a in range(1200) for b in range(3)])


def test_exact_quantiles_match_numpy_for_large_groups(spark, draw, as_if_large):
    groups = {
        "hot": [
            draw.choice([5_000_000, draw.randrange(4_999_000, 5_001_000)])
            for _ in range(701)
        ],
        "wide": [-(10**15), -3, 0, 0, 1, 10**18],
        None: [7],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("only null", None)]
    quantiles = {"low": 0.01, "middle": 0.5, "top": 1.0}
    result_df = exact_quantiles(
        create_local_dataframe(spark, rows, "key string, value bigint"),
        ["key"],
        F.col("value"),
        quantiles,
    )
    expected = [
        (key, len(xs), *np.quantile(xs, list(quantiles.values())).tolist())
        for key, xs in groups.items()
    ]
    assert_rows(result_df, expected)


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large, many_tasks):
    df = spark.range(300).selectExpr("id >= 290 AS key", "id").repartition(3)
    assert_rows(
        with_row_number(df, ["key"], "id"),
        [(n >= 290, n, n % 290 + 1) for n in range(300)],
    )


def test_value_runs_are_merged_across_partitions_of_a_large_group(
    spark, draw, many_tasks
):
    values = {
        1: [1] * 150 + [draw.choice([1, 1, 1, 2]) for _ in range(250)],
        2: [4, 4, 5, 4],
        3: [9],
    }
    rows = [
        (key, n // 100, n, value)
        for key, series in values.items()
        for n, value in enumerate(series)
    ]
    expected = []
    for key in values:
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[3]
            )
        ]
        for index, run in enumerate(runs):
            previous_value = runs[index - 1][0][3] if index else None
            next_start = runs[index + 1][0][1] if index + 1 < len(runs) else None
            expected.append(
                (
                    key,
                    index + 1,
                    run[0][3],
                    previous_value,
                    run[0][1],
                    next_start,
                    len(run),
                )
            )
    with_duplicates_df = create_local_dataframe(
        spark, rows + rows[::7], "key int, time int, id int, value int"
    )
    assert_rows(
        find_value_runs(
            with_duplicates_df, ["key"], "time", "id", "value", max_rows_per_window=50
        ),
        expected,
    )


@pytest.mark.parametrize("whole_words", [False, True])
@pytest.mark.parametrize("max_inline_entries", [100, 0])
def test_keyword_matching_with_regex_and_join_strategies(
    spark, draw, whole_words, max_inline_entries
):
    keywords = [
        "ab",
        "ab c",
        "abc",
        "b",
        "c.",
        "(a",
        "ab c ab",
        "\\",
        "ش",
        "ي🏠",
        "🏠",
        " c",
        "]-^",
    ]
    fragments = ["ab", "ab", "c", " ", " ", ".", "(", "\\", "ش", "ي", "🏠", "]-^"]
    texts = [None, "", *("".join(draw.choices(fragments, k=9)) for _ in range(200))]
    build_pattern = (r"(?<!\w){}(?!\w)" if whole_words else "{}").format
    expected = [
        (
            text,
            [
                word
                for word in keywords
                if re.search(build_pattern(re.escape(word)), text or "")
            ],
        )
        for text in texts
    ]

    texts_df = create_local_dataframe(spark, zip(texts), "text string")
    keywords_df = create_local_dataframe(
        spark, enumerate(keywords), "position int, keyword string"
    )
    result_df = with_keywords(
        texts_df, F.col("text"), keywords_df, "found", whole_words, max_inline_entries
    )
    assert_rows(result_df.select("text", "found.keyword"), expected)


def test_connected_components_resolve_long_chains_across_partitions(
    spark, draw, many_tasks
):
    chain = draw.sample(range(1000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1500, 1600)),
        (3001, 3000),
    ]
    edge_rows = [(*edge, draw.randrange(100)) for edge in edges]
    result_df = connected_components(
        create_local_dataframe(
            spark, edge_rows, "left_id bigint, right_id bigint, locality bigint"
        )
    )
    assert_rows(result_df, reference_connected_components(edges).items())


def test_range_queries_match_brute_force(spark, draw):
    rows = [
        (
            n,
            draw.sample([1, 2, 3], 2),
            draw.choice([None, 0, *range(90, 130)]),
            draw.randrange(9_900, 10_200),
        )
        for n in range(400)
    ]
    bounds = (
        [None, 1, 97, 128, 2**31],
        [None, 9_990, 10_001],
        [None, 0, 10_000, 10_050],
    )
    queries = list(
        {(draw.randint(1, 4), *map(draw.choice, bounds)) for _ in range(120)}
    )

    def find_matches(
        scope, area_from, price_from, price_to=None
    ) -> list[tuple[int, int]]:
        candidates = (
            row
            for row in rows
            if scope in row[1] and (area_from is None or (row[2] or 0) >= area_from)
        )
        max_price = math.inf if price_to is None else price_to
        return sorted(
            (price, n)
            for n, _, _, price in candidates
            if (price_from or 0) <= price <= max_price
        )

    listings_df = create_local_dataframe(
        spark, rows, "id int, scopes array<int>, area int, price bigint"
    )
    queries_df = create_local_dataframe(
        spark,
        queries,
        "scope int, area_from bigint, price_from bigint, price_to bigint",
    )
    lower_bounds = {"area": "area_from", "price": "price_from"}

    expected_top_k = {
        (*query[:3], *row, rank)
        for query in queries
        for rank, row in enumerate(find_matches(*query[:3])[:3], start=1)
    }
    assert_rows(
        top_k_in_range(listings_df, queries_df, lower_bounds, 3, ["price", "id"]),
        expected_top_k,
    )
    prices = {query: [price for price, _ in find_matches(*query)] for query in queries}
    expected_totals = [
        (*query, len(xs), float(sum(xs)), min(xs), max(xs))
        for query, xs in prices.items()
        if xs
    ]
    assert_rows(
        aggregate_in_range(listings_df, queries_df, lower_bounds, "price", "price_to"),
        expected_totals,
    )


@pytest.mark.parametrize("bathrooms", [(1, 2, 3), (2,)])
def test_nearest_neighbours_match_brute_force(spark, draw, bathrooms):
    def generate_home(key: str) -> tuple:
        return (
            key,
            draw.choice([100, 100, draw.randint(1, 400)]),
            draw.randint(1, 4),
            draw.choice(bathrooms),
        )

    homes = [(n, *generate_home("hot" if n > 9 else "ab"[n > 2])) for n in range(500)]
    queries = [
        (n, *generate_home(draw.choice(["hot", "hot", "a", "b", "none"])))
        for n in range(60)
    ] + [(60, "hot", 10**6, 0, 9)]
    stddevs = np.std([row[2:] for row in homes], axis=0)

    def find_nearest_ids(query: tuple) -> list[int] | None:
        def distance(row: tuple) -> float:
            return round(
                math.hypot(
                    *((a - b) / s for a, b, s in zip(query[2:], row[2:], stddevs) if s)
                ),
                9,
            )

        return [
            row[0]
            for row in sorted(
                (row for row in homes if row[1] == query[1]), key=distance
            )[:5]
        ] or None

    schema = "id int, key string, area int, bedrooms int, bathrooms int"
    result_df = with_nearest_neighbours(
        create_local_dataframe(spark, queries, schema),
        create_local_dataframe(spark, homes, schema),
        ["key"],
        5,
    )
    assert_rows(
        result_df.select("id", "nearest.id"),
        [(query[0], find_nearest_ids(query)) for query in queries],
    )


def test_set_similarity_join_finds_all_matches_in_small_and_large_blocks(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(similar_sets, "POPULATIONS", (20, 60, 120))
    vocabulary, sets = [f"w{n}" for n in range(90)], []
    for block, block_size in enumerate((15, 50, 100, 160)):
        originals = [
            draw.sample(vocabulary, size) for size in (2, 4, 5, 9, 12, 19, 22, 27, 60)
        ]
        for _ in range(block_size):
            sampled_words = [
                word for word in draw.choice(originals) if draw.random() > 0.06
            ] or ["w0"]
            sets.append(
                (
                    block,
                    frozenset(
                        sampled_words + draw.sample(vocabulary, draw.randint(0, 2))
                    ),
                )
            )
    sets += [(3, frozenset([*vocabulary[:9], f"unit{n}"])) for n in range(90)]

    expected_pairs = {
        (left, right): len(a & b) / len(a | b)
        for (left, (block, a)), (right, (other_block, b)) in combinations(
            enumerate(sets), 2
        )
        if block == other_block and 5 * len(a & b) >= 4 * len(a | b)
    }
    rows = [(n, block, [0], sorted(words)) for n, (block, words) in enumerate(sets)]
    sets_df = materialise(
        create_local_dataframe(
            spark, rows, "id bigint, block int, cells array<int>, words array<string>"
        )
    )
    similarity_join = similar_sets.SetSimilarityJoin(sets_df)

    assert_rows(
        similarity_join.pairs(),
        [(*pair, similarity) for pair, similarity in expected_pairs.items()],
    )
    assert_rows(
        similarity_join.components(),
        reference_connected_components(expected_pairs).items(),
    )
    earlier_matches = similarity_join.earlier_matches().collect()
    assert sorted(row.left_id for row in earlier_matches) == sorted(
        {right for _, right in expected_pairs}
    )
    assert all(
        expected_pairs[row.right_id, row.left_id] == row.similarity
        for row in earlier_matches
    )
