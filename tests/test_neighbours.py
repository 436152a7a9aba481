"""Test shuffle volume and edge cases of the nearest-neighbour search. All test data is synthetic."""

import pytest

from lintel.operators import neighbours
from lintel.operators.frames import create_local_dataframe
from lintel.operators.neighbours import with_nearest_neighbours
from lintel.plans.similar.comparables import (
    find_listing_comparables,
    find_request_comparables,
)
from tests.support import assert_rows, get_shuffle_row_counts

HOMES_SCHEMA = "id int, key string, area int, bedrooms int, bathrooms int"
LISTINGS_SCHEMA = "listing_id long, price long, location string, property_type string, area int, bedrooms int, bathrooms int"


def test_small_group_needs_one_probe_per_query_and_one_result_shuffle(
    spark, as_if_large
):
    homes_df = create_local_dataframe(
        spark, [(n, "a", 50 * n, 2, 1) for n in range(1, 21)], HOMES_SCHEMA
    )
    result_df = with_nearest_neighbours(homes_df, homes_df, ["key"], 2)
    neighbour_ids = {
        row.id: [neighbour.id for neighbour in row.nearest]
        for row in result_df.collect()
    }
    assert neighbour_ids == {n: [n, n - 1 or 2] for n in range(1, 21)}
    assert get_shuffle_row_counts(result_df, "radius", "bucket") == [20]
    assert len(get_shuffle_row_counts(result_df, "distance")) == 1
    assert get_shuffle_row_counts(result_df, "nearest") == []


def test_skewed_query_point_is_split_across_salt_buckets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbours, "WANTED_PER_LANE", 10)
    homes_df = create_local_dataframe(
        spark, [(n, "a", 100 if n < 80 else 120, 2, 1) for n in range(81)], HOMES_SCHEMA
    )
    result_df = with_nearest_neighbours(homes_df, homes_df, ["key"], 2).select(
        "id", "nearest.id"
    )
    assert_rows(result_df, [*((n, [0, 1]) for n in range(80)), (80, [80, 0])])
    assert get_shuffle_row_counts(result_df, "_rows") == [9 + 1]


def test_null_keys_match_and_only_zero_variance_features_may_be_null(spark):
    homes_df = create_local_dataframe(
        spark,
        [(1, None, 100, 2, 1), (2, "", 100, 2, 1), (3, None, 110, 3, 1)],
        HOMES_SCHEMA,
    )
    queries = [
        (1, None, 109, 3, 1),
        (1, None, 109, 3, 1),
        (2, "", 90, 2, None),
        (3, "", None, 2, 1),
        (4, "b", 90, 2, 1),
    ]
    result_df = with_nearest_neighbours(
        create_local_dataframe(spark, queries, HOMES_SCHEMA), homes_df, ["key"], 2
    )
    assert_rows(
        result_df.select("id", "nearest.id"),
        [(1, [3, 1]), (1, [3, 1]), (2, [2]), (3, None), (4, None)],
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_comparables_keep_duplicates_and_exclude_invalid_listings(spark, copies):
    duplicate_rows = [
        (1, 10, "a", "Villa", 100, 2, 1),
        (2, 20, "a", "Villa", 120, 2, 1),
    ] * copies
    invalid_rows = [
        (3, 30, None, "Villa", 100, 2, 1),
        (4, 0, "a", "Villa", 100, 2, 1),
        (5, 50, "a", "Villa", 100, None, 1),
    ]
    result_df = find_listing_comparables(
        create_local_dataframe(spark, duplicate_rows + invalid_rows, LISTINGS_SCHEMA)
    )
    assert_rows(
        result_df,
        [(n, rank, 3 - n, 2.0, 30 - 10 * n) for n in (1, 2) for rank in (1, 2)]
        * copies,
    )


def test_search_radius_lookup_shuffles_one_interval_per_k_homes(spark, as_if_large):
    homes_df = create_local_dataframe(
        spark, [(n, "a", 100 + n, 2, 1) for n in range(30)], HOMES_SCHEMA
    )
    result_df = with_nearest_neighbours(
        create_local_dataframe(spark, [(1, "a", 114, 2, 1)], HOMES_SCHEMA),
        homes_df,
        ["key"],
        5,
    ).select("nearest.id")
    assert_rows(result_df, [([14, 13, 15, 12, 16],)])
    assert get_shuffle_row_counts(result_df, "around") == [6]


def test_request_comparables_match_brute_force_inside_and_outside_the_area_range(spark):
    areas = {n: 40 + n * n % 211 for n in range(303)} | dict.fromkeys(
        range(303, 311), 100
    )
    listings_df = create_local_dataframe(
        spark,
        [(n, n + 1, "a", "Villa", area, 2, 1) for n, area in areas.items()],
        LISTINGS_SCHEMA,
    )
    requests = [(n, "a", n / 2) for n in range(600)] + 2 * [
        (600, None, 90.0),
        (601, "b", 90.0),
    ]
    requests_df = create_local_dataframe(
        spark, requests, "request_id long, location string, area double"
    ).selectExpr(
        "*",
        "'ok' AS status",
        "'Villa' AS property_type",
        "2D AS bedrooms",
        "1D AS bathrooms",
    )

    def get_expected_comparables(location: str | None, area: float) -> tuple:
        ids = sorted(areas, key=lambda n: abs(areas[n] - area))[:5]
        return (ids, sorted(ids)[2] + 1.0) if location == "a" else ([], None)

    assert_rows(
        find_request_comparables(requests_df, listings_df),
        [(n, *get_expected_comparables(*request)) for n, *request in requests],
    )
