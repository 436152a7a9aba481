"""Test shuffle volume, edge-case rows and boundary values for range aggregation. All test data is synthetic."""

from itertools import product

import pytest

from lintel.operators.frames import create_local_dataframe
from lintel.operators.ranges import MAX_LONG, aggregate_in_range
from tests.support import assert_rows, get_shuffle_row_counts


def compute_range_totals(spark, rows, queries):
    listings_df = create_local_dataframe(
        spark, rows, "scopes array<int>, area int, price bigint"
    ).coalesce(2)
    queries_df = create_local_dataframe(
        spark, queries, "scope int, area_from bigint, price_to bigint"
    )
    return aggregate_in_range(
        listings_df, queries_df, {"area": "area_from"}, "price", "price_to"
    )


def brute_force_range_totals(rows, queries):
    for scope, area_from, price_to in set(queries):
        candidate_prices = (
            price
            for scopes, area, price in rows
            if scope in (scopes or ()) and (area or 0) >= (area_from or -9)
        )
        if prices := [
            price for price in candidate_prices if price_to is None or price <= price_to
        ]:
            yield scope, area_from, price_to, len(prices), float(sum(prices)), min(
                prices
            ), max(prices)


def test_rows_between_the_same_bounds_are_aggregated_before_shuffle(spark, as_if_large):
    rows = [([1, 2], 50 + n % 300, 4_999_000 + n) for n in range(2_000)]
    queries = list(product([1, 2], [None, 101, 201], [None, 4_999_999]))
    result_df = compute_range_totals(spark, rows, queries)
    assert_rows(result_df, brute_force_range_totals(rows, queries))
    assert max(get_shuffle_row_counts(result_df)) <= 4 * len(queries)


def test_handles_adjacent_bounds_and_integer_limits(spark):
    areas = [None, -5, 0, 1, 2, *range(998, 1_008), 2**31 - 1]
    prices = [1, 2, *range(999_998, 1_000_008), MAX_LONG - 1, MAX_LONG]
    rows = 2 * list(product([[1], [], None], areas, prices))
    lower_bounds = [None, 1, 2, 1_000, 1_001, 1_005, 2**31 - 1, 2**31 + 1]
    upper_bounds = [None, -1, 0, 1, 1_000_000, 1_000_001, 1_000_005, MAX_LONG - 1]
    queries = 2 * list(product([1, 2, None], lower_bounds, upper_bounds))
    assert_rows(
        compute_range_totals(spark, rows, queries),
        brute_force_range_totals(rows, queries),
    )


@pytest.mark.parametrize(
    ("rows", "asks"),
    [
        ([], [(1, 50, 9)]),
        ([([1], 100, 5)], []),
        ([([None], 100, 5)], [(None, None, None)]),
    ],
)
def test_returns_no_totals_for_empty_inputs_or_null_scope(spark, rows, asks):
    assert compute_range_totals(spark, rows, asks).collect() == []
