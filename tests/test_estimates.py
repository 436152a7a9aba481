"""Test approximate and partially specified jobs against exact results computed in Python."""

import math
import re
from collections import defaultdict

from lintel.operators import similar_sets
from lintel.plans.lakehouse.quality import approx_distinct_ads
from lintel.plans.market.distribution import approx_price_trim, approx_segment_quantiles
from lintel.plans.pricing.frame import holdout_split, split_by_ad
from lintel.plans.similar.duplicates import reposted_titles_approx, find_reposts
from lintel.schemas import RAW_FIELDS, SILVER_FIELDS
from lintel.sources.inputs import read_table
from tests.odd_rows import BASE_LISTING
from tests.support import add_rows, assert_rows, index_rows_by, read_table_rows


def assert_near_quantile(
    value: int, prices: list[int], q: float, relative_error: float
) -> None:
    rank_tolerance = relative_error * len(prices) + 1
    assert value in prices
    assert sum(price < value for price in prices) <= q * len(prices) + rank_tolerance
    assert sum(price <= value for price in prices) >= q * len(prices) - rank_tolerance


def test_price_trim_returns_approximate_cutoffs_and_exact_counts(spark, samples):
    prices = [
        row["price"]
        for row in read_table_rows(samples / "sf0.1", "listings")
        if row["price"] is not None
    ]
    (result,) = approx_price_trim(spark, samples / "sf0.1").collect()
    assert_near_quantile(result.low_cut, prices, 0.01, 0.001)
    assert_near_quantile(result.high_cut, prices, 0.99, 0.001)
    assert (result.priced, result.kept) == (
        len(prices),
        sum(result.low_cut <= p <= result.high_cut for p in prices),
    )


def test_price_trim_returns_null_cutoffs_without_prices(spark, data_dir):
    add_rows(data_dir, "listings", [{**BASE_LISTING, "listing_id": 1, "price": None}])
    assert_rows(approx_price_trim(spark, data_dir), [(0, None, None, 0)])


def test_segment_quantiles_are_within_tolerance(spark, tables):
    segments = defaultdict(list)
    for row in read_table_rows(tables, "listings"):
        if (row["price"] or 0) > 0 and None not in (
            segment := (row["location"], row["property_type"])
        ):
            segments[segment].append(row["price"])
    results = approx_segment_quantiles(spark, tables).collect()
    assert_rows(
        [row[:3] for row in results],
        [(*segment, len(prices)) for segment, prices in segments.items()],
    )
    for row in results:
        for value, q in zip(row[3:], (0.1, 0.5, 0.9), strict=True):
            assert_near_quantile(value, segments[row[:2]], q, 0.01)


def test_distinct_ad_counts_are_within_five_percent(spark, samples):
    groups = defaultdict(list)
    for row in read_table_rows(samples / "sf0.1", "raw_listings"):
        for month in (f"{row['scraped_at']:%Y-%m}", "all"):
            groups[row["source"], month].append(row)
    results = approx_distinct_ads(spark, samples / "sf0.1").collect()
    assert_rows(
        [row[:3] for row in results],
        [(*group, len(rows)) for group, rows in groups.items()],
    )
    for source, month, _, *estimates in results:
        rows = groups[source, month]
        ads = {tuple(row[field] for field in RAW_FIELDS) for row in rows}
        for estimate, values in zip(
            estimates, (ads, {row["location"] for row in rows} - {None}), strict=True
        ):
            assert abs(estimate - len(values)) <= max(3, 0.05 * len(values))


def test_holdout_split_groups_duplicate_ads_and_is_stable_on_subsets(spark, tables):
    assignments = index_rows_by(holdout_split(spark, tables), "listing_id")
    splits_by_ad = defaultdict(set)
    for row in read_table_rows(tables, "listings"):
        splits_by_ad[tuple(row[field] for field in SILVER_FIELDS)].add(
            assignments[row["listing_id"]].split
        )
    assert all(splits in ({"train"}, {"test"}) for splits in splits_by_ad.values())
    assert abs(
        list(splits_by_ad.values()).count({"test"}) / len(splits_by_ad) - 0.2
    ) <= 2 / math.sqrt(len(splits_by_ad))

    subset = split_by_ad(
        read_table(spark, tables, "listings").filter("area > 150").repartition(7)
    ).collect()
    assert all(row.split == assignments[row.listing_id].split for row in subset)


def test_repost_detection_meets_recall_targets_without_false_positives(
    spark, tables, monkeypatch
):
    titles = {
        row["listing_id"]: (
            row["location"].strip().lower(),
            set(re.findall(r"[^\W_²]+", row["title"].lower())),
        )
        for row in read_table_rows(tables, "listings")
        if row["location"] is not None and row["title"]
    }

    def jaccard_similarity(listing_id: int, other_id: int) -> float:
        (location, a), (other_location, b) = titles[listing_id], titles[other_id]
        return len(a & b) / len(a | b) if location == other_location and a else 0

    max_similarity = {
        listing_id: max(
            (
                jaccard_similarity(listing_id, other_id)
                for other_id in titles
                if other_id < listing_id
            ),
            default=0,
        )
        for listing_id in titles
    }
    exact_reposts = index_rows_by(
        find_reposts(read_table(spark, tables, "listings"), exact=True), "listing_id"
    )
    assert set(exact_reposts) == {
        listing_id for listing_id in titles if max_similarity[listing_id] >= 0.8
    }

    monkeypatch.setattr(similar_sets, "POPULATIONS", (1,))
    approx_reposts = index_rows_by(reposted_titles_approx(spark, tables), "listing_id")
    assert len(approx_reposts) >= 0.9 * len(exact_reposts) and all(
        max_similarity[listing_id] < 1
        for listing_id in exact_reposts.keys() - approx_reposts.keys()
    )
    for listing_id, earlier_id, score in (
        *exact_reposts.values(),
        *approx_reposts.values(),
    ):
        assert earlier_id < listing_id and 0.8 <= score == jaccard_similarity(
            listing_id, earlier_id
        )
