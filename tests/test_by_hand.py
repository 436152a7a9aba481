"""Tests on small synthetic inputs with hand-calculated expected results."""

import json
import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from lintel.operators.frames import create_local_dataframe
from lintel.plans.lakehouse import quality, standardised
from lintel.plans.market import (
    dashboards,
    distribution,
    payments,
    price_index,
    survival,
)
from lintel.plans.pricing import backtest
from lintel.plans.pricing.features import FEATURES
from lintel.plans.scraping import crawls
from lintel.sources.inputs import read_table
from tests.support import add_rows, assert_rows, index_rows_by

JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)
BASE_RAW_ROW = {
    "source": "a",
    "ad_id": 1,
    "scraped_at": JANUARY,
    "landed_at": JANUARY,
    "title": "Villa",
    "location": "Norvale",
}
BASE_RAW_ROW |= {"price": "1,000,000", "area": "100", "bedrooms": "3", "bathrooms": "2"}
BASE_LISTING = {
    "source": "a",
    "listed_at": JANUARY,
    "title": "Villa",
    "location": "Norvale",
    "property_type": "Villa",
}
BASE_LISTING |= {"price": 1_000_000, "area": 100, "bedrooms": 3, "bathrooms": 2}


@pytest.fixture
def folder(tmp_path):
    add_rows(tmp_path, "places", [("Norvale", "North", 1.0, 2.0)])
    add_rows(tmp_path, "place_aliases", [("nv", "Norvale")])
    add_rows(tmp_path, "unit_rates", [("$", "currency", 50.0), ("sqft", "area", 0.1)])
    add_rows(tmp_path, "compounds", [(1, "palms")])
    return tmp_path


def add_raw(data_dir, *overrides):
    add_rows(
        data_dir,
        "raw_listings",
        [
            {**BASE_RAW_ROW, "record_id": n, **override}
            for n, override in enumerate(overrides, 1)
        ],
    )


def add_listings(data_dir, *overrides):
    add_rows(
        data_dir,
        "listings",
        [
            {**BASE_LISTING, "listing_id": n, **override}
            for n, override in enumerate(overrides, 1)
        ],
    )


def test_market_marts(spark, folder):
    add_listings(
        folder,
        {},
        {"price": 2_000_000},
        {"price": 6_000_000, "location": None},
        {"area": 0},
    )
    north = (2, 1.5e6, 15_000.0)
    unknown = (1, 6e6, 60_000.0)
    total = (3, 3e6, 20_000.0)
    expected = [
        ("total", "ALL", "ALL", "ALL", *total),
        ("type", "ALL", "ALL", "Villa", *total),
    ]
    for region, location, metrics in (
        ("North", "Norvale", north),
        ("UNKNOWN", "UNKNOWN", unknown),
    ):
        expected += [
            ("region", region, "ALL", "ALL", *metrics),
            ("location", region, location, "ALL", *metrics),
        ]
        expected += [("location_type", region, location, "Villa", *metrics)]
    assert_rows(dashboards.market_marts(spark, folder), expected)


def test_month_over_month_trend_is_null_after_missing_month(spark, folder):
    later_listings = {"listed_at": FEBRUARY, "price": 3_000_000}, {
        "listed_at": datetime(2025, 4, 30),
        "price": 750_000,
    }
    add_listings(
        folder,
        {},
        {"price": 2_000_000},
        *later_listings,
        {"location": None},
        {"price": 0},
    )
    months = [
        ("2025-01", 2, 15e3, None, 1.0),
        ("2025-02", 1, 30e3, 2.0, 2.0),
        ("2025-04", 1, 7.5e3, None, 0.5),
    ]
    assert_rows(
        distribution.price_trend(spark, folder),
        [("Norvale", *month) for month in months],
    )


def test_reconciliation(spark, folder):
    add_raw(
        folder,
        {},
        {"record_id": 1},
        {"source": "b"},
        {"source": "b", "price": "N/A"},
        {"location": "2 days ago"},
    )
    assert_rows(
        quality.layer_reconciliation(spark, folder),
        [("a", 3, 1, 0, 0, 2, 1), ("b", 2, 0, 1, 1, 0, 0)],
    )


def test_alias_suggestions(spark, folder):
    add_raw(
        folder,
        *(
            {"location": name}
            for name in ("Norvale", "Norvael", "NORVAEL", "Norvle", "Narvile", None)
        ),
    )
    assert_rows(
        quality.alias_suggestions(spark, folder),
        [("norvael", "Norvale", 2), ("norvle", "Norvale", 1)],
    )


def test_payment_plan_summary_uses_latest_record_per_unit(spark, folder):
    def make_unit(unit_id, price, is_cash, down_pct, years):
        plan = {
            "minPrice": price,
            "isCash": is_cash,
            "downPaymentPercentage": down_pct,
            "numberOfInstallmentYears": years,
        }
        return {"id": unit_id, "developer": {"name": "Acme"}, "paymentPlan": plan}

    pages = [make_unit(1, 50, False, 50, 1), make_unit(2, 6, True, 100, 0)], [
        make_unit(1, 2, False, 10, 8),
        make_unit(3, 4, None, 20, 5),
    ]
    bodies = [json.dumps({"total": 3, "results": units}) for units in pages]
    add_rows(
        folder,
        "crawl_pages",
        [
            (n, "apisite", 1, n, JANUARY, 200, "u", body)
            for n, body in enumerate(bodies, 1)
        ],
    )
    assert_rows(
        payments.payment_plan_summary(spark, folder), [("Acme", 3, 4.0, 1, 15.0, 6.5)]
    )


def test_geocoding(spark, folder):
    add_listings(
        folder,
        *({"location": name} for name in (" NORVALE\n", "Nv", "Norvale East", None)),
    )
    matched = ("Norvale", "North", 1.0, 2.0)
    unmatched = ("none", None, None, None, None)
    expected = [
        (1, "name", *matched),
        (2, "alias", *matched),
        (3, *unmatched),
        (4, *unmatched),
    ]
    assert_rows(dashboards.geocode_listings(spark, folder), expected)


def test_standardised_silver(spark, folder):
    in_dollars = {
        "source": "b",
        "price": "$20,300",
        "area": "1,005 sqft",
        "location": "Estate, NV, North",
    }
    untitled = {"title": None}
    unknown_location = {"location": "far field", "price": "١.٥٠٠.٠٠٠"}
    invalid = {"area": "0.5"}, {"price": "9" * 19}, {"bedrooms": "7+"}
    add_raw(
        folder,
        {},
        in_dollars,
        {"price": "1030000"},
        untitled,
        untitled,
        {"title": "?"},
        unknown_location,
        *invalid,
    )
    add_raw(folder, {})
    base_values = 1_000_000, 100, 3, 2, "Norvale", "North", 1.0, 2.0
    expected = [
        (1, "a", "Villa", *base_values, 3, 2),
        (4, "a", None, *base_values, 2, 1),
        (6, "a", "?", *base_values, 1, 1),
    ]
    expected += [
        (7, "a", "Villa", 1_500_000, 100, 3, 2, "Far Field", None, None, None, 1, 1)
    ]
    assert_rows(standardised.silver_standardised(spark, folder), expected)
    assert_rows(spark.table("silver_standardised"), expected)
    assert_rows(
        spark.table("record_homes").select("record_id", "listing_id"),
        enumerate([1, 1, 1, 4, 4, 6, 7], 1),
    )


def test_time_on_market(spark, folder):
    # Ads 1 to 3 close after 1, 5 and 10 days. Ad 4 is still open after 3 days. Ad 2's first price cut is on day 3.
    observations = [
        (1, 0, 9),
        (2, 0, 9),
        (2, 2, 8),
        (2, 4, 7),
        (3, 0, 8),
        (3, 9, 9),
        (4, 14, 9),
        (4, 16, 9),
        (None, 30, 0),
    ]
    add_raw(
        folder,
        *(
            {"ad_id": ad_id, "scraped_at": JANUARY + timedelta(day), "price": str(p)}
            for ad_id, day, p in observations
        ),
    )
    assert_rows(
        survival.ad_time_on_market(spark, folder),
        [("Norvale", "Villa", 4, 3, 1, 16 / 3, 5, 1 / 3, 2 / 16)],
    )


def test_price_index_matches_ordinary_least_squares(spark):
    rng = np.random.default_rng(0)
    areas = rng.integers(50, 400, 90).tolist()
    rows = [
        (f"p{n % 3}", "AB"[n % 2], f"m{rng.integers(3)}", area, rng.normal(15))
        for n, area in enumerate(areas)
    ]
    # Two effects are unidentifiable: m3 shares no segment with other months, and South's area and month are collinear.
    rows += [
        ("p0", "C", "m3", 80, 15.0),
        ("south", "A", "m1", 100, 15.0),
        ("south", "A", "m2", 200, 16.0),
    ]
    regions = {"p0": "North", "p1": "North", "south": "South"}
    expected = []
    for market in ("ALL", "North", "South", "UNKNOWN"):
        market_rows = [
            row for row in rows if market in ("ALL", regions.get(row[0], "UNKNOWN"))
        ]
        months, segments = sorted({row[2] for row in market_rows}), sorted(
            {row[:2] for row in market_rows}
        )
        design = [
            [
                *(r[2] == m for m in months),
                *(r[:2] == s for s in segments),
                math.log1p(r[3]),
            ]
            for r in market_rows
        ]
        effects = np.linalg.lstsq(design, [row[4] for row in market_rows])[0]
        for month, effect in zip(months, effects):
            index = (
                None
                if month == "m3" or (market, month) == ("South", "m2")
                else 100 * math.exp(effect - effects[0])
            )
            listing_count = sum(row[2] == month for row in market_rows)
            expected.append(
                (
                    "total" if market == "ALL" else "region",
                    market,
                    month,
                    listing_count,
                    index,
                )
            )
    listings_df = create_local_dataframe(
        spark,
        rows,
        "location string, property_type string, month string, area int, log_price double",
    )
    gazetteer_df = create_local_dataframe(
        spark, regions.items(), "location string, region string"
    )
    assert_rows(price_index.price_index(listings_df, gazetteer_df), expected)


def test_repeat_listing_index(spark, folder):
    # Ad 1's price is up 10% at its last February observation, and ad 2's falls 20% from February to April. Ad 3 is a
    # 10x outlier, ad 4 is observed once, ad 5's area changes, and no repeat pair links ad 6's months to January.
    observations = [
        (1, 1, 100),
        (1, 2, 150),
        (1, 2, 110),
        (2, 2, 50),
        (2, 4, 40),
        (3, 1, 10),
        (3, 2, 100),
        (4, 3, 7),
    ]
    observations += [(5, 1, 10), (6, 5, 10), (6, 6, 11)]
    overrides = [
        {"ad_id": ad_id, "scraped_at": datetime(2025, month, 1), "price": str(p)}
        for ad_id, month, p in observations
    ]
    add_raw(
        folder,
        *overrides,
        {"ad_id": 5, "scraped_at": FEBRUARY, "price": "15", "area": "150"},
    )
    add_raw(folder, *overrides[:3])
    months = [
        ("2025-01", 1, 100),
        ("2025-02", 2, 110),
        ("2025-04", 1, 88),
        ("2025-05", 1, None),
        ("2025-06", 1, None),
    ]
    expected = [
        (*market, *month)
        for market in (("total", "ALL"), ("region", "North"))
        for month in months
    ]
    assert_rows(price_index.repeat_listing_index(spark, folder), expected)


def test_huge_declared_total_adds_single_missing_page_range(spark, folder):
    fetches = [(1, page, 10**11) for page in (0, 2, 3, 3, 6)] + [
        (2, page, 100) for page in (1, 2, 3)
    ]
    bodies = [
        (crawl_id, page, json.dumps({"total": total, "results": []}))
        for crawl_id, page, total in fetches
    ]
    pages = [
        (n, "apisite", crawl_id, page, JANUARY, 200, "u", body)
        for n, (crawl_id, page, body) in enumerate(bodies)
    ]
    add_rows(folder, "crawl_pages", pages)
    gaps_df = crawls.check_catalogue_completeness(
        read_table(spark, folder, "crawl_pages")
    ).select("crawl_id", "missing_ranges")
    assert dict(gaps_df.collect()) == {1: [(1, 1), (4, 5), (7, 2 * 10**9)], 2: []}


def test_feature_drift(spark):
    constant_features = [f"0D AS {name}" for name in FEATURES[1:]]
    train_df = spark.range(20).selectExpr(
        "double(id div 10) AS area", *constant_features
    )
    requests_df = spark.range(3).selectExpr(
        "'2025-01' AS month", "double(id) AS area", *constant_features
    )
    drift_by_feature = index_rows_by(
        backtest.compute_feature_drift(requests_df, train_df, 0.25), "feature"
    )
    # Bin edges 0 and 1 define three bins, with 10, 10 and 0 training rows and one request each.
    psi = sum(
        (1 / 3 - share) * math.log(1 / 3 / share)
        for share in (10.5 / 21.5, 10.5 / 21.5, 0.5 / 21.5)
    )
    assert_rows(
        [drift_by_feature["area"]], [("2025-01", "area", 3, 20, 1.0, 0.5, psi, True)]
    )
    assert (
        set(drift_by_feature) == set(FEATURES)
        and not drift_by_feature["bedrooms"].drifted
    )


@pytest.mark.parametrize(
    "job",
    [
        backtest.price_model_backtest,
        backtest.request_drift,
        price_index.hedonic_price_index,
        price_index.repeat_listing_index,
        standardised.silver_standardised,
        survival.ad_time_on_market,
    ],
)
def test_returns_empty_result_when_no_rows_are_valid(spark, folder, job):
    add_raw(folder, {"price": None})
    add_listings(folder, {"price": None})
    add_rows(
        folder,
        "price_requests",
        [(1, JANUARY, json.dumps({**BASE_LISTING, "listed_at": None}))],
    )
    assert job(spark, folder).collect() == []
