"""Find comparable homes: nearest neighbours by area and room counts within the same location and property type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.operators.frames import materialise
from lintel.operators.neighbours import DISTANCE_COLUMNS, with_nearest_neighbours
from lintel.plans.pricing.requests import read_requests
from lintel.schemas import SEGMENT_KEY
from lintel.sources.inputs import read_table

NUM_COMPARABLES = 5


def _select_valid_listings(listings: DataFrame) -> DataFrame:
    valid_df = listings.filter("price > 0 AND area > 0").dropna(
        subset=[*SEGMENT_KEY, *DISTANCE_COLUMNS]
    )
    return valid_df.selectExpr(
        "listing_id AS id", "price", *SEGMENT_KEY, *DISTANCE_COLUMNS
    )


def find_listing_comparables(
    listings: DataFrame, k: int = NUM_COMPARABLES
) -> DataFrame:
    """Return each listing's ``k`` nearest neighbours, one row per pair, excluding self-matches."""
    valid_df = _select_valid_listings(listings)
    # Fetch k + 1 neighbours because the results may include the listing itself.
    neighbours_df = with_nearest_neighbours(
        valid_df.drop("price").withColumnRenamed("id", "listing_id"),
        valid_df,
        SEGMENT_KEY,
        k + 1,
    )
    comparables_expr = (
        f"slice(filter(nearest, other -> other.id != listing_id), 1, {k})"
    )
    return neighbours_df.selectExpr(
        "listing_id", f"posexplode({comparables_expr}) AS (position, other)"
    ).selectExpr(
        "listing_id",
        "position + 1 AS rank",
        "other.id AS comparable_id",
        "other.distance",
        "other.price AS comparable_price",
    )


def find_request_comparables(
    parsed_requests: DataFrame, listings: DataFrame, k: int = NUM_COMPARABLES
) -> DataFrame:
    """Return the IDs and median price of the ``k`` nearest listings for each valid request."""
    valid_requests_df = materialise(
        parsed_requests.filter("status = 'ok'").select(
            "request_id", *SEGMENT_KEY, *DISTANCE_COLUMNS
        )
    )
    neighbours_df = with_nearest_neighbours(
        valid_requests_df, _select_valid_listings(listings), SEGMENT_KEY, k
    )
    return neighbours_df.selectExpr(
        "*", "sort_array(nearest.price) AS prices", "size(nearest) AS n"
    ).selectExpr(
        "request_id",
        "coalesce(nearest.id, array()) AS comparable_ids",
        "get(prices, int((n - 1) / 2)) / 2 + get(prices, int(n / 2)) / 2 AS median_price",
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing, recommend the five most similar homes with the same location and property type."""
    return find_listing_comparables(read_table(spark, data_dir, "listings"))


def request_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest listings and their median price for each price request."""
    return find_request_comparables(
        read_requests(spark, data_dir), read_table(spark, data_dir, "listings")
    )
