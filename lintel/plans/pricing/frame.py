"""Listing filters and train/test splits for the price model."""

from __future__ import annotations

import logging
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import row_hash
from lintel.functions.listing import PROPERTY_TYPES
from lintel.functions.places import normalize_location_spelling
from lintel.functions.text import strip
from lintel.operators.frames import repartition_for_parallelism
from lintel.operators.joins import null_safe_join
from lintel.operators.quantiles import exact_quantiles
from lintel.plans.market.distribution import PRICE_TRIM_QUANTILES, compute_price_fences
from lintel.schemas import SEGMENT_KEY, SILVER_FIELDS
from lintel.sources.inputs import read_table
from lintel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEED = 42
# Exclude whole buildings, which are priced differently from individual homes.
MODEL_TYPES = [name for name in PROPERTY_TYPES if name != "Building"]
# In EGP per square metre. Lower prices are rents or deposits.
MIN_UNIT_PRICE = 5000
# Listings are assigned to folds by ID. Fold 0 is held out for testing.
NUM_FOLDS = 5
FRAME_COLUMNS = ("listing_id", *SILVER_FIELDS, "property_type", "log_price")


def fold_of_listing() -> Column:
    return F.pmod("listing_id", F.lit(NUM_FOLDS))


def split_of_listing() -> Column:
    return F.when(fold_of_listing() == 0, "test").otherwise("train")


def _preprocess_listings(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {
            "location": normalize_location_spelling(strip("location")),
            "log_price": F.log1p("price"),
        }
    )


class ModelRowFilter:
    """The model's named ``filters``, in the order they apply to the output of :meth:`with_fences`.

    The price cutoffs and outlier fences are each computed from the listings that pass the preceding filters.
    """

    def __init__(self, listings: DataFrame):
        is_complete = "location IS NOT NULL AND price >= 0 AND area >= 0 AND bedrooms >= 0 AND bathrooms >= 0"
        self.filters = {
            "complete": F.expr(is_complete),
            "known_type": F.col("property_type").isin(MODEL_TYPES),
        }

        cutoffs = exact_quantiles(
            listings.filter(self.passes), [], F.col("price"), PRICE_TRIM_QUANTILES
        ).first()
        self.filters["price_trim"] = (
            F.col("price").between(cutoffs.low_cut, cutoffs.high_cut)
            if cutoffs
            else F.lit(False)
        )
        self.filters["unit_price"] = F.try_divide("price", "area") >= MIN_UNIT_PRICE

        # Preprocessing is expensive and never makes a location null, so it runs after the filters.
        self.fences = compute_price_fences(
            _preprocess_listings(listings.filter(self.passes))
        )
        self.filters["segment_fence"] = F.expr(
            "log_price BETWEEN low_fence AND high_fence"
        )

    @property
    def passes(self) -> Column:
        return reduce(and_, self.filters.values())

    def with_fences(self, listings: DataFrame) -> DataFrame:
        """Return all listings with a normalised ``location``, ``log_price`` and their segment's outlier fences."""
        return null_safe_join(_preprocess_listings(listings), self.fences, SEGMENT_KEY)


def model_rows(listings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return complete listings of known types, excluding price outliers overall or within their location and type."""
    row_filter = ModelRowFilter(listings)
    return (
        row_filter.with_fences(repartition_for_parallelism(listings))
        .filter(row_filter.passes)
        .select(*FRAME_COLUMNS, *extra_columns)
    )


def build_filter_funnel(listings: DataFrame) -> DataFrame:
    """Count the input and output rows of each filter in a single pass."""
    row_filter = ModelRowFilter(listings)
    rows = row_filter.with_fences(listings)
    filters = row_filter.filters
    row_counts = F.array(
        F.count("*"), *map(F.count_if, accumulate(filters.values(), and_))
    )
    return (
        rows.agg(row_counts.alias("survivors"))
        .select(
            "survivors", F.posexplode(F.lit(list(filters))).alias("position", "step")
        )
        .selectExpr(
            "position + 1 AS step_no",
            "step",
            "survivors[position] AS rows_in",
            "survivors[position + 1] AS rows_out",
        )
        .withColumn("removed", F.col("rows_in") - F.col("rows_out"))
    )


def split_by_ad(
    listings: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign ``split`` by content hash, so duplicate ads share a split and assignment is independent of other rows."""
    scaled_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_hash(*SILVER_FIELDS)), 1)
        / 2.0**63
    )
    return listings.withColumn(
        "split", F.when(scaled_hash < test_fraction, "test").otherwise("train")
    )


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filtered listings for the price model and log the number of segment outliers removed."""
    listings = read_table(spark, data_dir, "listings")
    row_filter = ModelRowFilter(listings)
    outlier_observation = Observation()
    *earlier_filters, within_fences = row_filter.filters.values()
    filtered = (
        row_filter.with_fences(listings)
        .filter(reduce(and_, earlier_filters))
        .observe(outlier_observation, F.count_if(~within_fences).alias("removed"))
        .filter(within_fences)
    )
    stored = (
        Warehouse.of(spark)
        .table("model_frame")
        .overwrite(filtered.select(*FRAME_COLUMNS))
    )
    log.info(
        "The segment fences removed %d listings.",
        0 if stored.isEmpty() else outlier_observation.get["removed"],
    )
    return stored


def model_frame_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many listings each of the model's filters removes."""
    return build_filter_funnel(read_table(spark, data_dir, "listings"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 train/test split, keeping duplicates of an ad in the same split."""
    return split_by_ad(read_table(spark, data_dir, "listings")).select(
        "listing_id", "split"
    )
