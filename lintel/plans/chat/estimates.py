"""Price estimates for the homes described in chat questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.frames import with_size_stats, repartition_for_parallelism
from lintel.operators.joins import null_safe_join
from lintel.operators.ranking import top_per_group
from lintel.plans.chat.answers import as_asks, with_scopes
from lintel.plans.chat.filters import NUMBER, amount_value, read_filters
from lintel.plans.market.titles import with_strict_title_signals
from lintel.plans.pricing.registry import PriceModel
from lintel.plans.pricing.scoring import to_rounded_price
from lintel.plans.pricing.training import get_or_train_model
from lintel.schemas import SEGMENT_KEY
from lintel.sources.inputs import read_tables
from lintel.sources.warehouse import Warehouse

# Regex for the unit that follows the number, for each size attribute.
SIZE_UNIT_PATTERNS = {
    "area": "m²|m2|sqm|متر",
    "bedrooms": "bed|غرف",
    "bathrooms": "bath|حمام",
}


def _get_typical_homes(listings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the (location, type) segment with the most listings per ``scope``, with its typical area and rooms."""
    segments = listings.filter("area > 0 AND bedrooms >= 0 AND bathrooms >= 0").groupBy(
        *SEGMENT_KEY
    )
    segment_stats = segments.agg(
        F.count("*").alias("listings"),
        F.round(F.exp(F.avg(F.log("area")))).alias("area"),
        *(
            F.round(F.avg(room_column)).alias(room_column)
            for room_column in ("bedrooms", "bathrooms")
        ),
    )
    scoped_stats = with_scopes(segment_stats, terms).select(
        F.explode("scopes").alias("scope"), *segment_stats.columns
    )
    return with_size_stats(
        top_per_group(scoped_stats, ["scope"], 1, F.desc("listings"), *SEGMENT_KEY)
    )


def _extract_size_or_default(size: str) -> Column:
    return F.coalesce(
        amount_value(
            F.regexp_extract(
                "text", f"({NUMBER})[ -]?(?:{SIZE_UNIT_PATTERNS[size]})", 1
            )
        ),
        size,
    )


def estimate_prices(
    questions: DataFrame,
    terms: DataFrame,
    listings: DataFrame,
    compounds: DataFrame,
    model: PriceModel,
) -> DataFrame:
    """Estimate a price for each question that specifies a property type and a place with matching listings.

    Each row has the parsed attributes, the estimated price, and whether that is below the question's budget.
    Unspecified area and room counts default to the segment's typical values.
    """
    requests = as_asks(read_filters(questions, terms)).filter(
        "property_type IS NOT NULL AND size(places) > 0"
    )
    requests = requests.select("question_id", "scope", "text", "max_price")
    homes = null_safe_join(
        requests, _get_typical_homes(listings, terms), ["scope"], "inner"
    )
    features = homes.withColumns(
        {
            "title": F.col("text"),
            **{size: _extract_size_or_default(size) for size in SIZE_UNIT_PATTERNS},
        }
    )
    return model.score(with_strict_title_signals(features, compounds)).select(
        "question_id",
        *SEGMENT_KEY,
        "compound",
        *SIZE_UNIT_PATTERNS,
        to_rounded_price().alias("price_egp"),
        (to_rounded_price() < F.col("max_price")).alias("within_budget"),
    )


def chat_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the home described in each question with the released model, and flag whether it is within budget."""
    questions, *other_tables = read_tables(
        spark, data_dir, "questions", "question_terms", "listings", "compounds"
    )
    return estimate_prices(
        repartition_for_parallelism(questions),
        *other_tables,
        get_or_train_model(data_dir, Warehouse.of(spark)),
    )
