"""Data quality reports on the scraped data and its transformation to silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions import places
from lintel.functions.basics import to_year_month, row_hash
from lintel.functions.text import strip
from lintel.operators.frames import limit_sketch_partitions, repartition_for_parallelism
from lintel.operators.joins import null_safe_join, with_lookup_value
from lintel.plans.lakehouse.silver import passes, with_canonical_location
from lintel.schemas import PLACEHOLDER, RAW_FIELDS
from lintel.sources.inputs import read_table, read_tables

# 2^14 registers give a standard error below 1% in at most 8 KB per sketch.
SKETCH_PRECISION = 14
# Shorter spellings produce false positives in fuzzy matching.
MIN_SUGGESTION_LENGTH = 5


def reconcile_row_counts(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Reconcile row counts per source: ``landed = copies + repeats + rejected + kept``.

    ``copies`` counts duplicate record ids. ``repeats`` counts records whose six raw fields duplicate an earlier
    record from any source. The text columns are shuffled once, and only first occurrences are validated.
    """
    deduplicated = (
        raw.groupBy(*RAW_FIELDS)
        .agg(F.min("record_id").alias("record_id"))
        .withColumn("passed", passes())
    )
    validation_results = with_canonical_location(
        deduplicated, aliases, places.contains_ago("location")
    ).select(
        "record_id",
        "passed",
        (F.col("location") == places.UNKNOWN_LOCATION).alias("unplaced"),
    )
    record_counts = raw.groupBy("record_id", "source").agg(
        F.count("*").alias("landings")
    )
    return (
        record_counts.join(validation_results, "record_id", "left")
        .groupBy("source")
        .agg(
            F.expr("sum(landings) AS landed"),
            F.expr("sum(landings - 1) AS copies"),
            F.expr("count_if(passed IS NULL) AS repeats"),
            F.expr("count_if(NOT passed) AS rejected"),
            F.expr("count_if(passed) AS kept"),
            F.expr("count_if(passed AND unplaced) AS unknown_location"),
        )
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Profile completeness, cardinality and maximum value length per source, month and field."""
    value, row_count = F.col("value"), F.col("count")

    def count_rows_where(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0)).alias(name)

    return (
        raw.select(
            "record_id",
            "source",
            to_year_month("scraped_at").alias("month"),
            *RAW_FIELDS,
        )
        .distinct()
        .unpivot(["source", "month"], list(RAW_FIELDS), "field", "value")
        .groupBy("source", "month", "field", "value")
        .count()
        .groupBy("source", "month", "field")
        .agg(
            F.sum(row_count).alias("records"),
            count_rows_where(value.isNull(), "nulls"),
            count_rows_where(strip(value) == "", "blanks"),
            count_rows_where(value == PLACEHOLDER, "placeholders"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
        .withColumn(
            "filled_share",
            F.expr("(records - nulls - blanks - placeholders) / records"),
        )
    )


def explain_locations(
    raw: DataFrame, aliases: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return each raw location with its canonical name, the rule applied, and whether the name is in the gazetteer."""
    is_invalid_location = places.contains_ago("raw_location")
    raw_locations = (
        raw.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count_distinct("record_id").alias("records"))
        .withColumns(
            {
                "raw_location": F.col("location"),
                "token": places.district_token("location"),
            }
        )
    )
    mapped = with_canonical_location(raw_locations, aliases, is_invalid_location)
    mapped = with_lookup_value(
        mapped,
        F.col("token"),
        aliases.select("alias", F.lit("alias")),
        "rule",
        F.lit("fallback"),
    )
    mapped = with_lookup_value(
        mapped,
        F.col("location"),
        gazetteer.select("location", F.lit(True)),
        "listed",
        F.lit(False),
    )
    rule = F.when(is_invalid_location, "garbage").otherwise(F.col("rule")).alias("rule")
    return mapped.select("raw_location", "records", "token", rule, "location", "listed")


def _deletion_variants_sql(column: str) -> str:
    variants = f"transform(sequence(1, length({column}) + 1), at -> overlay({column}, '', at, 1))"
    return f"explode(array_distinct({variants})) AS shortened"


def suggest_aliases(
    raw: DataFrame, aliases: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Suggest new alias table rows by fuzzy matching unknown district spellings to known ones.

    Uses symmetric deletion: two spellings match if they are equal after deleting at most one character from each.
    This covers a deletion, insertion, substitution or transposition, and allows an equi-join on the variants.
    """
    known = gazetteer.selectExpr("lower(location) AS alias", "location").union(
        aliases.select("alias", "location")
    )
    max_alias_length = known.select(F.max(F.length("alias"))).scalar()
    unknown = (
        raw.filter(~places.is_ad_age("location"))
        .groupBy(places.district_token("location").alias("alias"))
        .agg(F.count_distinct("record_id").alias("records"))
        .join(known, "alias", "left_anti")
        .filter(F.length("alias").between(MIN_SUGGESTION_LENGTH, max_alias_length + 1))
    )
    variants = _deletion_variants_sql("alias")
    matches = null_safe_join(
        unknown.selectExpr("*", variants),
        known.selectExpr("location", variants),
        ["shortened"],
        "inner",
    )
    return matches.select("alias", "location", "records").distinct()


def estimate_distinct_ads(raw: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct ad and location counts per source, by month and overall.

    The monthly HyperLogLog sketches are merged for the overall figures, so the table is scanned once and only
    sketches are shuffled.
    """
    location_hash = F.when(F.col("location").isNotNull(), F.xxhash64("location"))
    monthly = (
        limit_sketch_partitions(raw)
        .groupBy("source", to_year_month("scraped_at").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(row_hash(*RAW_FIELDS), SKETCH_PRECISION).alias("ads"),
            F.hll_sketch_agg(location_hash, SKETCH_PRECISION).alias("locations"),
        )
    )
    return (
        monthly.withColumn("month", F.explode(F.array("month", F.lit("all"))))
        .groupBy("source", "month")
        .agg(
            F.sum("rows").alias("landed_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("ads")).alias("distinct_ads"),
            F.hll_sketch_estimate(F.hll_union_agg("locations")).alias(
                "distinct_locations"
            ),
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts per portal, accounting for every dropped row."""
    return reconcile_row_counts(
        read_table(spark, data_dir, "raw_listings"),
        read_table(spark, data_dir, "place_aliases"),
    )


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each portal's fields by month to detect when a scraper stops delivering usable values."""
    return profile_fields(
        repartition_for_parallelism(read_table(spark, data_dir, "raw_listings"))
    )


def location_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw location is mapped in silver, to help maintain the alias table."""
    return explain_locations(
        *read_tables(spark, data_dir, "raw_listings", "place_aliases", "places")
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for misspelt districts, with the number of records each would correct."""
    return suggest_aliases(
        *read_tables(spark, data_dir, "raw_listings", "place_aliases", "places")
    )


def approx_distinct_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ads and location spellings per portal, by month and overall."""
    return estimate_distinct_ads(read_table(spark, data_dir, "raw_listings"))
