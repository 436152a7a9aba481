"""Extractors for the two JSON portals: a paginated catalogue API, and result pages with an embedded payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions import html, json
from lintel.functions.html import Selector
from lintel.operators.frames import (
    materialise,
    with_size_stats,
    repartition_for_parallelism,
    with_columns_once,
)
from lintel.operators.joins import null_safe_join
from lintel.plans.scraping.portal import (
    export_listing_file,
    get_fetched_pages,
    explode_with_position,
)
from lintel.session import set_conf_if_unset
from lintel.sources.inputs import read_table
from lintel.sources.warehouse import Warehouse

PAGE_COLUMNS = ("page_id", "crawl_id", "page_no", "url")

CATALOGUE_RECORD = """struct<
    id bigint, title string, subtitle string, propertyType string, finishing string, unitArea double,
    numberOfBedrooms int, numberOfBathrooms int, hasOffer boolean, saleType string, hasMortgage boolean,
    portalSelection boolean, readyBy string,
    compound struct<name string>, area struct<name string>, developer struct<name string>,
    paymentPlan struct<
        minPrice double, minDownPayment double, minInstallment double, numberOfInstallmentYears int,
        isCash boolean, downPaymentPercentage double, frequency string
    >
>"""

# Output columns of the catalogue listing file, mapped to their source expressions.
CATALOGUE_FIELDS = {
    "id": "record.id",
    "title": "record.title",
    "subtitle": "record.subtitle",
    "property_type": "record.propertyType",
    "finishing": "record.finishing",
    "area": "record.unitArea",
    "beds": "record.numberOfBedrooms",
    "baths": "record.numberOfBathrooms",
    "has_offer": "record.hasOffer",
    "sale_type": "record.saleType",
    "compound": "record.compound.name",
    "location": "record.area.name",
    "developer": "record.developer.name",
    "price": "record.paymentPlan.minPrice",
    "down_payment": "record.paymentPlan.minDownPayment",
    "installment": "record.paymentPlan.minInstallment",
    "payment_years": "record.paymentPlan.numberOfInstallmentYears",
    "is_cash": "record.paymentPlan.isCash",
    "ready_by": "left(record.readyBy, 10)",
    "has_mortgage": "record.hasMortgage",
    "portal_selection": "record.portalSelection",
    "down_payment_pct": "record.paymentPlan.downPaymentPercentage",
    "payment_frequency": "record.paymentPlan.frequency",
}

EMBEDDED_LISTINGS_PATH = "$.props.pageProps.searchResult.listings"
EMBEDDED_RECORD = """struct<
    title string, price struct<value double>, location struct<full_name string>, size struct<value double>,
    property_type string, bedrooms string, bathrooms string
>"""

# Output columns of the embedded-JSON listing file, mapped to their source expressions.
EMBEDDED_FIELDS = {
    "title": "record.title",
    "price": "record.price.value",
    "location": "record.location.full_name",
    "area": "record.size.value",
    "property_type": "record.property_type",
    "bedrooms": "record.bedrooms",
    "bathrooms": "record.bathrooms",
}


def parse_catalogue(pages: DataFrame) -> DataFrame:
    """Parse each catalogue response into its declared ``total``, ``records`` and any parse error (``problem``)."""
    set_conf_if_unset(pages.sparkSession, json.ALLOW_DUPLICATE_KEYS_SETTING)
    return with_columns_once(
        get_fetched_pages(pages, "apisite"), document=json.document(F.col("body"))
    ).select(
        *PAGE_COLUMNS,
        json.parse_integer(F.try_variant_get("document", "$.total", "variant")).alias(
            "total"
        ),
        F.try_variant_get("document", "$.results", f"array<{CATALOGUE_RECORD}>").alias(
            "records"
        ),
        F.when(F.col("document").isNull(), "not complete JSON").alias("problem"),
    )


def parse_embedded(pages: DataFrame) -> DataFrame:
    """Parse each result page's embedded JSON into ``records``, with any skip reason in ``problem``.

    The portal keeps serving pages after its last result, so the first empty page marks the end of a crawl.
    """
    set_conf_if_unset(pages.sparkSession, json.ALLOW_DUPLICATE_KEYS_SETTING)
    item_count = html.select_first(
        html.clean_html("body"),
        Selector("meta", attribute="itemprop", equals="numberOfItems"),
    )
    payload = html.extract_script_text(
        "body", Selector("script", attribute="id", equals="__NEXT_DATA__")
    )
    entries = F.try_variant_get(
        "document", EMBEDDED_LISTINGS_PATH, "array<struct<property variant>>"
    )
    records = F.transform(
        entries["property"],
        lambda record: F.when(
            F.size(json.members(record)) > 0,
            F.try_variant_get(record, "$", EMBEDDED_RECORD),
        ),
    )
    skip_reason = (
        F.when(F.col("item_count").isNull(), "no item count")
        .when(
            html.attribute(F.col("item_count"), "content").try_cast("double") == 0,
            "empty",
        )
        .when(F.col("payload").isNull(), "no payload")
        .when(F.col("document").isNull(), "not complete JSON")
        .when(F.coalesce(F.array_size("records"), F.lit(0)) == 0, "empty")
    )
    parsed_df = materialise(
        with_columns_once(
            get_fetched_pages(pages, "jsonsite"), item_count=item_count, payload=payload
        )
        .transform(with_columns_once, document=json.document(F.col("payload")))
        .withColumn("records", records)
        .select(*PAGE_COLUMNS, "records", skip_reason.alias("problem"))
    )
    end_pages_df = (
        parsed_df.filter("problem = 'empty'")
        .groupBy("crawl_id")
        .agg(F.min("page_no").alias("end_page"))
    )
    final_skip_reason = F.expr(
        "coalesce(problem, IF(page_no >= end_page, 'past the end of its crawl', NULL))"
    )
    return (
        null_safe_join(parsed_df, with_size_stats(end_pages_df), ["crawl_id"])
        .withColumn("problem", final_skip_reason)
        .drop("end_page")
    )


def _flatten(parsed_df: DataFrame, fields: dict[str, str]) -> DataFrame:
    records_df = explode_with_position(
        parsed_df.filter("problem IS NULL"), F.col("records"), "item_no", "record"
    )
    return records_df.selectExpr(
        "*", *(f"{path} AS {name}" for name, path in fields.items())
    )


def extract_catalogue_listings(parsed_df: DataFrame) -> DataFrame:
    """Return one row per catalogue record, including records with missing fields or nested objects."""
    return _flatten(parsed_df, CATALOGUE_FIELDS).drop("record")


def extract_embedded_listings(parsed_df: DataFrame) -> DataFrame:
    """Return one row per entry that contains a property. Other entries are promotions and are dropped."""
    return (
        _flatten(parsed_df, EMBEDDED_FIELDS).filter("record IS NOT NULL").drop("record")
    )


def get_skipped_pages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("problem IS NOT NULL").select(*PAGE_COLUMNS, "problem")


def scrape_api_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalogue portal's JSON responses into a 23-column listing CSV and record unparsable responses."""
    warehouse = Warehouse.of(spark)
    parsed_df = materialise(
        parse_catalogue(
            repartition_for_parallelism(read_table(spark, data_dir, "crawl_pages"))
        )
    )
    warehouse.table("apisite_skipped_pages").overwrite(get_skipped_pages(parsed_df))
    listings_df = extract_catalogue_listings(parsed_df)
    export_listing_file(listings_df, "apisite", warehouse, list(CATALOGUE_FIELDS))
    return listings_df


def scrape_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a listing CSV from the JSON embedded in result pages and record skipped pages with the reason."""
    warehouse = Warehouse.of(spark)
    parsed_df = parse_embedded(
        repartition_for_parallelism(read_table(spark, data_dir, "crawl_pages"))
    )
    warehouse.table("jsonsite_skipped_pages").overwrite(get_skipped_pages(parsed_df))
    listings_df = extract_embedded_listings(parsed_df)
    export_listing_file(listings_df, "jsonsite", warehouse, list(EMBEDDED_FIELDS))
    return listings_df
