"""Extractors for the two portals that serve HTML cards. Missing or malformed markup yields nulls, never an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions import html
from lintel.functions.html import Selector
from lintel.functions.numbers import parse_decimal
from lintel.functions.text import first_non_empty, strip
from lintel.operators.frames import (
    materialise,
    repartition_for_parallelism,
    with_columns_once,
)
from lintel.plans.scraping.portal import (
    export_listing_file,
    get_fetched_pages,
    explode_with_position,
)
from lintel.sources.inputs import read_table
from lintel.sources.warehouse import Warehouse

# Tokens to remove from the labelled portal's prices before parsing.
PRICE_NOISE_TOKENS = (",", "EGP", "From")

# Fields that can fall back to a generic span, in priority order, mapped to (label regex, text regex).
SPAN_HINTS = {
    "area": ("area", "m²|sqft"),
    "bedrooms": ("bed", "bed"),
    "bathrooms": ("bath", "bath"),
}


def _extract_cards(pages: DataFrame, source: str, selector: Selector) -> DataFrame:
    return explode_with_position(
        get_fetched_pages(pages, source),
        html.select_all(html.clean_html("body"), selector),
        "card_no",
        "card",
    )


def card_listings(pages: DataFrame) -> DataFrame:
    """Extract one row per card from the card portal. Area and room counts are identified only by list position."""
    card = F.col("card")
    title = html.select_first(
        html.select_inner_html(card, Selector("div", ("listing-card-details",))),
        Selector("h2"),
    )
    location = html.select_first(
        card, Selector("div", ("text-caption-1", "text-gray__dark_2"))
    )
    size_items = html.select_list_items(card, Selector("ul", ("list-none",)))
    texts = F.transform(F.concat(F.array(title, location), size_items), html.text)
    price = html.attribute(html.select_first(card, Selector("data")), "value")
    return (
        _extract_cards(pages, "cardsite", Selector("article", ("listing-card",)))
        .withColumns({"texts": texts, "price": price})
        .selectExpr(
            "page_id",
            "card_no",
            "get(texts, 0) AS title",
            "price",
            "get(texts, 1) AS location",
            "get(texts, 2) AS area",
            "get(texts, 3) AS bedrooms",
            "get(texts, 4) AS bathrooms",
        )
    )


def _candidates(card_html: Column) -> dict[str, list[Column]]:
    """Return the candidate elements for each field of a labelled card, in priority order."""

    def select_by_aria_label(substring: str, tag: str | None = None) -> Column:
        return html.select_first(
            card_html, Selector(tag, attribute="aria-label", contains=substring)
        )

    def select_by_test_id(substring: str) -> Column:
        return html.select_first(
            card_html, Selector(attribute="data-testid", contains=substring)
        )

    heading = Selector("h2")
    heading_link = html.select_first(
        html.select_inner_html(card_html, heading), Selector("a")
    )
    return {
        "title": [
            html.select_first(card_html, heading),
            heading_link,
            select_by_aria_label("Title"),
        ],
        "price": [
            select_by_aria_label("Price"),
            select_by_aria_label("price", "span"),
            select_by_test_id("price"),
        ],
        "location": [select_by_aria_label("Location"), select_by_test_id("location")],
        "area": [select_by_aria_label("Area"), select_by_test_id("area")],
        "bedrooms": [select_by_aria_label("Bed"), select_by_test_id("bed")],
        "bathrooms": [select_by_aria_label("Bath"), select_by_test_id("bath")],
    }


def _first_value(elements: Column) -> Column:
    """Return the first non-empty value, checking each element's text and then its ``aria-label``."""

    def extract_text_and_label(element: Column) -> Column:
        return F.array(html.text(element), strip(html.attribute(element, "aria-label")))

    return first_non_empty(
        F.flatten(F.transform(F.array_compact(elements), extract_text_and_label))
    )


def _fill_missing_from_spans(size_fields: Column, card_html: Column) -> Column:
    """Assign the text of each non-empty span to the first matching null field in ``size_fields``."""

    def parse_span(span: Column) -> Column:
        return F.struct(
            html.text(span).alias("text"),
            html.attribute(span, "aria-label").alias("label"),
        )

    def fill_first_match(acc: Column, span: Column) -> Column:
        result = F.when(span["text"] == "", acc)
        for field, (label_pattern, text_pattern) in SPAN_HINTS.items():
            is_match = span["label"].rlike(f"(?i){label_pattern}") | span["text"].rlike(
                f"(?i){text_pattern}"
            )
            result = result.when(
                acc[field].isNull() & is_match, acc.withField(field, span["text"])
            )
        return result.otherwise(acc)

    is_complete = F.concat(*(size_fields[field] for field in SPAN_HINTS)).isNotNull()
    spans = F.transform(html.select_all(card_html, Selector("span")), parse_span)
    return F.when(is_complete, size_fields).otherwise(
        F.aggregate(spans, size_fields, fill_first_match)
    )


def labelled_listings(pages: DataFrame) -> DataFrame:
    """Extract one row per titled card from the labelled portal, using fallback selectors for its varying markup."""
    card_html = F.col("inside")
    cards_df = _extract_cards(pages, "labelsite", Selector("article")).withColumn(
        "inside", html.content(F.col("card"))
    )
    candidates = _candidates(card_html)
    values = F.transform(
        F.array(*(F.array(*elements) for elements in candidates.values())), _first_value
    )
    field_columns = {
        field: F.get("values", position) for position, field in enumerate(candidates)
    }
    titled_df = (
        with_columns_once(cards_df, values=values)
        .withColumns(field_columns)
        .filter("title IS NOT NULL")
    )

    price_text = F.col("price")
    for token in PRICE_NOISE_TOKENS:
        price_text = F.replace(price_text, F.lit(token))
    return with_columns_once(
        titled_df, sizes=_fill_missing_from_spans(F.struct(*SPAN_HINTS), card_html)
    ).select(
        "page_id",
        "card_no",
        "title",
        parse_decimal(strip(price_text)).alias("price"),
        "location",
        "sizes.*",
    )


def scrape_card_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the card portal's fetched result pages and export a six-column listing CSV."""
    listings_df = materialise(
        card_listings(
            repartition_for_parallelism(read_table(spark, data_dir, "crawl_pages"))
        )
    )
    export_listing_file(listings_df, "cardsite", Warehouse.of(spark))
    return listings_df


def scrape_labelled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the labelled portal's fetched pages, with fallbacks for every field, and export a listing CSV."""
    listings_df = materialise(
        labelled_listings(
            repartition_for_parallelism(read_table(spark, data_dir, "crawl_pages"))
        )
    )
    export_listing_file(listings_df, "labelsite", Warehouse.of(spark))
    return listings_df
