"""Schemas for the input tables and lakehouse layers."""

RAW_FIELDS = ("title", "price", "area", "location", "bedrooms", "bathrooms")
RAW_FIELDS_SCHEMA = ", ".join(f"{field} string" for field in RAW_FIELDS)

# Sentinel value that scrapers write for a missing field.
PLACEHOLDER = "N/A"

SILVER_FIELDS = ("title", "price", "area", "bedrooms", "bathrooms", "location")
SILVER_SCHEMA = (
    "title string, price bigint, area int, bedrooms int, bathrooms int, location string"
)

# Properties are compared within the same market segment.
SEGMENT_KEY = ("location", "property_type")

INPUT_SCHEMAS = {
    "raw_listings": (
        "record_id bigint, source string, ad_id bigint, scraped_at timestamp_ntz, landed_at timestamp_ntz, "
        + RAW_FIELDS_SCHEMA
    ),
    "listings": f"listing_id bigint, source string, listed_at timestamp_ntz, {SILVER_SCHEMA}, property_type string",
    "landing_files": "file_id bigint, source string, file_name string, landed_at timestamp_ntz, content string",
    "crawl_pages": (
        "page_id bigint, source string, crawl_id bigint, page_no int, fetched_at timestamp_ntz, "
        "status int, url string, body string"
    ),
    "text_cards": "card_id bigint, crawl_id bigint, page_no int, fetched_at timestamp_ntz, card_text string",
    "price_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "questions": "question_id bigint, asked_at timestamp_ntz, question string, reply string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "place_aliases": "alias string, location string",
    "places": "location string, region string, lat double, lon double",
    "compounds": "list_pos bigint, keyword string",
    "question_terms": "term string, kind string, target string",
    "unit_rates": "token string, kind string, factor double",
}
