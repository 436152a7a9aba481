"""Independent DuckDB reference queries for the output of the incremental jobs once all input is processed."""

from lintel.plans.lakehouse.sql import PRICED_OBSERVATIONS, DISTINCT_RECORDS

INGESTED_RECORDS = f"SELECT *, landed_at::DATE AS ingest_date FROM {DISTINCT_RECORDS}"

DAILY_INTAKE = f"""
SELECT source, scraped_at::DATE AS scrape_date, count(*) FILTER (in_time) AS on_time,
    count(*) FILTER (NOT in_time) AS late, count(*) FILTER (in_time AND regexp_matches(price, '[0-9]')) AS with_price,
    max(delay // 1000000) FILTER (in_time) AS max_delay_seconds
FROM (SELECT *, epoch_us(landed_at) - epoch_us(scraped_at) AS delay, delay <= 604800000000 AS in_time FROM {DISTINCT_RECORDS})
GROUP BY ALL
"""

DAILY_MARKET = """
SELECT listed_at::DATE AS listed_date, location, count(*) AS total_properties, avg(price) AS avg_price,
    min(price) AS min_price, max(price) AS max_price, avg(price / area) FILTER (area > 0) AS avg_price_per_sqm
FROM listings GROUP BY ALL
"""

AD_PRICES = f"""
SELECT source, ad_id, first(price ORDER BY scraped_at, record_id) AS first_price,
    last(price ORDER BY scraped_at, record_id) AS latest_price, min(price) AS lowest_price,
    max(price) AS highest_price, max(scraped_at) AS last_seen, latest_price < first_price AS reduced
FROM {PRICED_OBSERVATIONS} GROUP BY source, ad_id
"""
