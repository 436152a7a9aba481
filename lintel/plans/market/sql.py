"""Independent DuckDB reference queries for the market jobs."""

from lintel.plans.scraping.sql import CATALOGUE_LISTINGS
from lintel.plans.sql import (
    AREA_SEGMENT,
    PRICE_PER_SQM,
    TITLE_TYPE,
    TYPES_IN_TITLE,
    month,
    strip_whitespace,
)

_READY_PATTERN = "ready to move|ready-to-move|rtm|move in|move-in"
_BEFORE_WORD = r"(^|[^\p{L}\p{Nd}])"
_AFTER_WORD = r"($|[^\p{L}\p{Nd}])"

TITLE_SIGNALS = f"""
SELECT listing_id, coalesce(regexp_matches(lower(title), '{_READY_PATTERN}'), false)::INTEGER AS is_ready,
    coalesce(arg_min(keyword, list_pos), 'unknown') AS compound
FROM (SELECT *, lower(title) AS text FROM listings) LEFT JOIN compounds ON contains(text, keyword)
GROUP BY ALL
"""

STRICT_TITLE_SIGNALS = f"""
WITH found AS (
    SELECT listing_id, keyword, list_pos
    FROM (SELECT *, lower(title) AS text FROM listings) JOIN compounds ON contains(text, keyword)
    WHERE CASE WHEN contains(text, keyword)
        THEN regexp_matches(text, '{_BEFORE_WORD}' || regexp_escape(keyword) || '{_AFTER_WORD}') END)
SELECT listing_id,
    coalesce(regexp_matches(lower(title), '{_BEFORE_WORD}({_READY_PATTERN}){_AFTER_WORD}'), false)::INTEGER AS is_ready,
    coalesce(first(keyword ORDER BY length(keyword) DESC, list_pos), 'unknown') AS compound,
    count(DISTINCT keyword)::INTEGER AS keywords_found
FROM listings LEFT JOIN found USING (listing_id) GROUP BY ALL
"""

_WITH_COMPOUND = f"listings JOIN ({TITLE_SIGNALS}) USING (listing_id)"

COMPOUND_COVERAGE = f"""
SELECT CASE grouping(listings.source) WHEN 1 THEN 'all' ELSE 'source' END AS scope,
    coalesce(listings.source, 'all') AS source, count(*) AS n_listings,
    count(nullif(compound, 'unknown')) AS identified, identified / nullif(n_listings, 0) AS coverage,
    count(DISTINCT nullif(compound, 'unknown')) AS distinct_compounds
FROM {_WITH_COMPOUND} GROUP BY ROLLUP (listings.source)
"""

MOST_COMMON_COMPOUNDS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, compound)::INTEGER AS rank, compound, count(*) AS n_listings
FROM {_WITH_COMPOUND} WHERE compound != 'unknown' GROUP BY compound QUALIFY rank <= 25
"""

MOST_EXPENSIVE_COMPOUNDS = f"""
SELECT row_number() OVER (ORDER BY median(price) DESC, compound)::INTEGER AS rank, compound,
    count(*) AS n_listings, median(price) AS median_price
FROM {_WITH_COMPOUND} WHERE compound != 'unknown' AND price > 0 GROUP BY compound QUALIFY rank <= 10
"""

HIGHEST_ENCODED_COMPOUNDS = f"""
SELECT row_number() OVER (ORDER BY encoded DESC, compound)::INTEGER AS rank, *
FROM (
    SELECT compound, count(*) AS n_listings,
        (sum(ln(1e0 + price)) + 5 * (SELECT avg(ln(1e0 + price)) FROM listings WHERE price > 0))
            / (count(*) + 5) AS encoded
    FROM {_WITH_COMPOUND} WHERE compound != 'unknown' AND price > 0 GROUP BY compound)
QUALIFY rank <= 10
"""

TYPE_AGREEMENT = f"""
SELECT *, n_listings / sum(n_listings) OVER (PARTITION BY declared_type) AS share,
    lower(declared_type) = lower(title_type) AS agrees
FROM (
    SELECT coalesce(property_type, 'Unknown') AS declared_type, {TITLE_TYPE} AS title_type,
        count(*) AS n_listings, count(*) FILTER (len({TYPES_IN_TITLE}) >= 2) AS ambiguous
    FROM listings GROUP BY 1, 2)
"""

SEGMENT_FENCES = """
SELECT location, property_type, count(*) AS n_listings, q10, q90,
    q10 - 1.5 * (q90 - q10) AS low_fence, q90 + 1.5 * (q90 - q10) AS high_fence,
    count(*) FILTER (x < q10 - 1.5 * (q90 - q10) - 1e-13) AS too_low,
    count(*) FILTER (x > q90 + 1.5 * (q90 - q10) + 1e-13) AS too_high
FROM (
    SELECT location, property_type, ln(1e0 + price) AS x,
        quantile_cont(x, 0.1) OVER segment AS q10, quantile_cont(x, 0.9) OVER segment AS q90
    FROM listings WHERE price > 0 AND location IS NOT NULL AND property_type IS NOT NULL
    WINDOW segment AS (PARTITION BY location, property_type))
GROUP BY location, property_type, q10, q90
"""

MONTHLY_PRICE_LEVELS = f"""
WITH levels AS (
    SELECT location, date_trunc('month', listed_at) AS first_day, count(*) AS n_listings, median(price / area) AS level
    FROM listings WHERE price > 0 AND area > 0 AND location IS NOT NULL GROUP BY ALL)
SELECT l.location, {month('l.first_day')} AS month, l.n_listings, l.level AS median_price_per_sqm,
    l.level / b.level AS month_ratio,
    l.level / arg_min(l.level, l.first_day) OVER (PARTITION BY l.location) AS base_ratio
FROM levels l LEFT JOIN levels b ON b.location = l.location AND b.first_day + INTERVAL 1 MONTH = l.first_day
"""

GEOCODED_LISTINGS = f"""
SELECT listing_id,
    CASE WHEN n.place IS NOT NULL THEN 'name' WHEN p.location IS NOT NULL THEN 'alias' ELSE 'none' END AS matched_by,
    p.location AS place, region, lat, lon
FROM (SELECT listing_id, lower({strip_whitespace('location')}) AS spelling FROM listings) l
    LEFT JOIN (SELECT lower(location) AS spelling, min(location) AS place FROM places GROUP BY 1) n USING (spelling)
    LEFT JOIN place_aliases a ON a.alias = l.spelling
    LEFT JOIN places p ON p.location = coalesce(n.place, a.location)
"""

WIDE_LISTINGS = f"""
SELECT *, price_per_sqm / nullif(location_price_per_sqm, 0) AS price_index
FROM (
    SELECT listing_id, source, {month('listed_at')} AS listed_month, title, price, area, bedrooms, bathrooms, location,
        {TITLE_TYPE} AS property_type, {PRICE_PER_SQM} AS price_per_sqm, {AREA_SEGMENT} AS area_segment,
        compound, is_ready, region, lat, lon, count(*) OVER (PARTITION BY location) AS location_listings,
        avg(price_per_sqm) OVER (PARTITION BY location) AS location_price_per_sqm
    FROM {_WITH_COMPOUND} JOIN ({GEOCODED_LISTINGS}) USING (listing_id))
"""

MARTS = """
SELECT CASE grouping(r, l, t) WHEN 7 THEN 'total' WHEN 3 THEN 'region' WHEN 1 THEN 'location'
        WHEN 0 THEN 'location_type' ELSE 'type' END AS mart,
    coalesce(r, 'ALL') AS region, coalesce(l, 'ALL') AS location, coalesce(t, 'ALL') AS property_type,
    count(*) AS n_listings, avg(price) AS avg_price, median(price / area) AS median_price_per_sqm
FROM (
    SELECT coalesce(region, 'UNKNOWN') AS r, coalesce(location, 'UNKNOWN') AS l,
        coalesce(property_type, 'UNKNOWN') AS t, price, area
    FROM listings LEFT JOIN places USING (location) WHERE price > 0 AND area > 0)
GROUP BY GROUPING SETS ((), (r), (r, l), (r, l, t), (t)) HAVING count(*) > 0
"""

PLANS_BY_DEVELOPER = f"""
SELECT developer, count(*) AS units, avg(price) AS avg_price, count(*) FILTER (is_cash) AS cash_units,
    avg(down_payment_pct) FILTER (NOT coalesce(is_cash, false)) AS avg_down_payment_pct,
    avg(payment_years) FILTER (NOT coalesce(is_cash, false)) AS avg_payment_years
FROM (SELECT DISTINCT ON (id) * FROM ({CATALOGUE_LISTINGS}) WHERE id IS NOT NULL ORDER BY page_id DESC, item_no DESC)
GROUP BY developer
"""
