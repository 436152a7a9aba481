"""Independent DuckDB reference queries for the chat jobs."""

from lintel.plans.chat.statements import WELCOME_MESSAGE
from lintel.plans.sql import TYPE_LIST, strip_whitespace, normalize_digits

_REPLY = strip_whitespace("replace(replace(reply, '```sql', ''), '```', '')")

ROUTES = f"""
SELECT question_id,
    CASE WHEN coalesce({strip_whitespace('question')}, '') = '' THEN 'empty' WHEN coalesce({_REPLY}, '') = '' THEN 'no_reply'
        WHEN upper({_REPLY}) = 'NOT_A_DATA_QUERY' THEN 'greeting' ELSE 'sql' END AS route,
    CASE WHEN route = 'sql' THEN {_REPLY} END AS statement,
    CASE WHEN route = 'greeting' THEN '{WELCOME_MESSAGE}' END AS response
FROM questions
"""

_NUMBER = r"([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)"

FILTERS = f"""
WITH asked AS (
        SELECT question_id, {normalize_digits('lower(question)')} AS text,
            regexp_extract(text, '(?:under|أقل من) {_NUMBER}( million| مليون)?', ['number', 'unit']) AS budget
        FROM questions WHERE {strip_whitespace('question')} != ''),
    winners AS (
        SELECT question_id, kind, target FROM asked JOIN question_terms ON contains(text, term)
        QUALIFY rank() OVER (PARTITION BY question_id, kind ORDER BY length(term) DESC, term) = 1)
SELECT question_id, min(target) FILTER (kind = 'type') AS property_type,
    coalesce(list(target ORDER BY target) FILTER (kind = 'place'), []) AS places,
    try_cast(replace(budget.number, ',', '') || CASE WHEN budget.unit != '' THEN 'e6' ELSE '' END AS DOUBLE)
        AS max_price,
    try_cast(replace(regexp_extract(text, '(?:over|أكبر من) {_NUMBER}', 1), ',', '') AS DOUBLE) AS min_area
FROM asked LEFT JOIN winners USING (question_id) GROUP BY question_id, text, budget
"""

_MATCH_CTES = f"""
requests AS MATERIALIZED (FROM ({FILTERS}) WHERE property_type IS NOT NULL OR len(places) > 0),
reach AS (
    SELECT DISTINCT question_id, location
    FROM (SELECT question_id, unnest(CASE WHEN len(places) > 0 THEN places ELSE [NULL] END) AS place FROM requests)
        JOIN (SELECT DISTINCT location FROM listings) ON place IS NULL OR contains(lower(location), lower(place))),
fits AS (
    SELECT question_id, l.*
    FROM requests q JOIN reach USING (question_id) JOIN listings l ON l.location IS NOT DISTINCT FROM reach.location
    WHERE price > 0 AND (q.property_type IS NULL OR lower(l.property_type) = lower(q.property_type))
        AND (max_price IS NULL OR price < max_price) AND (min_area IS NULL OR area > min_area))"""

CHEAPEST_OFFERS = f"""
WITH {_MATCH_CTES}
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY price, listing_id)::INTEGER AS rank,
    listing_id, title, location, price, area
FROM fits QUALIFY rank <= 10
"""

OFFER_STATISTICS = f"""
WITH {_MATCH_CTES}
SELECT question_id, count(price) AS matches, min(price) AS lowest_price, avg(price) AS avg_price,
    max(price) AS highest_price
FROM requests LEFT JOIN fits USING (question_id) GROUP BY question_id
"""

PLACE_TERM_COVERAGE = """
SELECT term, count(listing_id) AS n_listings, count(DISTINCT location) AS locations, avg(price) AS avg_price,
    min(price) AS min_price
FROM (
    SELECT DISTINCT term, listing_id, location, price
    FROM question_terms LEFT JOIN listings ON contains(lower(location), lower(target)) WHERE kind = 'place')
GROUP BY term
"""

UNLISTED_VALUES = f"""
WITH listed (field, entry) AS (
        SELECT 'location', location FROM places UNION ALL SELECT 'property_type', unnest({TYPE_LIST})),
    used (field, value, n_listings, first_listing_id) AS (
        SELECT 'location', location, count(*), min(listing_id) FROM listings GROUP BY 2
        UNION ALL SELECT 'property_type', property_type, count(*), min(listing_id) FROM listings GROUP BY 2)
SELECT *, EXISTS (
    FROM listed WHERE field = used.field AND lower({strip_whitespace('entry')}) = lower({strip_whitespace('value')})) AS nearly_listed
FROM used WHERE NOT EXISTS (FROM listed WHERE field = used.field AND entry = value)
"""

TYPE_COUNTS_BY_PLACE = """
SELECT place, property_type, count(*) AS n_listings
FROM listings JOIN (VALUES ('Brinurty'), ('Quenra City'), ('Sorvani')) asked (place)
    ON location ILIKE '%' || place || '%'
GROUP BY ALL
"""

_APARTMENTS = "FROM listings WHERE property_type ILIKE 'apartment'"

LOWEST_PRICE = f"SELECT count(*) AS n_listings, min(price) AS min_price {_APARTMENTS} AND location ILIKE '%sorvani%'"

AVERAGE_PRICE = f"""
SELECT count(*) AS n_listings, avg(price) AS avg_price, avg(area) AS avg_area
{_APARTMENTS} AND location ILIKE '%new velmara%'
"""

LISTINGS_IN_PLACE = f"""
SELECT listing_id, title, location, price AS price_egp, area AS area_sqm, property_type
{_APARTMENTS} AND location ILIKE '%tesmira%' ORDER BY listing_id LIMIT 20
"""

LISTINGS_IN_PRICE_RANGE = f"""
SELECT listing_id, location, title, price AS price_egp, area AS area_sqm
{_APARTMENTS} AND price BETWEEN 2000000 AND 5000000
"""

CHEAPEST_BY_PLACE = """
SELECT p.location AS place, row_number() OVER (PARTITION BY p.location ORDER BY price, listing_id)::INTEGER AS rank,
    listing_id, title, l.location, price, area
FROM places p JOIN listings l ON contains(lower(l.location), lower(p.location))
WHERE property_type ILIKE 'villa' AND price > 0 QUALIFY rank <= 10
"""

LARGE_AND_CHEAP = f"""
SELECT row_number() OVER (ORDER BY price, listing_id)::INTEGER AS rank, listing_id, title, location, price, area
{_APARTMENTS} AND (location ILIKE '%new velmara%' OR location ILIKE '%4th quarter%') AND area > 150 AND price > 0
QUALIFY rank <= 10
"""

BELOW_BUDGET = f"""
SELECT listing_id, title, location, price, area, count(*) OVER () AS matches
{_APARTMENTS} AND location ILIKE '%harvest%' AND price > 0 AND price < 3000000 ORDER BY listing_id LIMIT 5
"""
