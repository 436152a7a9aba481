"""Independent brute-force reference queries for the similarity jobs, in DuckDB SQL."""

from lintel.plans.pricing.sql import PARSED_REQUESTS
from lintel.plans.sql import strip_whitespace

_ADS_CTE = rf"""ads AS MATERIALIZED (
    SELECT *, lower({strip_whitespace('location')}) AS place,
        list_distinct(regexp_extract_all(lower(title), '[\p{{L}}\p{{Nd}}]+')) AS words
    FROM listings)"""

_PAIRS_CTE = f"""{_ADS_CTE},
pairs AS MATERIALIZED (
    SELECT left_id, right_id, shared / (sizes - shared) AS similarity, cross_portal
    FROM (
        SELECT a.listing_id AS left_id, b.listing_id AS right_id, a.source != b.source AS cross_portal,
            len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS sizes
        FROM ads a JOIN ads b USING (place, area, bedrooms, bathrooms)
        WHERE a.listing_id < b.listing_id AND a.price > 0 AND b.price > 0
            AND greatest(a.price, b.price)::HUGEINT * 100 <= least(a.price, b.price)::HUGEINT * 102)
    WHERE shared > 0 AND shared * 5 >= (sizes - shared) * 4)"""

NEAR_DUPLICATE_PAIRS = f"WITH {_PAIRS_CTE} FROM pairs"

_CLUSTERS_CTE = f"""{_PAIRS_CTE},
links (here, there) AS MATERIALIZED (SELECT left_id, right_id FROM pairs UNION ALL SELECT right_id, left_id FROM pairs),
reached (listing_id, origin) AS (
    SELECT listing_id, listing_id FROM listings
    UNION SELECT there, origin FROM reached JOIN links ON here = listing_id WHERE origin < there),
members AS (FROM ads JOIN (SELECT listing_id, min(origin) AS cluster_id FROM reached GROUP BY 1) USING (listing_id)),
clusters AS (
    SELECT *, count(*) OVER home AS cluster_size, (count(DISTINCT source) OVER home)::INTEGER AS portals,
        listing_id = cluster_id AS keep
    FROM members WINDOW home AS (PARTITION BY cluster_id))"""

CLUSTERS = f"WITH RECURSIVE {_CLUSTERS_CTE} SELECT listing_id, cluster_id, cluster_size, portals, keep FROM clusters"

HOMES_BY_LOCATION = f"""
WITH RECURSIVE {_CLUSTERS_CTE}
SELECT place AS location, count(*) AS ads, count(DISTINCT cluster_id) AS homes,
    count(DISTINCT cluster_id) FILTER (portals > 1) AS cross_portal_homes,
    avg(price) AS avg_price_ads, avg(price) FILTER (keep) AS avg_price_homes
FROM clusters GROUP BY place
"""

_HOMES_CTE = """homes AS MATERIALIZED (
    SELECT *, stddev_pop(area) OVER () AS s_area, stddev_pop(bedrooms) OVER () AS s_bedrooms,
        stddev_pop(bathrooms) OVER () AS s_bathrooms
    FROM listings WHERE price > 0 AND area > 0 AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
        AND location IS NOT NULL AND property_type IS NOT NULL)"""

_DISTANCE = "sqrt({})".format(
    " + ".join(
        f"coalesce(pow((a.{feature}::DOUBLE - b.{feature}) / nullif(b.s_{feature}, 0), 2), 0)"
        for feature in ("area", "bedrooms", "bathrooms")
    )
)

LISTING_COMPARABLES = f"""
WITH {_HOMES_CTE}
SELECT a.listing_id,
    row_number() OVER (PARTITION BY a.listing_id ORDER BY round({_DISTANCE}, 9), b.listing_id)::INTEGER AS rank,
    b.listing_id AS comparable_id, {_DISTANCE} AS distance, b.price AS comparable_price
FROM homes a JOIN homes b USING (location, property_type) WHERE a.listing_id != b.listing_id QUALIFY rank <= 5
"""

REQUEST_COMPARABLES = f"""
WITH {_HOMES_CTE}
SELECT request_id, coalesce(list(listing_id ORDER BY rank) FILTER (listing_id IS NOT NULL), []) AS comparable_ids,
    median(price) AS median_price
FROM (
    SELECT request_id, listing_id, price,
        row_number() OVER (PARTITION BY request_id ORDER BY round({_DISTANCE}, 9), listing_id) AS rank
    FROM {PARSED_REQUESTS} a LEFT JOIN homes b USING (location, property_type) WHERE status = 'ok' QUALIFY rank <= 5)
GROUP BY request_id
"""

NEAREST_TO_LABEL_MEANS = """
WITH usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
            AND len(list_filter(embedding, lambda x: x != 0)) > 0),
    means AS (
        SELECT label AS query_label, list(mean ORDER BY position) AS centre
        FROM (
            SELECT label, position, avg(x) AS mean
            FROM (SELECT label, unnest(vector) AS x, generate_subscripts(vector, 1) AS position FROM usable)
            WHERE label IS NOT NULL GROUP BY ALL)
        GROUP BY label HAVING bool_or(mean != 0))
SELECT query_label,
    row_number() OVER (PARTITION BY query_label ORDER BY round(similarity, 9) DESC, vec_id)::INTEGER AS rank,
    vec_id, similarity
FROM (SELECT query_label, vec_id, list_cosine_similarity(centre, vector) AS similarity FROM means, usable)
QUALIFY rank <= 10
"""
