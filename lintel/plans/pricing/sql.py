"""Independent DuckDB reference queries for the pricing jobs that don't need a fitted model."""

from lintel.plans.market.sql import TITLE_SIGNALS
from lintel.plans.sql import TYPE_LIST, strip_whitespace

_FILTER_CTES = f"""
complete AS MATERIALIZED (
    SELECT listing_id, title, price, area, bedrooms, bathrooms,
        CASE {strip_whitespace('location')} WHEN 'Lumen Coast-shore' THEN 'Lumen Coast-Shore'
            WHEN 'New Velmara - 4th Quarter' THEN 'New Velmara' ELSE {strip_whitespace('location')} END AS location,
        property_type, ln(1e0 + price) AS log_price
    FROM listings WHERE location IS NOT NULL AND price >= 0 AND area >= 0 AND bedrooms >= 0 AND bathrooms >= 0),
known_type AS (FROM complete WHERE list_contains({TYPE_LIST}, property_type) AND property_type != 'Building'),
price_trim AS (
    FROM known_type QUALIFY price BETWEEN quantile_cont(price, 0.01) OVER () - 1e-6
        AND quantile_cont(price, 0.99) OVER () + 1e-6),
unit_price AS (FROM price_trim WHERE area > 0 AND price >= 5000 * area::BIGINT),
segment_fence AS MATERIALIZED (
    SELECT * EXCLUDE (a, b) FROM (
        SELECT *, quantile_cont(log_price, 0.1) OVER segment AS a, quantile_cont(log_price, 0.9) OVER segment AS b
        FROM unit_price WINDOW segment AS (PARTITION BY location, property_type))
    WHERE log_price BETWEEN a - 1.5 * (b - a) - 1e-13 AND b + 1.5 * (b - a) + 1e-13)"""

_STEP_NAMES = (
    "listings",
    "complete",
    "known_type",
    "price_trim",
    "unit_price",
    "segment_fence",
)

MODEL_ROWS = f"WITH {_FILTER_CTES} FROM segment_fence"

FUNNEL = f"WITH {_FILTER_CTES}" + " UNION ALL ".join(f"""
    SELECT {step_no} AS step_no, '{step}' AS step, (SELECT count(*) FROM {_STEP_NAMES[step_no - 1]}) AS rows_in,
        count(*) AS rows_out, (SELECT count(*) FROM {_STEP_NAMES[step_no - 1]}) - count(*) AS removed
    FROM {step}""" for step_no, step in enumerate(_STEP_NAMES[1:], start=1))

_FITTED_CTES = f"""{_FILTER_CTES},
labelled AS MATERIALIZED (
    SELECT *, CASE WHEN listing_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
    FROM segment_fence JOIN ({TITLE_SIGNALS}) USING (listing_id)),
train AS MATERIALIZED (SELECT *, avg(log_price) OVER () AS g FROM labelled WHERE split = 'train'),
maps (map_name, map_key, train_rows, value) AS MATERIALIZED (
    SELECT 'location', location, count(*), (sum(log_price) + 10 * min(g)) / (count(*) + 10) FROM train GROUP BY 2
    UNION ALL SELECT 'loc_type', location || '_' || property_type, count(*),
        (sum(log_price) + 10 * min(g)) / (count(*) + 10) FROM train GROUP BY 2
    UNION ALL SELECT 'compound', compound, count(*),
        (sum(log_price) + 5 * min(g)) / (count(*) + 5) FROM train GROUP BY 2
    UNION ALL SELECT 'location_count', location, count(*), count(*) FROM train GROUP BY 2
    UNION ALL SELECT 'type_index', property_type, count(*),
        rank() OVER (ORDER BY property_type) - 1 FROM train GROUP BY 2
    UNION ALL SELECT 'global_mean', 'all', count(*), g FROM train GROUP BY g)"""


def _features_sql(source_table: str, columns: str) -> str:
    def lookup(map_name: str, key: str) -> str:
        return f"(SELECT value FROM maps WHERE map_name = '{map_name}' AND map_key = {key})"

    global_mean = lookup("global_mean", "'all'")
    unknown_compound = lookup("compound", "'unknown'")
    location_encoded = f"coalesce({lookup('location', 'h.location')}, {global_mean})"
    segment_encoded = lookup("loc_type", "h.location || '_' || h.property_type")
    return f"""
    SELECT {columns}, area::DOUBLE AS area, ln(1e0 + area) AS log_area, bedrooms::DOUBLE AS bedrooms,
        bathrooms::DOUBLE AS bathrooms, bedrooms / (bathrooms + 1e0) AS bed_bath_ratio,
        area / (1e0 + bedrooms + bathrooms) AS sqm_per_room, {location_encoded} AS location_encoded,
        coalesce({segment_encoded}, {global_mean}) AS loc_type_encoded,
        coalesce({lookup('compound', 'h.compound')}, {unknown_compound}, {global_mean}) AS compound_encoded,
        coalesce({lookup('location_count', 'h.location')}, 1) AS location_count,
        coalesce({lookup('type_index', 'h.property_type')}, -1) AS property_type_enc,
        ln(1e0 + area) * {location_encoded} AS log_area_x_location, is_ready::DOUBLE AS is_ready
    FROM {source_table} h WHERE EXISTS (FROM maps)"""


_FEATURES_CTE = f"{_FITTED_CTES}, features AS MATERIALIZED ({_features_sql('labelled', 'listing_id, split, price, log_price')})"

MAPS = f"WITH {_FITTED_CTES} FROM maps"

FEATURES = (
    f"WITH {_FEATURES_CTE} SELECT * EXCLUDE (price, log_price), log_price FROM features"
)

CHOICES = f"""
WITH {_FITTED_CTES}, choices (list_name, value) AS (
    SELECT 'locations', location FROM train UNION SELECT 'property_types', property_type FROM train
    UNION SELECT 'compounds', compound FROM train UNION SELECT 'compounds', 'unknown')
SELECT list_name, row_number() OVER (
    PARTITION BY list_name ORDER BY NOT (list_name = 'compounds' AND value = 'unknown'), value
)::INTEGER AS position, value
FROM choices
"""

CORRELATIONS = f"""
WITH {_FEATURES_CTE}
SELECT *, row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature)::INTEGER AS rank
FROM (
    SELECT feature, CASE WHEN isfinite(corr(x, y)) THEN corr(x, y) END AS correlation
    FROM (SELECT * EXCLUDE (log_price), CASE WHEN split = 'train' THEN log_price END AS y FROM features)
        UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (listing_id, split, price, y))))
    GROUP BY feature)
"""

BASELINE_METRICS = f"WITH {_FEATURES_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{predictor}' AS predictor, count(*) AS test_rows, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
        1 - avg(error * error) / nullif(var_pop(price), 0) AS r2
    FROM (
        SELECT price, price - (exp(least({predictor}, 25)) - 1) AS error
        FROM (SELECT *, (SELECT min(g) FROM train) AS global_mean FROM features WHERE split = 'test'))"""
    for predictor in (
        "location_encoded",
        "loc_type_encoded",
        "compound_encoded",
        "global_mean",
    )
)


def _parse_number_field(field: str, default: str = "NULL") -> str:
    text = f"(document ->> '{field}')"
    json_type = f"json_type(document, '{field}')"
    return rf"""CASE WHEN {text} IS NULL THEN {default}
        WHEN ({json_type} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                OR regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)'))
            AND try_cast({text} AS DOUBLE) BETWEEN 0 AND 1.7e308 THEN try_cast({text} AS DOUBLE) END AS {field}"""


def _name(field: str, default: str = "NULL") -> str:
    return f"""CASE WHEN (document ->> '{field}') IS NULL THEN {default}
        WHEN json_type(document, '{field}') = 'VARCHAR' THEN document ->> '{field}' END AS {field}"""


PARSED_REQUESTS = f"""(
    SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN area + bedrooms + bathrooms + is_ready IS NULL OR location || property_type || compound IS NULL
        THEN 'invalid' ELSE 'ok' END AS status
    FROM (
        SELECT *, {_parse_number_field('area')}, {_parse_number_field('bedrooms')}, {_parse_number_field('bathrooms')}, {_parse_number_field('is_ready', '0')},
            {_name('location')}, {_name('property_type')}, {_name('compound', "'unknown'")}
        FROM (SELECT DISTINCT request_id, received_at, try_cast(body AS JSON) AS document FROM price_requests)))"""

REQUEST_FEATURES = f"""
WITH {_FITTED_CTES}, requests AS MATERIALIZED {PARSED_REQUESTS}, accepted AS MATERIALIZED (FROM requests WHERE status = 'ok')
SELECT * FROM (SELECT request_id, status FROM requests)
    LEFT JOIN ({_features_sql('accepted', 'request_id')}) USING (request_id)
"""

UNSEEN_CATEGORIES = (
    f"WITH {_FITTED_CTES}, requests AS MATERIALIZED {PARSED_REQUESTS}"
    + " UNION ALL ".join(
        f"""
    SELECT '{field}' AS field, {field} AS name, count(*) AS requests, max(received_at) AS last_requested
    FROM requests WHERE status = 'ok' AND {field} NOT IN (SELECT {field} FROM train) GROUP BY {field}"""
        for field in ("location", "property_type", "compound")
    )
)
