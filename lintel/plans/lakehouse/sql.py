"""Independent reference implementations of the lakehouse jobs in DuckDB SQL."""

from lintel.plans.sql import (
    AREA_SEGMENT,
    PRICE_PER_SQM,
    TITLE_TYPE,
    month,
    strip_whitespace,
    normalize_digits,
)

_RAW_COLUMNS = "title, price, area, location, bedrooms, bathrooms"
_CLEAN_COLUMNS = "title, price, area, bedrooms, bathrooms, location"
DISTINCT_RECORDS = "(SELECT DISTINCT * FROM raw_listings)"

_LOCATION_PARTS = (
    "string_split(string_split(r.location, chr(10) || '/' || chr(10))[1], ',')"
)
_DISTRICT_TOKEN = f"lower(regexp_replace(coalesce({_LOCATION_PARTS}[-2], {_LOCATION_PARTS}[1]), '^ +| +$', '', 'g'))"
_CANONICAL_LOCATION = f"""coalesce(a.location,
    array_to_string(list_transform(string_split({_DISTRICT_TOKEN}, ' '), lambda word: upper(word[1]) || word[2:]), ' '))"""
_BEDROOMS = (
    "CASE WHEN lower(r.bedrooms) IN ('studio', 'office') THEN '1' ELSE r.bedrooms END"
)


def _digits_sql(field: str) -> str:
    return f"regexp_replace(r.{field}, '[^0-9.]', '', 'g')"


def _parse_integer_sql(field: str, data_type: str) -> str:
    return f"try_cast('0' || split_part({_digits_sql(field)}, '.', 1) AS {data_type})"


def _amount_failure_sql(field: str, data_type: str) -> str:
    return rf"""'{field}:' || CASE WHEN r.{field} IS NULL THEN 'missing'
        WHEN NOT regexp_full_match({_digits_sql(field)}, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN 'unreadable'
        WHEN trim({_digits_sql(field)}, '0.') = '' THEN 'not_positive'
        WHEN {_parse_integer_sql(field, data_type)} IS NULL THEN 'overflow' END"""


def _room_failure_sql(field: str, text: str) -> str:
    return f"""'{field}:' || CASE WHEN r.{field} IS NULL THEN 'missing'
        WHEN NOT regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN 'unreadable'
        WHEN try_cast({text} AS DOUBLE) <= 0 THEN 'not_positive'
        WHEN try_cast({text} AS INTEGER) IS NULL THEN 'overflow' END"""


def _first_number_sql(text: str) -> str:
    number = f"replace(rtrim(regexp_extract({text}, '[0-9][0-9,.]*'), '.,'), ',', '')"
    return f"CASE WHEN {number} LIKE '%.%.%' THEN replace({number}, '.', '') ELSE {number} END"


def _rounded_mean_sql(column: str) -> str:
    return f"round(avg({column})::DECIMAL(38, 7), 2)::DOUBLE"


_ROOM_FAILURES = f"{_room_failure_sql('bathrooms', 'r.bathrooms')}, {_room_failure_sql('bedrooms', _BEDROOMS)}"
_FAILURE_REASONS = f"""list_filter([{_amount_failure_sql('area', 'INTEGER')}, {_ROOM_FAILURES},
    CASE WHEN r.location IS NULL THEN 'location:missing' END, {_amount_failure_sql('price', 'BIGINT')}],
    lambda reason: reason IS NOT NULL)"""


def _clean_listings_sql(relation: str) -> str:
    return f"""(
        SELECT r.* REPLACE (
            {_parse_integer_sql('price', 'BIGINT')} AS price, {_parse_integer_sql('area', 'INTEGER')} AS area,
            try_cast({_BEDROOMS} AS INTEGER) AS bedrooms, try_cast(r.bathrooms AS INTEGER) AS bathrooms,
            CASE WHEN contains(lower(r.location), 'ago') THEN 'UNKNOWN' ELSE {_CANONICAL_LOCATION} END AS location)
        FROM {relation} r LEFT JOIN place_aliases a ON a.alias = {_DISTRICT_TOKEN}
        WHERE len({_FAILURE_REASONS}) = 0)"""


SILVER = f"SELECT {_CLEAN_COLUMNS} FROM {_clean_listings_sql(f'(SELECT DISTINCT {_RAW_COLUMNS} FROM raw_listings)')}"

REPAIRED_SILVER = rf"""
SELECT DISTINCT * REPLACE (
    CASE location WHEN 'Lumen Coast-shore' THEN 'Lumen Coast-Shore'
        WHEN 'New Velmara - 4th Quarter' THEN 'New Velmara' ELSE location END AS location)
FROM (
    SELECT title,
        try_cast(split_part({_first_number_sql('r.price')}, '.', 1) AS BIGINT) AS price,
        try_cast(split_part({_first_number_sql('r.area')}, '.', 1) AS INTEGER) AS area,
        try_cast({_BEDROOMS} AS INTEGER) AS bedrooms, try_cast(r.bathrooms AS INTEGER) AS bathrooms,
        CASE WHEN regexp_full_match(lower(r.location), ' *[0-9]+\s+(hour|day|week|month)s?\s+ago *')
            THEN 'UNKNOWN' ELSE {_CANONICAL_LOCATION} END AS location
    FROM raw_listings r LEFT JOIN place_aliases a ON a.alias = {_DISTRICT_TOKEN}
    WHERE r.location IS NOT NULL AND coalesce({_ROOM_FAILURES}) IS NULL)
WHERE price > 0 AND area > 0
"""

QUARANTINE = f"SELECT record_id, source, {_RAW_COLUMNS}, {_FAILURE_REASONS} AS reasons FROM {DISTINCT_RECORDS} r WHERE len(reasons) > 0"


def _convert_units_sql(field: str, kind: str, unit_col: str, amount_col: str) -> str:
    rate_lookup = f"""FROM unit_rates WHERE kind = '{kind}' AND contains(lower({normalize_digits(f'r.{field}')}), token)
        ORDER BY length(token) DESC, token LIMIT 1"""
    return f"""(SELECT token {rate_lookup}) AS {unit_col},
        try_cast({_first_number_sql(normalize_digits(f'r.{field}'))} AS DOUBLE) * coalesce((SELECT factor {rate_lookup}), 1) AS {amount_col}"""


NORMALISED_UNITS = f"""
SELECT record_id, {_convert_units_sql('price', 'currency', 'currency', 'price_egp')},
    {_convert_units_sql('area', 'area', 'area_unit', 'area_sqm')}
FROM {DISTINCT_RECORDS} r
"""

EXPORTED_RECORDS = "SELECT record_id, {} FROM raw_listings".format(
    ", ".join(f"nullif({field}, '') AS {field}" for field in _RAW_COLUMNS.split(", "))
)

GOLD = f"SELECT listing_id, {_CLEAN_COLUMNS}, {TITLE_TYPE} AS property_type, {PRICE_PER_SQM} AS price_per_sqm FROM listings"

LOCATION_SUMMARY = f"""
SELECT location, count(*) AS total_properties, {_rounded_mean_sql('price')} AS avg_price,
    {_rounded_mean_sql('area')} AS avg_area, {_rounded_mean_sql('price_per_sqm')} AS avg_price_per_sqm,
    max(price) AS max_price, min(price) AS min_price
FROM ({GOLD}) GROUP BY location
"""

TYPE_SUMMARY = f"""
SELECT property_type, count(*) AS total_properties,
    {_rounded_mean_sql('price')} AS avg_price_per_type, {_rounded_mean_sql('area')} AS avg_area_per_type
FROM ({GOLD}) GROUP BY property_type
"""

AREA_SEGMENT_SUMMARY = f"""
SELECT {AREA_SEGMENT} AS area_segment, count(*) AS total_properties, {_rounded_mean_sql('price')} AS avg_price
FROM listings GROUP BY ALL
"""

MOST_EXPENSIVE = """
SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, listing_id)::INTEGER AS rank,
    listing_id, title, location, price, area
FROM listings QUALIFY rank <= 50
"""

RECONCILIATION = f"""
WITH originals AS (SELECT * FROM {DISTINCT_RECORDS} QUALIFY record_id = min(record_id) OVER (PARTITION BY {_RAW_COLUMNS})),
    passing AS {_clean_listings_sql('originals')}
SELECT r.source, count(*) AS landed, count(*) - count(DISTINCT r.record_id) AS copies,
    count(DISTINCT r.record_id) - count(DISTINCT o.record_id) AS repeats,
    count(DISTINCT o.record_id) - count(DISTINCT p.record_id) AS rejected, count(DISTINCT p.record_id) AS kept,
    count(DISTINCT p.record_id) FILTER (p.location = 'UNKNOWN') AS unknown_location
FROM raw_listings r LEFT JOIN originals o ON o.record_id = r.record_id LEFT JOIN passing p ON p.record_id = r.record_id
GROUP BY r.source
"""

FIELD_PROFILE = f"""
SELECT source, month, field, count(*) AS records, count(*) - count(value) AS nulls,
    count(*) FILTER ({strip_whitespace('value')} = '') AS blanks, count(*) FILTER (value = 'N/A') AS placeholders,
    count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length,
    (count(value) - blanks - placeholders) / records AS filled_share
FROM (SELECT source, {month('scraped_at')} AS month, {_RAW_COLUMNS} FROM {DISTINCT_RECORDS})
    UNPIVOT INCLUDE NULLS (value FOR field IN ({_RAW_COLUMNS}))
GROUP BY source, month, field
"""

LOCATION_RULES = f"""
SELECT *, location IN (SELECT location FROM places) AS listed
FROM (
    SELECT r.location AS raw_location, records, {_DISTRICT_TOKEN} AS token,
        CASE WHEN contains(lower(r.location), 'ago') THEN 'garbage'
            WHEN a.alias IS NULL THEN 'fallback' ELSE 'alias' END AS rule,
        CASE WHEN rule = 'garbage' THEN 'UNKNOWN' ELSE {_CANONICAL_LOCATION} END AS location
    FROM (SELECT location, count(DISTINCT record_id) AS records FROM raw_listings GROUP BY location) r
        LEFT JOIN place_aliases a ON a.alias = {_DISTRICT_TOKEN}
    WHERE r.location IS NOT NULL)
"""

DELIVERY_REPORT = """
SELECT landed_at::DATE AS ingest_date, source, count(*) AS stored_rows, count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (landed_at > scraped_at + INTERVAL 24 HOURS) AS late_records,
    min(scraped_at)::DATE AS oldest_scrape
FROM raw_listings GROUP BY ALL
"""

_FIRST_LANDED = f"(SELECT {_RAW_COLUMNS}, {month('min(landed_at)')} AS month FROM raw_listings GROUP BY ALL)"

MONTH_END_SNAPSHOTS = f"""
SELECT as_of_month, location, count(*) AS total_properties,
    count(*) FILTER (month = as_of_month) AS new_properties, avg(price) AS avg_price
FROM {_clean_listings_sql(_FIRST_LANDED)}
    JOIN (SELECT DISTINCT {month('landed_at')} AS as_of_month FROM raw_listings) ON month <= as_of_month
GROUP BY ALL
"""

LATEST_ADS = f"""
SELECT source, ad_id, record_id, {_CLEAN_COLUMNS}, (min(scraped_at) OVER ad)::DATE AS first_seen,
    scraped_at::DATE AS last_seen, count(*) OVER ad AS sightings
FROM {_clean_listings_sql(DISTINCT_RECORDS)} WHERE ad_id IS NOT NULL
WINDOW ad AS (PARTITION BY source, ad_id)
QUALIFY row_number() OVER (ad ORDER BY scraped_at DESC, record_id DESC) = 1
"""

PRICED_OBSERVATIONS = f"""(
    SELECT source, ad_id, scraped_at, record_id, {_parse_integer_sql('price', 'BIGINT')} AS price FROM {DISTINCT_RECORDS} r
    WHERE ad_id IS NOT NULL AND ({_amount_failure_sql('price', 'BIGINT')}) IS NULL AND {_parse_integer_sql('price', 'BIGINT')} >= 1)"""

PRICE_PERIODS = f"""
WITH flagged AS (
        SELECT *, price IS DISTINCT FROM lag(price)
            OVER (PARTITION BY source, ad_id ORDER BY scraped_at, record_id) AS opens
        FROM {PRICED_OBSERVATIONS}),
    numbered AS (
        SELECT *, count_if(opens) OVER (PARTITION BY source, ad_id ORDER BY scraped_at, record_id)::INTEGER AS version
        FROM flagged),
    runs AS (
        SELECT source, ad_id, version, price, min(scraped_at) AS valid_from, count(*) AS sightings
        FROM numbered GROUP BY ALL)
SELECT source, ad_id, version, price, valid_from, lead(valid_from) OVER ad AS valid_to, sightings,
    price - lag(price) OVER ad AS price_change
FROM runs WINDOW ad AS (PARTITION BY source, ad_id ORDER BY version)
"""

LOCATION_TYPE_SUMMARY = """
SELECT location, property_type, count(*) AS total_properties, avg(price) AS avg_price, avg(area) AS avg_area,
    min(price) AS min_price, max(price) AS max_price
FROM listings GROUP BY ALL
"""

_DELETION_VARIANTS = "list_transform(range(length(alias) + 1), lambda i: alias[:i] || alias[i + 2:]) AS shortened"

ALIAS_SUGGESTIONS = rf"""
WITH known AS (SELECT lower(location) AS alias, location FROM places UNION SELECT alias, location FROM place_aliases),
    spellings AS (
        SELECT {_DISTRICT_TOKEN} AS alias, count(*) AS records FROM {DISTINCT_RECORDS} r
        WHERE NOT regexp_full_match(lower(r.location), ' *[0-9]+\s+(hour|day|week|month)s?\s+ago *') GROUP BY 1)
SELECT DISTINCT s.alias, k.location, s.records
FROM (SELECT *, {_DELETION_VARIANTS} FROM spellings ANTI JOIN known USING (alias) WHERE length(alias) >= 5) s
    JOIN (SELECT *, {_DELETION_VARIANTS} FROM known) k ON list_has_any(s.shortened, k.shortened)
"""
