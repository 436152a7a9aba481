"""Independent DuckDB reference queries for the scraping jobs. HTML cards are tested against a parser instead."""

TEXT_CARD_LISTINGS = r"""
SELECT card_id, crawl_id,
    lines[list_position(list_transform(lines, lambda line: length(line)),
        list_max(list_transform(lines, lambda line: length(line))))] AS title,
    coalesce(list_filter(lines, lambda line: contains(line, 'EGP'))[1], 'N/A') AS price,
    lines[-2] AS location,
    coalesce(nullif(regexp_extract(card_text, '(?i)([0-9]+)[\t\v\f\r\p{Z}]*m²', 1), ''), 'N/A') AS area,
    coalesce(nullif(regexp_extract(card_text, '(?i)([0-9]+)[\t\v\f\r\p{Z}]*bed', 1), ''), 'N/A') AS bedrooms,
    coalesce(nullif(regexp_extract(card_text, '(?i)([0-9]+)[\t\v\f\r\p{Z}]*bath', 1), ''), 'N/A') AS bathrooms
FROM (SELECT *, string_split(card_text, chr(10)) AS lines FROM text_cards)
WHERE len(lines) >= 3
QUALIFY card_id = min(card_id) OVER (PARTITION BY crawl_id, title, price, location)
"""

_RESPONSES = """(
    SELECT page_id, crawl_id, page_no, try_cast(body AS JSON) AS document
    FROM crawl_pages WHERE source = 'apisite' AND status = 200)"""

CATALOGUE_LISTINGS = f"""
SELECT page_id, item_no::INTEGER AS item_no, (r ->> 'id')::BIGINT AS id, r ->> 'title' AS title,
    r ->> 'subtitle' AS subtitle, r ->> 'propertyType' AS property_type, r ->> 'finishing' AS finishing,
    (r ->> 'unitArea')::DOUBLE AS area, (r ->> 'numberOfBedrooms')::INTEGER AS beds,
    (r ->> 'numberOfBathrooms')::INTEGER AS baths, (r ->> 'hasOffer')::BOOLEAN AS has_offer,
    r ->> 'saleType' AS sale_type, r ->> '$.compound.name' AS compound, r ->> '$.area.name' AS location,
    r ->> '$.developer.name' AS developer, (r ->> '$.paymentPlan.minPrice')::DOUBLE AS price,
    (r ->> '$.paymentPlan.minDownPayment')::DOUBLE AS down_payment,
    (r ->> '$.paymentPlan.minInstallment')::DOUBLE AS installment,
    (r ->> '$.paymentPlan.numberOfInstallmentYears')::INTEGER AS payment_years,
    (r ->> '$.paymentPlan.isCash')::BOOLEAN AS is_cash, left(r ->> 'readyBy', 10) AS ready_by,
    (r ->> 'hasMortgage')::BOOLEAN AS has_mortgage, (r ->> 'portalSelection')::BOOLEAN AS portal_selection,
    (r ->> '$.paymentPlan.downPaymentPercentage')::DOUBLE AS down_payment_pct,
    r ->> '$.paymentPlan.frequency' AS payment_frequency
FROM (
    SELECT page_id, unnest(records) AS r, generate_subscripts(records, 1) AS item_no
    FROM (SELECT page_id, json_extract(document, '$.results[*]') AS records FROM {_RESPONSES}))
"""

EMBEDDED_LISTINGS = """
WITH counted AS (
        SELECT page_id, crawl_id, page_no, regexp_extract(body, '<meta[^>]*itemprop="numberOfItems"[^>]*>') AS meta,
            try_cast(regexp_extract(body, '(?s)<script[^>]*id="__NEXT_DATA__"[^>]*>(.*?)(</script>|$)', 1) AS JSON)
                AS payload,
            json_extract(payload, '$.props.pageProps.searchResult.listings[*]') AS entries
        FROM crawl_pages WHERE source = 'jsonsite' AND status = 200 AND meta != ''),
    live AS (
        SELECT * FROM counted
        QUALIFY NOT bool_or(contains(meta, 'content="0"') OR coalesce(len(entries) = 0, false))
            OVER (PARTITION BY crawl_id ORDER BY page_no)),
    items AS (
        SELECT page_id, generate_subscripts(entries, 1)::INTEGER AS item_no,
            json_extract(unnest(entries), 'property') AS p
        FROM live)
SELECT page_id, item_no, p ->> 'title' AS title, (p ->> '$.price.value')::DOUBLE AS price,
    p ->> '$.location.full_name' AS location, (p ->> '$.size.value')::DOUBLE AS area,
    p ->> 'property_type' AS property_type, p ->> 'bedrooms' AS bedrooms, p ->> 'bathrooms' AS bathrooms
FROM items WHERE len(json_keys(p)) > 0
"""

FETCH_REPORT = """
SELECT source, crawl_id, min(fetched_at)::DATE AS crawl_date, count(*) AS fetches,
    count(*) FILTER (NOT ok) AS failed_fetches, count(DISTINCT page_no) FILTER (ok) AS pages_ok,
    pages_ok + count(DISTINCT page_no) FILTER (NOT ok) - count(DISTINCT page_no) AS pages_retried,
    count(DISTINCT page_no) - pages_ok AS pages_lost,
    greatest(max(page_no), 0) - count(DISTINCT page_no) FILTER (page_no >= 1) AS pages_skipped
FROM (SELECT *, status IS NOT DISTINCT FROM 200 AS ok FROM crawl_pages)
GROUP BY source, crawl_id
"""

CATALOGUE_COMPLETENESS = f"""
WITH counted AS (
        SELECT crawl_id, page_no, (document ->> 'total')::BIGINT AS total,
            len(json_extract(document, '$.results[*]')) AS records,
            json_extract_string(document, '$.results[*].id') AS ids
        FROM {_RESPONSES} WHERE json_type(document, '$.total') IN ('BIGINT', 'UBIGINT')
        QUALIFY page_id = min(page_id) OVER (PARTITION BY crawl_id, page_no)),
    crawls AS (
        SELECT crawl_id, arg_min(total, page_no) AS declared_total, list(page_no) AS pages,
            coalesce(sum(records), 0)::BIGINT AS records,
            coalesce(list_unique(flatten(list(ids))), 0)::BIGINT AS distinct_ids
        FROM (SELECT DISTINCT crawl_id FROM crawl_pages WHERE source = 'apisite') LEFT JOIN counted USING (crawl_id)
        GROUP BY crawl_id)
SELECT crawl_id, declared_total, ceil(declared_total / 50)::INTEGER AS expected_pages,
    list_filter(generate_series(1, expected_pages), lambda page: NOT list_contains(pages, page))::INTEGER[]
        AS missing_pages,
    records, distinct_ids, coalesce(len(missing_pages) = 0 AND distinct_ids >= declared_total, false) AS complete
FROM crawls
"""
