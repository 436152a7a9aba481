"""Test the HTML extractors against an html.parser reference implementation, the listing exports, and the daily job."""

from __future__ import annotations

import re
from collections.abc import Iterator
from decimal import Decimal
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pytest
from pyspark.sql import functions as F

from lintel.plans.scraping import crawls, daily, html_pages, json_pages, sql
from lintel.plans.scraping.portal import FILE_FIELDS
from lintel.plans.sql import TITLE_TYPE
from lintel.sources.csv import CsvExport
from tests.odd_rows import FIRST_ID, BASE_TIMESTAMP
from tests.support import (
    add_rows,
    assert_rows,
    connect_duckdb,
    query_silver_listings,
    read_table_rows,
)


class HtmlTreeParser(HTMLParser):
    def __init__(self, markup: str):
        super().__init__()
        self.root = Element("root")
        self.open = [self.root]
        self.feed(re.sub(r"<[^>]*\Z", "", markup))
        self.close()

    def handle_starttag(self, tag, attributes):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attributes}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag in (element.tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "#text").text = data


def text(element: Element) -> str:
    return "".join(element.itertext()).strip()


def find_by_classes(parent: Element, tag: str, *classes: str) -> list[Element]:
    return [
        element
        for element in parent.iter(tag)
        if set(classes) <= set(element.get("class", "").split())
    ]


def iter_articles(
    tables: str, source: str, *classes: str
) -> Iterator[tuple[int, int, Element]]:
    for page in read_table_rows(tables, "crawl_pages"):
        if (page["source"], page["status"]) == (source, 200):
            for position, card in enumerate(
                find_by_classes(
                    HtmlTreeParser(page["body"] or "").root, "article", *classes
                ),
                start=1,
            ):
                yield page["page_id"], position, card


def expected_card_rows(tables: str) -> Iterator[tuple]:
    for page_id, position, card in iter_articles(tables, "cardsite", "listing-card"):
        titles = (
            text(h2)
            for div in find_by_classes(card, "div", "listing-card-details")
            for h2 in div.iter("h2")
        )
        prices = (data.get("value") for data in card.iter("data"))
        locations = map(
            text, find_by_classes(card, "div", "text-caption-1", "text-gray__dark_2")
        )
        specs = (
            text(li)
            for ul in find_by_classes(card, "ul", "list-none")
            for li in ul.findall("li")
        )
        yield page_id, position, *(
            next(values, None)
            for values in (titles, prices, locations, specs, specs, specs)
        )


def parse_labelled_fields(card: Element) -> dict:
    def find_by_attr(attribute: str, substring: str, tag: str = "*") -> list[Element]:
        return [
            element
            for element in card.findall(f".//{tag}")
            if substring in element.get(attribute, "")
        ]

    def coalesce_text(*candidates: list[Element]) -> str | None:
        values = (
            text(matches[0]) or matches[0].get("aria-label", "").strip()
            for matches in candidates
            if matches
        )
        return next(filter(None, values), None)

    fields = {
        "title": coalesce_text(
            card.findall(".//h2"),
            card.findall(".//h2//a"),
            find_by_attr("aria-label", "Title"),
        ),
        "price": coalesce_text(
            find_by_attr("aria-label", "Price"),
            find_by_attr("aria-label", "price", "span"),
            find_by_attr("data-testid", "price"),
        ),
    }
    for label in ("Location", "Area", "Bed", "Bath"):
        fields[label.lower()] = coalesce_text(
            find_by_attr("aria-label", label),
            find_by_attr("data-testid", label.lower()),
        )
    for span in card.iter("span"):
        span_label, span_text = span.get("aria-label", "").lower(), text(span)
        for field, keywords in (
            ("area", ("m²", "sqft")),
            ("bed", ("bed",)),
            ("bath", ("bath",)),
        ):
            if (
                span_text
                and not fields[field]
                and (
                    field in span_label
                    or any(kw in span_text.lower() for kw in keywords)
                )
            ):
                fields[field] = span_text
                break
    price_text = re.sub(",|EGP|From", "", fields["price"] or "").strip()
    return fields | {
        "price": (
            float(price_text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", price_text)
            else None
        )
    }


def expected_labelled_rows(tables: str) -> Iterator[tuple]:
    for page_id, position, card in iter_articles(tables, "labelsite"):
        if (fields := parse_labelled_fields(card))["title"]:
            yield page_id, position, *fields.values()


def test_card_pages_are_scraped_and_exported_to_csv(spark, tables, warehouse):
    expected = list(expected_card_rows(tables))
    edge_case = (
        FIRST_ID,
        1,
        "Villa\xa0<new> 🏠&amp;",
        "1,200 & more",
        "Sorvani\n/\nMain St",
        "70 m²inner",
        "",
        "2",
    )
    assert edge_case in expected
    assert_rows(html_pages.scrape_card_pages(spark, tables), expected)

    exported_df = CsvExport(spark, warehouse.path("cardsite_csv")).read()
    assert tuple(exported_df.columns) == FILE_FIELDS
    assert_rows(exported_df, [[value or None for value in row[2:]] for row in expected])


def test_labelled_pages_use_fallback_selectors_per_field(spark, tables):
    expected = list(expected_labelled_rows(tables))
    assert (
        FIRST_ID + 3,
        1,
        "Labelled",
        1200.5,
        None,
        "12 m² bed",
        "3 BEDS",
        "2",
    ) in expected
    assert_rows(html_pages.scrape_labelled_pages(spark, tables), expected)


def test_parses_deeply_nested_elements(spark, data_dir):
    nested_divs = "<div>" * 100 + "</DIV>" * 100
    nested_lists = "<ul><li>" * 100 + "!" + "</li></ul>" * 100
    card_html = (
        f'<article class="listing-card"><div class="listing-card-details">{nested_divs}<h2>Deep</h2></div><h2>Outside</h2>'
        f'<data value="<b>5"></data><ul class="list-none"><li>90{nested_lists}</li><li>2</li></ul></article>'
    )
    labelled_html = f'<article><h2>Deep</h2><div aria-label="Location">{nested_divs}Sorvani</div> outside</article>'
    pages = [(1, "cardsite", card_html), (2, "labelsite", labelled_html)]
    add_rows(
        data_dir,
        "crawl_pages",
        [
            (n, source, 1, 1, BASE_TIMESTAMP, 200, "u", body)
            for n, source, body in pages
        ],
    )
    assert_rows(
        html_pages.scrape_card_pages(spark, data_dir),
        [(1, 1, "Deep", "<b>5", None, "90!", "2", None)],
    )
    assert_rows(
        html_pages.scrape_labelled_pages(spark, data_dir),
        [(2, 1, "Deep", None, "Sorvani", None, None, None)],
    )


def test_duplicate_json_keys_keep_last_value(spark, data_dir):
    catalogue_json = '{"x": 1, "x": 2, "total": 9, "total": 1, "results": [{"id": 4, "title": "Old", "title": "New"}]}'
    listings_json = '{"searchResult": {"listings": [{"property": {"title": "Old", "title": "New"}}]}}'
    embedded_html = (
        '<meta itemprop="numberOfItems" content="1"><script id="__NEXT_DATA__">'
    )
    embedded_html += f'{{"props": {{"pageProps": {listings_json}}}}}'
    pages = [
        (1, "apisite", catalogue_json),
        (2, "jsonsite", f"{embedded_html}</script>"),
    ]
    add_rows(
        data_dir,
        "crawl_pages",
        [
            (n, source, n, 1, BASE_TIMESTAMP, 200, "u", body)
            for n, source, body in pages
        ],
    )
    for job in (json_pages.scrape_api_catalogue, json_pages.scrape_embedded_json):
        assert_rows(job(spark.newSession(), data_dir).select("title"), [("New",)])
    assert_rows(
        crawls.api_crawl_completeness(spark.newSession(), data_dir),
        [(1, 1, 1, [], 1, 1, True)],
    )


def test_skipped_pages_are_reported_with_their_reason(spark, tables, warehouse):
    json_pages.scrape_embedded_json(spark, tables)
    skipped_df = (
        warehouse.table("jsonsite_skipped_pages")
        .read()
        .filter(F.col("page_id") >= FIRST_ID)
    )
    expected = [
        (2, "not complete JSON"),
        (3, "no item count"),
        (5, "empty"),
        (5, "past the end of its crawl"),
    ]
    assert_rows(skipped_df.select("page_no", "problem"), expected)


@pytest.fixture
def market(tables) -> list[tuple]:
    rows = [
        row[2:]
        for row in (*expected_card_rows(tables), *expected_labelled_rows(tables))
    ]
    with connect_duckdb(tables) as connection:
        for room_columns, query in (
            ("bedrooms, bathrooms", sql.TEXT_CARD_LISTINGS),
            ("beds, baths", sql.CATALOGUE_LISTINGS),
            ("bedrooms, bathrooms", sql.EMBEDDED_LISTINGS),
        ):
            rows += connection.sql(
                f"SELECT title, price, location, area, {room_columns} FROM ({query})"
            ).fetchall()

    def to_string(value) -> str | None:
        return (
            f"{Decimal(str(value)).normalize():f}"
            if isinstance(value, int | float)
            else value or None
        )

    bronze_rows = [
        tuple(map(to_string, (title, price, area, location, *rooms)))
        for title, price, location, area, *rooms in rows
    ]
    report_sql = f"SELECT location, {TITLE_TYPE}, count(*), avg(price), min(price), max(price) FROM listings GROUP BY 1, 2"
    return query_silver_listings(bronze_rows, report_sql, tables)


def test_portal_failure_is_isolated_and_retried_on_next_run(
    spark, tables, warehouse, market
):
    failing_portal = daily.PORTALS[0]._replace(
        extract=lambda df: df.select(F.raise_error("new layout").cast("string"))
    )
    assert (
        daily.run_daily(tables, warehouse, [failing_portal, *daily.PORTALS[1:]]).count()
        > 0
    )
    failed_rows = (
        warehouse.table(daily.PORTAL_STATUS_TABLE)
        .read()
        .filter("status = 'failed'")
        .collect()
    )
    assert [(row.source, "new layout" in row.error) for row in failed_rows] == [
        ("cardsite", True)
    ]

    stamp_before_retry = warehouse.table("apisite_listings").stamp()
    assert_rows(daily.crawl_to_market(spark, tables), market)
    assert warehouse.table("apisite_listings").stamp() == stamp_before_retry
