"""Edge-case rows appended to the sample tables. All data is synthetic, including chat turns and malformed text."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import product

FIRST_ID = 9_000_000
# This timestamp doesn't exist in the test time zone because it falls in the spring-forward DST gap.
BASE_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

_BASE_RAW_ROW = {
    "source": "cardsite",
    "ad_id": 77,
    "scraped_at": BASE_TIMESTAMP,
    "landed_at": BASE_TIMESTAMP,
    "title": "Villa",
    "price": "EGP 5,000,000",
    "area": "140 m²",
    "location": "New Velmara",
    "bedrooms": "3",
    "bathrooms": "2",
}
_AMOUNTS = (
    None,
    "",
    ".",
    "0",
    "0.0",
    ".5",
    "7.",
    "-8",
    "1.500.000",
    "130 Sq. M.",
    "٥٠٠",
    "$95,000",
    "1,507 sqft",
)
_INTEGER_BOUNDARIES = (
    "2147483647",
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "0" * 30 + "12",
)
_ROOMS = (
    None,
    "",
    "STUDIO",
    " studio",
    "office",
    "3.0",
    " 3 ",
    "\t3",
    "+2",
    "-1",
    "-0",
    "007",
    "7+",
    "99999999999",
)
_LOCATIONS = (
    *(
        None,
        "",
        " ",
        ",",
        "a,,b",
        "Estate, sorvani , Region",
        "x\n/\ny, z\n/\nw",
        "new  velmara",
        "Nwe Velmara",
    ),
    *(
        "2 weeks ago",
        " 3 DAYS AGO ",
        "Murelago Bay",
        "lumen coast-shore",
        "New Velmara - 4th Quarter",
        "حي الزهور",
    ),
)
_TITLES = (
    None,
    "",
    " padded ",
    'say "hi", then\nleave',
    "back\\slash\\",
    '\\"',
    "N/A",
    "03",
    "🏠 فيلا",
    "#1",
    "\n",
)
_RAW_OVERRIDES = [
    *(
        {field: text}
        for field in ("price", "area")
        for text in (*_AMOUNTS, *_INTEGER_BOUNDARIES)
    ),
    *({field: text} for field in ("bedrooms", "bathrooms") for text in _ROOMS),
    *(
        {field: "".join(chars)}
        for field in ("price", "bedrooms")
        for chars in product("05.,- ", repeat=3)
    ),
    *({"location": text} for text in _LOCATIONS),
    *({"title": text} for text in _TITLES),
    *(
        {"landed_at": BASE_TIMESTAMP + timedelta(hours=hours, microseconds=micros)}
        for hours in (24, 168)
        for micros in (0, 1)
    ),
    {"source": "newsite", "ad_id": None},
    {"ad_id": -5, "landed_at": datetime(2025, 11, 30, 23, 59, 59)},
    dict.fromkeys(("title", "price", "area", "location", "bedrooms", "bathrooms")),
]
_RAW_ROWS = [
    {"record_id": row_id, **_BASE_RAW_ROW, **override}
    for row_id, override in enumerate(_RAW_OVERRIDES, FIRST_ID)
]

BASE_LISTING = {
    "source": "cardsite",
    "listed_at": BASE_TIMESTAMP,
    "title": "bright apartment with a garden",
    "price": 5_000_000,
    "area": 160,
    "bedrooms": 3,
    "bathrooms": 2,
    "location": "New Velmara",
    "property_type": "Apartment",
}
_LISTING_OVERRIDES = [
    *[{}] * 8,
    *({field: None} for field in BASE_LISTING if field not in ("source", "listed_at")),
    *(
        {field: value}
        for field in ("price", "area", "bedrooms", "bathrooms")
        for value in (0, -1)
    ),
    *({"area": area} for area in (1, 99, 100, 200, 201, 400, 401, 2**31 - 1)),
    *(
        {"price": price, "source": "apisite"}
        for price in (5_100_000, 5_100_001, 5_202_000, 4_901_960, 10**12)
    ),
    *(
        {"location": text}
        for text in (
            "",
            " new velmara\n",
            "NEW VELMARA",
            "Lumen Coast-shore",
            "ALL",
            "100%_sure",
        )
    ),
    *(
        {"property_type": text}
        for text in ("", "apartment", " Villa", "Building", "UNKNOWN")
    ),
    *(
        {"title": text}
        for text in (
            "",
            "?!",
            "Garden, a BRIGHT apartment; with",
            "bright apartment with garden",
        )
    ),
    *(
        {"title": text}
        for text in (
            "Village loft RTM",
            "move-inside oskoska grovesy",
            "𐐀rtm (Oskoska Groves)",
        )
    ),
    {"title": "filler " * 3000 + "chalet in tallumia lagoon, ready to move"},
    {"listed_at": datetime(2025, 12, 31, 23, 59, 59)},
]

_HEADER = "title,price,location,area,bedrooms,bathrooms"
_FILES = [
    (
        "quoted.csv",
        f'\ufeff{_HEADER}\r\n"a, ""b""\nc",5,"x\n/\ny",70,1,1\r\n\r\n"",,,,,\r\nend\\,6, z ,80,2,2',
    ),
    (
        "ragged 100% [1].csv",
        f'\n\n{_HEADER}\nshort,1\nlong,1,a,2,3,4,5,6\n \nsay 5" wide,7,a,2,3,4\n',
    ),
    (
        "mapped.csv",
        '"Title",Price (EGP),Location Cluster,Full Address,Beds,Type,PRICE\nFlat,1,no,Sorvani,2,Loft,9\n',
    ),
    ("long.csv", _HEADER + '\n"' + 'a""b,' * 20_000 + '",5,Sorvani,70,1,1\n'),
    *[("header.csv", _HEADER), ("null.csv", None)] * 2,
    *[
        ("empty.csv", ""),
        ("mark.csv", "\ufeff\n"),
        ("book.xlsx", "PK\x03\x04,\n1,2"),
        ("LOUD.CSV", f"{_HEADER}\na,1"),
    ],
]

_CARDS_HTML = """<!-- <article class="listing-card">commented out</article> -->
<script>let sample = '<article class="listing-card"><h2>in a script</h2></article>';</script>
<ARTICLE data-note="a > b" class='wide listing-card'>
  <h2>outside the details</h2><data id=p value="1&#44;200 &amp; more">shown</data>
  <div class="listing-card-details"><div><div></div></div>
    <h2> Villa&nbsp;<b>&lt;new&gt;</b> &#x1F3E0;&amp;amp;</h2></div>
  <div class="text-caption-1">not this</div><div class="text-gray__dark_2 x text-caption-1">Sorvani
/
Main St</div>
  <ul class="list-none"><li>70 m&sup2;<ul><li>inner</li></ul></li><li></li></ul><ul class=list-none><li>2</li></ul>
</ARTICLE>
<article class="listing-card-like"><h2>no card</h2></article><article class="listing-card"></article>
<article class="listing-card"><data>no value</data><div class="listing-card-details"><h2>cut of"""
_LABELLED_HTML = """<article><h2 aria-label=" Labelled "> </h2><span aria-label="the price">From 1,200.5 EGP</span>
  <span> </span><span>12 m² bed</span><span>3 BEDS</span><span aria-label="BATHS">2</span><span>4 beds</span></article>
<article><span>no title</span></article>
<article><h2></h2><h2><a>Second &quot;heading&quot;</a></h2><p aria-label="Price">ask</p><i data-testid="price">5</i>
  <img aria-label="Location pin"><b data-testid="x-bed-y"> 2 </b><span>bed and bath</span></article>
<article><p aria-label="Title">Last</p><p data-testid="price">1e5</p><span><span>9 sqft</span></span></article>"""


def _build_embedded_page(item_count: int | None, listings: list | None) -> str:
    payload = json.dumps(
        {"props": {"pageProps": {"searchResult": {"listings": listings}}}}
    )
    meta = (
        ""
        if item_count is None
        else f'<meta content="{item_count}" itemprop="numberOfItems">'
    )
    return (
        f'{meta}<script type="application/json" id="__NEXT_DATA__">{payload}</script>'
    )


_PROPERTIES = [
    {"property": value}
    for value in (None, {}, {"other": None}, {"title": "a &amp; b", "price": None})
]
_PAGES = [
    ("cardsite", 1, 1, 200, _CARDS_HTML),
    ("cardsite", 1, 4, None, None),
    ("cardsite", 1, 5, 200, None),
    ("labelsite", 2, 1, 200, _LABELLED_HTML),
    ("labelsite", 2, 1, 500, _LABELLED_HTML),
    ("jsonsite", 3, 1, 200, _build_embedded_page(4, [*_PROPERTIES, None])),
    ("jsonsite", 3, 2, 200, _build_embedded_page(4, _PROPERTIES)[:-30]),
    ("jsonsite", 3, 3, 200, _build_embedded_page(None, [])),
    ("jsonsite", 3, 4, 200, _build_embedded_page(4, _PROPERTIES)),
    ("jsonsite", 3, 5, 200, _build_embedded_page(4, None)),
    ("jsonsite", 3, 5, 200, _build_embedded_page(4, _PROPERTIES)),
    (
        "apisite",
        4,
        2,
        200,
        '{"total": 151, "results": [{"id": 1, "paymentPlan": null}, {"id": 1}, {}, null]}',
    ),
    (
        "apisite",
        4,
        2,
        200,
        '{"total": 7, "results": [{"id": 2, "readyBy": "2027-01-01T00:00:00Z"}]}',
    ),
    ("apisite", 4, 3, 200, '{"total": 151, "results": [{"id": 3}]} trailing'),
    ("apisite", 5, 1, 200, '{"total": "3", "results": []}'),
    ("apisite", 6, 1, 200, '{"total": 0}'),
]

_TEXT_CARDS = (
    None,
    "",
    "a\nb",
    "\n\n",
    "🏠🏠🏠\nabcd\nefgh\nx",
    *["egp 1\n1,200 M² 3\nbeds 2Baths\nSorvani\nnow"] * 2,
)

BASE_REQUEST = {
    "area": 160,
    "bedrooms": 3,
    "bathrooms": 2,
    "location": "New Velmara",
    "property_type": "Apartment",
}
_REQUEST_OVERRIDES = [
    *(
        {"area": value}
        for value in (
            None,
            0,
            -1,
            0.5,
            1e12,
            "120.5",
            "1e3",
            " 7",
            "many",
            True,
            [1],
            {"a": 1},
        )
    ),
    *({"is_ready": value} for value in (None, 1, "1", True)),
    *(
        {name: value}
        for name in ("location", "compound")
        for value in (None, "", 5, "Atlantis", "null")
    ),
    {"extra": [1, 2]},
]
_REQUEST_BODIES = [
    *(json.dumps(BASE_REQUEST | override) for override in _REQUEST_OVERRIDES),
    *(
        None,
        "",
        "null",
        "{}",
        "[]",
        '"text"',
        "{'area': 1}",
        json.dumps([BASE_REQUEST]),
        json.dumps(BASE_REQUEST)[:-1],
    ),
    *(
        f" {json.dumps(BASE_REQUEST)}{suffix}"
        for suffix in ("\n", " x", ",1", "{}", ",1]")
    ),
]

_TURNS = [
    (None, "SELECT 1"),
    (" \n", "NOT_A_DATA_QUERY"),
    ("hello", "```\n not_a_data_query \n```"),
    ("any flat?", "```sql\n```"),
    ("any villa?", "```SQL\nSELECT 1\n```"),
    ("apartment in new velmara under 5,000,000 over 159.5", None),
    ("apartment in new velmara under 5.000001 million over 160", None),
    ("شقة أقل من ٥.١ مليون أكبر من ٠ متر", None),
    ("villa or apartment under 0, thunder 9, moreover 3,", None),
    (f"apartment under {'9' * 40} over {'9' * 12}", None),
    (f"new velmara under {'9' * 40}", None),
    ("word " * 2000 + "apartment under  5 million", None),
]

_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [0.0] * 64,
    *([value, *[1.0] * 63] for value in (None, float("nan"), float("inf"))),
]
_LABELLED_VECTORS = [
    *((vector, 0) for vector in _VECTORS),
    *[([1.0] * 64, None)] * 7,
    *(([value] * 64, 99) for value in (2.0, -2.0)),
]

EDGE_CASE_ROWS = {
    "raw_listings": _RAW_ROWS + _RAW_ROWS[::3],
    "listings": [
        {"listing_id": row_id, **BASE_LISTING, **override}
        for row_id, override in enumerate(_LISTING_OVERRIDES, FIRST_ID)
    ],
    "landing_files": [
        (row_id, "cardsite", name, BASE_TIMESTAMP, text)
        for row_id, (name, text) in enumerate(_FILES, FIRST_ID)
    ],
    "crawl_pages": [
        (
            row_id,
            source,
            FIRST_ID + crawl_offset,
            page_no,
            BASE_TIMESTAMP,
            status,
            "https://portal.example/",
            body,
        )
        for row_id, (source, crawl_offset, page_no, status, body) in enumerate(
            _PAGES, FIRST_ID
        )
    ],
    "text_cards": [
        (row_id, FIRST_ID, 1, BASE_TIMESTAMP, text)
        for row_id, text in enumerate(_TEXT_CARDS, FIRST_ID)
    ],
    "price_requests": [
        (row_id, BASE_TIMESTAMP, body)
        for row_id, body in enumerate(_REQUEST_BODIES, FIRST_ID)
    ]
    * 2,
    "questions": [
        (row_id, BASE_TIMESTAMP, *turn) for row_id, turn in enumerate(_TURNS, FIRST_ID)
    ],
    "embeddings": [
        (row_id, *row) for row_id, row in enumerate(_LABELLED_VECTORS, FIRST_ID)
    ],
    "places": [
        ("NEW VELMARA", "Elsewhere", None, None),
        ("100%_", "Elsewhere", 1.0, 2.0),
    ],
    "compounds": [(1000, "(oskoska groves)"), (1001, "oskoska"), (1002, "a.c")],
}
