"""Test column expressions against hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from lintel.functions import html, json, listing, numbers, places, text
from lintel.operators.frames import create_local_dataframe

CASES = {
    "amount": (
        lambda raw: numbers.amount(raw, "int"),
        {
            "From 1,200,000 EGP": 1200000,
            "70 m²": 70,
            "0.5": 0,
            "130 Sq. M.": None,
            "0": None,
            "3" * 11: None,
        },
    ),
    "amount_problem": (
        lambda raw: numbers.amount_problem(raw, "int"),
        {
            None: "missing",
            "": "unreadable",
            "1.5.0": "unreadable",
            "0.0": "not_positive",
            "3" * 11: "overflow",
        },
    ),
    "first_amount": (
        numbers.first_amount,
        {
            "130 Sq. M.": "130",
            "1.500.000": "1500000",
            "1.2.3.4": "1234",
            "$9,500.25, or 3": "9500.25",
            "N/A": "",
        },
    ),
    "bedrooms": (
        lambda raw: numbers.parse_room_count(numbers.normalize_bedroom_text(raw)),
        {
            "Studio": 1,
            "office": 1,
            " 3 ": 3,
            " studio": None,
            "3.0": None,
            "7+": None,
            "-1": None,
            "": None,
        },
    ),
    "decimal_text": (
        lambda raw: numbers.decimal_text(raw.cast("double")),
        {
            "1.25e7": "12500000",
            "140.50": "140.5",
            "0": "0",
            "1e-5": "0.00001",
            None: None,
        },
    ),
    "district_token": (
        places.district_token,
        {
            "Estate, Sorvani , Coast": "sorvani",
            "Sorvani, Coast": "sorvani",
            "Old Town\n/\nA, B": "old town",
            ",": "",
        },
    ),
    "is_ad_age": (
        places.is_ad_age,
        {" 2 Weeks ago": True, "1 day ago": True, "Murelago Bay": False},
    ),
    "title_type": (
        listing.title_type,
        {
            "studio apartment": "Studio",
            "apartment or villa": "Apartment",
            "village": "Villa",
            None: "Unknown",
        },
    ),
    "is_ready": (
        listing.is_ready,
        {"apartment": 1, "move-in now": 1, "villa": 0, None: 0},
    ),
    "is_ready_by_whole_words": (
        lambda title: listing.is_ready(title, whole_words=True),
        {"apartment": 0, "apartment (rtm)": 1, "move inside": 0, "شقةrtm": 0, None: 0},
    ),
    "price_per_sqm": (
        lambda area: listing.price_per_sqm(F.lit(201), area.cast("int")),
        {"200": 1.01, "0": None},
    ),
    "word_set": (
        text.word_set,
        {"B, a; b! ٣م": ["a", "b", "٣م"], "m² ?": ["m"], "": [], None: None},
    ),
    "longest_line": (
        lambda card: text.longest_line(F.split(card, "\n")),
        {"ab\ncd\ne": "ab", "🏠🏠\nabc": "abc"},
    ),
    "without_code_fences": (
        text.without_code_fences,
        {" ```sql\nSELECT 1\n```\n": "SELECT 1", "```SQL x": "SQL x"},
    ),
    "decode_entities": (
        html.decode_entities,
        {
            "&amp;lt; &#1588;&#x1F3E0;": "&lt; ش🏠",
            "R&D &nosuch; &": "R&D &nosuch; &",
            "&#99999999999;": "�",
        },
    ),
    "json_document": (
        lambda body: F.to_json(json.document(body)),
        {
            ' {"a": 1}\n': '{"a":1}',
            '{"a": 1} x': None,
            '{"a": 1},2]': None,
            '{"a": 1': None,
            "": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, expected = CASES[name]
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], "given string"
    )
    assert (
        dict(input_df.select("given", expression(F.col("given"))).collect()) == expected
    )
