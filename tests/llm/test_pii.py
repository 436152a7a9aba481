"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np

from lintel.llm import pii
from lintel.llm.jobs import personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_and_unshuffled,
    documents,
    generate_text,
    write_documents,
)
from tests.support import index_rows_by, read_table_rows


def digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "@",
        lambda value: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        ".",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        "",
        lambda value: 12 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        "",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, required_substring, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text if required_substring in text else "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_reference_regexes(spark, samples, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_",
        "😀",
        "\n",
        "0",
        "25",
        "256",
        "(1)",
        "x@y.z",
        "1.2.3",
        "4242 4242 4242",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "000001.2.3.0255.6.7.8.9",
        "x@y.z 1.2.3.4, " * 3_000,
        "a@b" + ".c" * 20_000,
    ]
    texts += [row["text"] for row in read_table_rows(samples / "sf0.001", "documents")]
    rows_by_id = index_rows_by(
        personal_data(spark, write_documents(spark, tmp_path, texts)), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        expected, row = reference_spans(text or ""), rows_by_id[doc_id]
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_RULES
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(s.startswith(kind) for s in expected) for kind in REFERENCE_RULES
        ]


def test_classifier_adds_pii_spans_and_ignores_lookalikes(spark, tmp_path):
    cases = {
        "Please call (202) 555-0143 after six.": [("local_phone", "(202) 555-0143")],
        "Your order 2025550143 has left.": [],
        "Call +1 (202) 555-0143 now.": [("phone", "+1 (202) 555-0143")],
        "Write to jo [at] example [dot] org today.": [
            ("spelt_email", "jo [at] example [dot] org")
        ],
        "Dear Maria Garcia, welcome.": [("name", "Maria Garcia")],
        "It is under the General Public License of New Velmara.": [],
        "They were born 03/04/1990 abroad.": [("birth_date", "03/04/1990")],
        "It was published 2020-01-02 and mended on 2021-02-03.": [],
        "The SSN is 219-09-9999.": [("national_id", "219-09-9999")],
        "See part 000-12-3456.": [],
        "Pay to GB82 WEST 1234 5698 7654 32 soon.": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "Pay to GB83 WEST 1234 5698 7654 32 soon.": [],
        "A friend lives at 12 Elm Street now.": [("address", "12 Elm Street")],
    }
    rows_by_id = index_rows_by(
        personal_data(spark, write_documents(spark, tmp_path, cases)), "doc_id"
    )
    for doc_id, (text, expected) in enumerate(cases.items()):
        spans = [
            span.split(":") for span in rows_by_id[doc_id].spans.split(",") if span
        ]
        assert [
            (kind, text[int(start) : int(end)]) for kind, start, end in spans
        ] == expected, text


def planted(seed):
    """Return a text containing one PII value or lookalike, and the value's span (None for a lookalike)."""
    rng = random.Random(seed)

    def fill_digits(template):
        return "".join(
            str(rng.randint(1, 8)) if char == "9" else char for char in template
        )

    name = f"{rng.choice(['Maria', 'Omar', 'Tovik', 'Yelsa'])} {rng.choice(['Smith', 'Khan', 'Brandolo'])}"
    context, value, is_pii = rng.choice(
        [
            (rng.choice(["dear", "signed", "met"]), name, True),
            (
                rng.choice(["call", "mobile", "try"]),
                fill_digits(rng.choice(["(999) 999-9999", "999-999-9999"])),
                True,
            ),
            (rng.choice(["ssn", "has"]), fill_digits("499-99-9999"), True),
            (rng.choice(["born", "dob"]), fill_digits("09/09/2009"), True),
            (rng.choice(["lives at", "near"]), fill_digits("99 Elm Road"), True),
            (
                rng.choice(["order", "serial", "about"]),
                fill_digits("9999999999"),
                False,
            ),
            (rng.choice(["published", "until"]), fill_digits("2019-09-09"), False),
            (
                "at",
                rng.choice(["Velmara City Council", "Quorn Software", "Blue Harbour"]),
                False,
            ),
        ]
    )
    prefix = f"{generate_text(seed, 8)} {context} "
    return f"{prefix}{value} {generate_text(seed + 10**6, 8)}", (
        (len(prefix), len(prefix) + len(value)) if is_pii else None
    )


def test_classifier_precision_and_recall_on_held_out_texts(spark):
    train_set, test_set = (
        dict(map(planted, range(first_seed, first_seed + 600)))
        for first_seed in (0, 600)
    )
    model = pii.fit_pii_model(
        documents(spark, train_set).select(pii.candidates("text").alias("candidates"))
    )
    scanned_rows = (
        documents(spark, test_set)
        .select("text", model.spans(pii.candidates("text")))
        .collect()
    )
    predicted = {
        (text, (span.start, span.end)) for text, spans in scanned_rows for span in spans
    }
    expected = {(text, span) for text, span in test_set.items() if span}
    precision = len(predicted & expected) / len(predicted)
    recall = len(predicted & expected) / len(expected)
    assert precision >= 0.95 and recall >= 0.85


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "😀 jo@a.example, 1.2.3.4 é": "😀 [EMAIL], [IP] é",
        "jo@1.2.3.4": "[EMAIL]",
        "+4242 4242 4242.": "[PHONE].",
        "é jo@a.example" * 20_000: "é [EMAIL]" * 20_000,
        **{text: text for text in EDGE_CASE_TEXTS[:7]},
    }
    redacted_df = documents(spark, cases).select(
        "text", pii.PiiModel({}, {}, -1.0).redact("text")
    )
    assert dict(redacted_df.collect()) == cases


def test_clean_documents_have_no_spans(spark, samples):
    result_df = personal_data(spark, str(samples / "sf0.01"))
    assert result_df.filter(
        "n_email + n_ip + n_card + n_phone = 0 AND spans != ''"
    ).isEmpty()


def test_estimates_labeling_function_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < pii.PRIOR_SHARE, 1, -1)
    votes = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    assert np.allclose(
        pii.estimate_accuracies(*np.unique(votes, axis=0, return_counts=True)),
        accuracies,
        atol=0.02,
    )


def test_scan_and_redaction_run_in_jvm_without_shuffle(spark):
    texts_df = spark.range(3).selectExpr("string(id) AS text")
    assert_native_and_unshuffled(
        texts_df.select(
            pii.PiiModel({}, {"name": 1.0}, 0.0).spans(pii.candidates("text"))
        )
    )
    assert_native_and_unshuffled(
        texts_df.select(pii.PiiModel({}, {"name": 1.0}, 0.0).redact("text"))
    )
