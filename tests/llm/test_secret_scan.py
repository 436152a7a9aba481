"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re

import pytest

from lintel.llm.jobs import leaked_secrets
from lintel.llm.secret_scan import redact_secrets, scan
from lintel.operators.frames import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns, write_documents
from tests.support import assert_rows, index_rows_by, read_table_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_reference_regexes(spark, samples, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "😀",
        "\n",
    ]
    texts = [
        "".join(rng.choices([*fragments, "+", "(", "${", "}", "\\", "`"], k=60))
        for _ in range(3000)
    ]
    texts += EDGE_CASE_TEXTS + [
        row["text"] for row in read_table_rows(samples / "sf0.001", "documents")
    ]
    rows_by_id = index_rows_by(
        leaked_secrets(spark, write_documents(spark, tmp_path, texts)), "doc_id"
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


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "Zx9!"\nb = a + "kQ2#"\ndb_pass = b', ["Zx9!", "kQ2#"]),
        ('clientSecretKey = LATER\nLATER = "q7!Lm0pZ"', ["q7!Lm0pZ"]),
        ('HEAD=Zx9k\nexport SIGNING_KEY="${HEAD}Q2#m"', ["Zx9k", "Q2#m"]),
        ('{"user": "jo", "privateKey": "q7!Lm0pZ"}', ["q7!Lm0pZ"]),
        ("db:\n  passphrase: q7!Lm0pZ\n  host: db1.example", ["q7!Lm0pZ"]),
        ('let auth_key: &str = "q7!Lm0pZ";', ["q7!Lm0pZ"]),
        ("<Password>q7!Lm0pZ</Password>", ["q7!Lm0pZ"]),
        ("- name: DB_PWD\n  value: 'q7!Lm0pZ'", ["q7!Lm0pZ"]),
        ('#define MASTER_KEY "q7!L" "m0pZ"', ["q7!L", "m0pZ"]),
        (
            'conf.set("db.credential", "q7!Lm0pZ"); user.setPassword("r8!Lm0pZ")',
            ["q7!Lm0pZ", "r8!Lm0pZ"],
        ),
        ('url = "Server=db;Pwd=q7!Lm0pZ;"', ["q7!Lm0pZ"]),
        ("private_key: |\n  q7!Lm0pZ\n  r8!Lm0pZ\nhost: db1", ["q7!Lm0pZ\n  r8!Lm0pZ"]),
        ("app.ini: |\n  host=db1\n  pwd=q7!Lm0pZ\n", ["q7!Lm0pZ"]),
        (
            "login --verbose --password q7!Lm0pZ --env DB_PWD=r8!Lm0pZ --host db1.example",
            ["q7!Lm0pZ", "r8!Lm0pZ"],
        ),
        ("Authorization: Bearer q7Lm0pZr8Lm0pZ", ["q7Lm0pZr8Lm0pZ"]),
        (
            'P=q7!Lm0pZ\nA="pg://jo:${P}@db1/app"\nB=redis://:r8!Lm0pZ@db2',
            ["q7!Lm0pZ", "r8!Lm0pZ"],
        ),
        (
            "See https://a.example:808080/@jo or pg://jo:${FROM_VAULT}@db1, and use --password instead.",
            [],
        ),
        ('a = "q7!Lm0pZ"\na = fetch()\ndb_pass = a', []),
        (
            'db_pass = os.environ["DB"]\npwd = settings.value\nauth = "${FROM_VAULT}"',
            [],
        ),
        (
            'password_file = "/etc/q7Lm0pZ"\ntitle = "q7!Lm0pZ"\npublic_key = "q7!Lm0pZ"',
            [],
        ),
        ('db_pass = "changeme"\npwd = "<your password>"\npass = "********"', []),
        ("The key: patience. It's the pass: nothing more.", []),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, expected):
    assert [
        text[span.start : span.end] for span in scan(text) if span.kind == "literal"
    ] == expected


@pytest.mark.parametrize(
    "piece",
    [
        "a=",
        'a="',
        '\\"',
        "a = a + a\npwd = a\n",
        "a: (",
        '"a": "b" + ',
        "a:b ",
        " a: |\n",
        "://a:b",
        " --a",
    ],
)
def test_scans_adversarial_input_in_linear_time(piece):
    assert len(scan('a = "q7!Lm0pZ"\n' + piece * 30_000)) <= 1


@pytest.mark.parametrize("piece", ["a=", "a:", "${a}b="])
def test_scans_long_assignment_chain_before_call_in_linear_time(piece):
    text = piece * 200_000 + 'user.setPassword("q7!Lm0pZ")'
    assert [text[span.start : span.end] for span in scan(text)] == ["q7!Lm0pZ"]


def test_redaction_changes_only_secret_values(spark):
    secret_text = '😀 token = "0123456789abcdef01234567" x'
    redacted_text = '😀 token = "[REDACTED]" x'
    schema = "doc_id bigint, text string, n_chars bigint"
    unchanged_rows = [(None, None, None), (2, "plain", 99), (3, "", 0)]
    input_df = with_clashing_columns(
        create_local_dataframe(
            spark, 2 * [(1, secret_text, len(secret_text))] + unchanged_rows, schema
        )
    )
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes and not scan(redacted_text)
    assert_rows(
        redacted_df,
        with_clashing_columns(
            create_local_dataframe(
                spark,
                2 * [(1, redacted_text, len(redacted_text))] + unchanged_rows,
                schema,
            )
        ),
    )
