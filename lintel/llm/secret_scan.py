"""Detect and redact secrets using regex patterns and assignments to sensitive names."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm.assignments import Constant, resolve_constants
from lintel.llm.batches import mapped, to_python_objects
from lintel.llm.corpus import add_column, quoted, sanitize_text

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")
SPAN_TYPE = "array<struct<start: int, kind: string, end: int, value_start: int, name: string, score: double>>"
REDACTED = "[REDACTED]"
MIN_VALUE_LENGTH, MIN_SCORE = 6, 0.5

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_PATTERNS_BY_KIND = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_ASSIGNMENT_PREFILTER = re.compile(r"[=:<(#]|ENV|ARG")

# Confidence that a name containing these words is assigned a secret.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "api key": 1.0,
    "access key": 1.0,
    "account key": 1.0,
    "encryption key": 1.0,
    "master key": 1.0,
    "private key": 1.0,
    "signing key": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "pwd": 0.9,
    "token": 0.9,
    "authorization": 0.8,
    "pass": 0.8,
    "auth": 0.7,
    "bearer": 0.7,
    "salt": 0.6,
    "key": 0.55,
}
# Name suffixes that indicate metadata about a secret rather than the secret itself.
DESCRIPTIVE_WORDS = frozenset(
    "algorithm count dir endpoint env expiry field file format header hint id label length message method name "
    "path pattern policy prefix prompt provider regex size timeout ttl type uri url user var version".split()
)
_PLACEHOLDER = re.compile(
    r"(?i)change.?me|example|placeholder|undefined|required|your[_ -].*|process\.env\..*"
    r"|(.)\1{5,}+|<.*>|\[.*\]|\{\{.*\}\}"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_VARIABLE = re.compile(r"[A-Za-z_.]+")


class Span(NamedTuple):
    start: int
    kind: str
    end: int
    value_start: int
    name: str | None = None
    score: float = 1.0


def find_secret_spans(text: Column | str) -> Column:
    """Return the secret spans in the full text, sorted by start offset and kind.

    Offsets are in code points, with exclusive ends. The ``assign``, ``access`` and ``hex`` kinds are regex matches.
    A ``literal`` is any additional span whose value propagates to the sensitive ``name``. Null and empty texts
    have no spans. No shuffle is required.
    """
    field_types = [
        pa.int32(),
        pa.string(),
        pa.int32(),
        pa.int32(),
        pa.string(),
        pa.float64(),
    ]
    arrow_type = pa.list_(pa.struct(zip(Span._fields, field_types, strict=True)))
    return mapped(
        sanitize_text(text),
        SPAN_TYPE,
        lambda: lambda texts: pa.array(map(scan, to_python_objects(texts)), arrow_type),
    )


def redact_secrets(documents: DataFrame) -> DataFrame:
    """Replace each secret value in ``text`` with a redaction marker, and update ``n_chars`` if present.

    All rows and columns are preserved. Null texts and texts without secrets are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_redact, to_python_objects(texts)), pa.string())

    redacted = mapped(sanitize_text("text"), "string", lambda: redact_batch)
    redacted_df = add_column(
        documents.select(F.struct("*").alias("row"), "text"), "new", redacted
    )
    updates = {"text": F.col("new"), "n_chars": F.length("new")}
    row = F.col("row")
    for name in updates.keys() & documents.columns:
        row = row.withField(name, F.coalesce(updates[name], quoted("row")[name]))
    return redacted_df.select(row.alias("row")).select("row.*")


def scan(text: str) -> list[Span]:
    assignments = (
        m for m in _ASSIGNMENT_PATTERN.finditer(text) if len(m[1]) >= MIN_VALUE_LENGTH
    )
    spans = [
        Span(m.start(), kind, m.end(), m.start())
        for kind, pattern in _PATTERNS_BY_KIND.items()
        for m in pattern.finditer(text)
    ]
    if _ASSIGNMENT_PREFILTER.search(text):
        spans += [
            *(Span(m.start(), "assign", m.end(), m.start(1)) for m in assignments),
            *_find_sensitive_literals(text),
        ]
    findings, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind))):
        if span.kind in BASE_KINDS or span.end > max_end:
            findings.append(span)
            max_end = max(max_end, span.end)
    return findings


def _redact(text: str) -> str | None:
    """Return the text with secret values redacted, or ``None`` if it contains no secrets."""
    segments, position = [], 0
    for span in sorted(scan(text), key=lambda span: span.value_start):
        if span.value_start >= position:
            segments.append(text[position : span.value_start])
        position = max(position, span.end)
    return REDACTED.join([*segments, text[position:]]) if segments else None


def _find_sensitive_literals(text: str) -> Iterator[Span]:
    visited = set()
    for name, value in resolve_constants(text):
        score = _score_name_sensitivity(name) * _score_value_entropy(value)
        stack = [value] if score >= MIN_SCORE else []
        while stack:
            if (constant := stack.pop()) in visited:
                continue
            visited.add(constant)
            stack += constant.parts
            term = constant.literal
            if not term or _VARIABLE.fullmatch(term.name or ""):
                continue
            if not _PLACEHOLDER.fullmatch(text, term.start, term.end):
                yield Span(term.start, "literal", term.end, term.start, name, score)


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS or "public" in words:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(phrase, 0.0)
        for phrase in [*words, *map(" ".join, zip(words, words[1:]))]
    )


def _score_value_entropy(value: Constant) -> float:
    """Score a value from 0.5 to 1 by its character classes and maximum entropy, or 0 if it is too short."""
    if value.length < MIN_VALUE_LENGTH:
        return 0.0
    char_classes = {
        (char.isupper(), char.islower(), char.isdigit())
        for char in value.characters - {" "}
    }
    return min(
        1.0,
        0.4
        + 0.1 * len(char_classes)
        + min(0.3, value.length * math.log2(len(value.characters)) / 400),
    )
