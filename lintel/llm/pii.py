"""PII detection with weak supervision, using only column expressions.

Patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on each one.
Expectation-maximisation estimates each labeling function's accuracy from corpus-wide counts of vote combinations.
The resulting soft labels train a classifier on a span's votes, shape and context, which makes the final decision
on spans of non-base kinds.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import nested_literal, let
from lintel.llm.corpus import sanitize_text
from lintel.llm.expressions import (
    find_match_spans,
    build_lookup,
    extract_lowercase_words,
    prefix_scan,
    total,
)
from lintel.llm.logistic import fit_sparse, sigmoid
from lintel.llm.pii_kinds import BASE_KINDS, NEGATIVE_CUES, KINDS, PREFILTERS, PiiKind

CONTEXT_CHARACTERS, CUE_WORDS = 40, 3

# Priors: the fraction of candidates that are PII, and a labeling function's accuracy, weighted as 20 pseudo-votes.
PRIOR_SHARE = 0.35
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 20
ACCURACY_RANGE = (0.55, 0.98)

_NEGATIVE_CUES = NEGATIVE_CUES.split()
# Placeholder numbers: a single repeated digit, or an ascending digit sequence.
_DUMMY_DIGITS = (
    r"\A\D*+(?:(\d)(?:\D*+\1){5,}+|1\D*+2\D*+3\D*+4\D*+5\D*+6\D*+7\D*+8\D*+9\D*+0)\z"
)


def _get_kind_keywords(span: Column, keyword_field: str) -> Column:
    """Return the keywords in ``keyword_field`` of the span's ``PiiKind``."""
    return nested_literal(
        [getattr(kind, keyword_field).split() for kind in KINDS], "array<array<string>>"
    )[span["order"]]


def _matches_kind_keywords(span: Column, span_field: str, keyword_field: str) -> Column:
    return F.arrays_overlap(span[span_field], _get_kind_keywords(span, keyword_field))


def _is_embedded(span: Column) -> Column:
    """Check whether the span is part of a longer word, number or path."""
    return span["before"].rlike(r"(?:[\w/#]|\d )\z") | span["after"].rlike(r"\A[\w/]")


# Each labeling function returns true for PII, false for non-PII, or null to abstain.
LABELING_FUNCTIONS = {
    "regex_format": lambda span: span["valid"],
    "regex_dummy": lambda span: F.when(span["value"].rlike(_DUMMY_DIGITS), False),
    "gazetteer_typical": lambda span: F.when(
        F.size(_get_kind_keywords(span, "typical")) > 0,
        _matches_kind_keywords(span, "words", "typical"),
    ),
    "gazetteer_impersonal": lambda span: F.when(
        _matches_kind_keywords(span, "words", "impersonal"), False
    ),
    "context_cue": lambda span: F.when(
        _matches_kind_keywords(span, "words_before", "cues"), True
    ),
    "context_counter_cue": lambda span: F.when(
        F.arrays_overlap(span["words_before"], F.lit(_NEGATIVE_CUES)), False
    ),
    "context_embedded": lambda span: F.when(_is_embedded(span), False),
}


@dataclass(frozen=True)
class PiiModel:
    """Each labeling function's estimated accuracy, and the final classifier's weights and bias in log odds."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    bias: float

    def spans(self, candidate_spans: Column) -> Column:
        """Return ``kind, start, end, probability`` for candidates classified as PII, ordered by start and then kind.

        Base spans are always kept. Spans of non-base kinds are kept if their probability is at least 0.5 and no
        base span contains them.
        """
        lookup_weight = build_lookup(self.weights, "double")

        def classify_span(span: Column, base_end: Column) -> Column:
            log_odds = self.bias + total(
                F.transform(
                    span["features"], lambda x: F.coalesce(lookup_weight(x), F.lit(0.0))
                )
            )
            is_eligible = ~span["kind"].isin(*BASE_KINDS) & (span["end"] > base_end)

            def apply_threshold(probability: Column) -> Column:
                span_fields = (
                    span[name].alias(name) for name in ("kind", "start", "end")
                )
                is_pii = span["base"] | (is_eligible & (probability >= 0.5))
                return F.when(
                    is_pii, F.struct(*span_fields, probability.alias("probability"))
                )

            return let(1 / (1 + F.exp(-log_odds)), apply_threshold)

        def select_pii_spans(spans: Column) -> Column:
            base_ends = prefix_scan(
                F.transform(spans, lambda span: span["base"].cast("int") * span["end"]),
                F.greatest,
            )
            return F.array_compact(F.zip_with(spans, base_ends, classify_span))

        return let(candidate_spans, select_pii_spans)

    def redact(self, text: Column | str) -> Column:
        """Return the full text with each PII span replaced by a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's placeholder. Text without PII spans, including null,
        is returned unchanged.
        """

        def redact_spans(spans: Column) -> Column:
            redacted = let(
                F.split(sanitize_text(text), ""),
                lambda characters: _replace_spans(characters, spans),
            )
            return F.when(F.size(spans) > 0, redacted)

        return F.coalesce(let(self.spans(candidates(text)), redact_spans), text)


def candidates(text: Column | str) -> Column:
    """Return all candidate spans in the text with their ``votes`` and ``features``; null or empty text yields none.

    Offsets are in code points, with exclusive ends. Within a kind, matches are leftmost and non-overlapping.
    """

    def find_kind_spans(
        kind_index: int, kind: PiiKind, text: Column, prefilter_flags: Column
    ) -> Column:
        def annotate_span(span: Column) -> Column:
            is_valid = (
                kind.valid(span["value"]) if kind.valid else F.lit(None).cast("boolean")
            )
            return span.withField("order", F.lit(kind_index)).withField(
                "valid", is_valid
            )

        matches = F.transform(
            find_match_spans(text, kind.pattern, CONTEXT_CHARACTERS), annotate_span
        )
        return (
            F.when(prefilter_flags[kind.needs], matches).otherwise(F.array())
            if kind.needs
            else matches
        )

    def find_all_spans(text: Column) -> Column:
        prefilter_flags = F.struct(
            *(prefilter(text).alias(name) for name, prefilter in PREFILTERS.items())
        )
        return let(
            prefilter_flags,
            lambda flags: F.concat(
                *(find_kind_spans(i, kind, text, flags) for i, kind in enumerate(KINDS))
            ),
        )

    return F.sort_array(
        F.transform(
            F.transform(let(sanitize_text(text), find_all_spans), _with_word_fields),
            _label_and_featurize,
        )
    )


def fit_pii_model(candidates_df: DataFrame, spans_per_kind: int = 1000) -> PiiModel:
    """Fit a PII model on a corpus's ``candidates`` column; no labels are needed.

    Accuracies are estimated from the votes on all candidates. The classifier is fitted on a hash-based sample of
    about ``spans_per_kind`` distinct candidates per kind, capped overall at twice the combined target size. With no
    candidates, the model detects only base spans.
    """
    distinct_df = (
        candidates_df.select(F.inline("candidates"))
        .groupBy("kind", "votes", "features")
        .count()
    )
    aggregations = F.sum("count").alias("spans"), F.count("*").alias("different")
    vote_counts = sorted(
        distinct_df.groupBy("kind", "votes").agg(*aggregations).collect()
    )
    distinct_counts = Counter()
    accuracies = estimate_accuracies(
        _matrix([row.votes for row in vote_counts]), [row.spans for row in vote_counts]
    )

    for row in vote_counts:
        distinct_counts[row.kind] += row.different
    hash_bucket = F.pmod(
        F.xxhash64("features"),
        nested_literal(distinct_counts, "map<string,bigint>")[F.col("kind")],
    )
    sample = distinct_df.filter(hash_bucket < spans_per_kind).select(
        "features", "votes"
    )
    sample = sorted(sample.limit(2 * spans_per_kind * len(KINDS)).collect())
    soft_labels = _posterior(_matrix([votes for _, votes in sample]), accuracies)
    classifier = fit_sparse(
        [features for features, _ in sample],
        np.column_stack([1 - soft_labels, soft_labels]),
        penalty=0.1,
    )
    weights = {
        name: round(positive - negative, 4)
        for name, (negative, positive) in classifier.weights.items()
    }
    bias = classifier.bias[1] - classifier.bias[0] if sample else _log_odds(PRIOR_SHARE)
    return PiiModel(
        dict(zip(LABELING_FUNCTIONS, accuracies.tolist(), strict=True)),
        weights,
        float(bias),
    )


def estimate_accuracies(
    votes: np.ndarray, counts: list[int], iterations: int = 100
) -> np.ndarray:
    """Estimate labeling function accuracies by EM over vote combinations (1, -1, or 0 to abstain) and their counts."""
    weights = np.array(counts, dtype=float)
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(iterations):
        posterior = _posterior(votes, accuracies)[:, None]
        expected_correct = (
            weights @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
            + PRIOR_ACCURACY * PRIOR_VOTES
        )
        accuracies = np.clip(
            expected_correct / (weights @ (votes != 0) + PRIOR_VOTES), *ACCURACY_RANGE
        )
    return accuracies


def _matrix(votes: list[list[int]]) -> np.ndarray:
    return np.array(votes).reshape(-1, len(LABELING_FUNCTIONS))


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return sigmoid(_log_odds(PRIOR_SHARE) + votes @ _log_odds(accuracies))


def _replace_spans(characters: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Indexes each character, as substring and slice are linear in the text length."""

    def extract_range(start: Column, end: Column) -> Column:
        range_characters = F.transform(
            F.sequence(start, end - 1), lambda index: characters[index]
        )
        return F.when(start < end, F.array_join(range_characters, "")).otherwise("")

    def build_redacted_text(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(extract_range(max_ends[i], span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            extract_range(F.array_max(max_ends), F.size(characters)),
        )

    return let(
        prefix_scan(F.array_prepend(spans["end"], 0), F.greatest), build_redacted_text
    )


def _with_word_fields(span: Column) -> Column:
    preceding_words = F.slice(
        F.reverse(extract_lowercase_words(span["before"])), 1, CUE_WORDS
    )
    return span.withField("words", extract_lowercase_words(span["value"])).withField(
        "words_before", preceding_words
    )


def _label_and_featurize(span: Column) -> Column:
    """Reduce a candidate to its position, kind, votes and classifier features, none of which contain its raw value."""
    kind = F.lit([kind.name for kind in KINDS])[span["order"]]
    shape = F.regexp_replace(
        F.regexp_replace(F.substring(span["value"], 1, 40), r"\p{L}+", "a"), r"\d", "9"
    )
    attributes = {
        "shape": shape,
        "before": F.get(span["words_before"], 0),
        "after": F.get(extract_lowercase_words(span["after"]), 0),
    }

    def build_candidate(votes: Column) -> Column:
        vote_features = (
            F.when(votes[n] != 0, F.concat_ws("=", F.lit(name), votes[n]))
            for n, name in enumerate(LABELING_FUNCTIONS)
        )
        text_features = (
            F.concat(kind, F.lit(f":{name}="), attribute)
            for name, attribute in attributes.items()
        )
        return F.struct(
            *(span[name].alias(name) for name in ("start", "order", "end")),
            kind.alias("kind"),
            (kind.isin(*BASE_KINDS) & span["valid"]).alias("base"),
            votes.alias("votes"),
            F.array_compact(F.array(kind, *vote_features, *text_features)).alias(
                "features"
            ),
        )

    votes = (
        F.coalesce(2 * labeling_fn(span).cast("int") - 1, F.lit(0))
        for labeling_fn in LABELING_FUNCTIONS.values()
    )
    return let(F.array(*votes), build_candidate)
