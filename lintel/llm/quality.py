"""Quality filtering with two fixed base rules and a learned decision list, as shuffle-free column expressions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import let
from lintel.llm.corpus import add_column, sample_labelled_documents, sanitize_text
from lintel.llm.decision_lists import DecisionList, fit_decision_list
from lintel.llm.expressions import total

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

# Regex character classes to count, keyed by output field.
CHARACTER_COUNTS = {
    "n_symbols": r"#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"0-9",
    "n_punctuation": r"\p{P}",
}

# Features available to the learned rules. Each is a ratio of two counts, so it doesn't grow with text length.
FEATURES = {
    "characters_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, plus ``base_failed``. All counts are 0 for null or empty text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    trigrams that occur more than once. ``base_failed`` is true if there are under 50 words or over half are repeated.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            **{
                name: F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))
                for name, char_class in CHARACTER_COUNTS.items()
            },
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_ngram_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def tokenize_and_count(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return let(
            words,
            lambda words: let(lines, lambda lines: build_counts(text, words, lines)),
        )

    def apply_base_rules(stats: Column) -> Column:
        too_repetitive = (
            100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
        )
        return stats.withField(
            "base_failed", (stats["n_words"] < MIN_WORDS) | too_repetitive
        )

    return let(let(sanitize_text(text), tokenize_and_count), apply_base_rules)


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> DecisionList:
    """Learn rejection rules for text that passes the base rules, from at most ``max_documents`` labelled documents.

    Held-out labels are never read. The decision list is empty unless both classes have examples.
    """
    sample_df = add_column(
        sample_labelled_documents(documents, labels, "quality", max_documents),
        "counts",
        compute_text_statistics("text"),
    )
    passed_df = sample_df.filter("NOT counts.base_failed").select(
        F.xxhash64("doc_id"), "label", _compute_features(F.col("counts"))
    )
    rows = sorted(passed_df.collect())
    examples = np.array(
        [tuple(features) for _, _, features in rows],
        dtype=[(name, float) for name in FEATURES],
    )
    return fit_decision_list(
        examples,
        np.array([not is_high_quality for _, is_high_quality, _ in rows], dtype=bool),
    )


def assess_quality(text: Column | str, rules: DecisionList) -> Column:
    """Return the text statistics with ``kept`` and ``rejected_by`` fields added.

    ``rejected_by`` is the first learned rule that rejects the text, and is only set if the base rules passed.
    """

    def apply_learned_rules(stats: Column) -> Column:
        matched_rule = F.when(
            ~stats["base_failed"], rules.first_match(_compute_features(stats))
        )
        return stats.withField(
            "kept", ~stats["base_failed"] & matched_rule.isNull()
        ).withField("rejected_by", matched_rule)

    return let(compute_text_statistics(text), apply_learned_rules)


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Drop rows whose ``text`` is null or fails the quality rules. All columns and duplicate rows are preserved."""
    return documents.filter(assess_quality("text", rules)["kept"])


def _compute_features(stats: Column) -> Column:
    ratios = (
        F.try_divide(stats[numerator], stats[denominator]).alias(name)
        for name, (numerator, denominator) in FEATURES.items()
    )
    return F.struct(*ratios)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integer keys that pack each n-gram's hash and position finds the few candidate duplicates. Their text
    is then compared to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)
                ),
            )
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start,
    )
    candidate_keys = _items_with_duplicate_keys(keys, lambda key: F.shiftright(key, 32))
    ngrams = F.transform(
        candidate_keys,
        lambda key: build_ngram_struct(key.bitwiseAND(2**31 - 1).cast("int")),
    )
    return let(
        F.sort_array(
            _items_with_duplicate_keys(ngrams, lambda ngram: ngram["words"])["start"]
        ),
        count_covered_words,
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return let(F.sort_array(items), find_adjacent_duplicates)
