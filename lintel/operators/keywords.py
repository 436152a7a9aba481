"""Dictionary keyword matching that avoids a cross join between texts and dictionary entries."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lintel.functions.basics import nested_literal
from lintel.functions.patterns import (
    WORD_END,
    WORD_START,
    is_word_character,
    build_overlapping_keyword_pattern,
)
from lintel.operators.frames import (
    collect_if_at_most,
    with_size_stats,
    with_columns_once,
)
from lintel.operators.joins import null_safe_join

MAX_INLINE_ENTRIES = 2_000
ANCHOR_LENGTH = 4


def with_keywords(
    df: DataFrame,
    text: Column,
    dictionary: DataFrame,
    output_col: str,
    whole_words: bool = False,
    max_inline_entries: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Add ``output_col`` with the distinct ``dictionary`` rows whose ``keyword`` occurs literally in ``text``.

    Matches are returned as an array of structs, sorted by the dictionary's columns from left to right, so the
    first column can define precedence. A null text yields an empty array.

    A small dictionary is compiled into a single regular expression, which avoids a shuffle. A larger one is
    joined to the distinct texts using short substrings as the join key.
    """
    entries = collect_if_at_most(dictionary, max_inline_entries)
    if entries is None:
        return _match_by_join(df, text, dictionary, output_col, whole_words)
    matches = _match_by_regex(
        text, entries, dictionary.schema.simpleString(), whole_words
    )
    return with_columns_once(df, **{output_col: F.coalesce(matches, F.array())})


def _match_by_regex(
    text: Column, entries: list[Row], entry_type: str, whole_words: bool
) -> Column:
    entries_by_keyword = defaultdict(list)
    for entry in entries:
        if entry.keyword is not None:
            entries_by_keyword[entry.keyword].append(entry.asDict())

    # The pattern only captures the longest keyword at each position, so also include keywords that are its prefixes.
    entries_by_match = {
        keyword: [
            entry
            for end in range(len(keyword) + 1)
            if not (whole_words and is_word_character(keyword[end : end + 1]))
            for entry in entries_by_keyword.get(keyword[:end], ())
        ]
        for keyword in entries_by_keyword
    }
    lookup = nested_literal(entries_by_match, f"map<string,array<{entry_type}>>")
    longest_matches = F.regexp_extract_all(
        text,
        F.lit(build_overlapping_keyword_pattern(entries_by_keyword, whole_words)),
        1,
    )
    return F.sort_array(
        F.array_distinct(
            F.flatten(F.transform(longest_matches, lambda word: lookup[word]))
        )
    )


def _match_by_join(
    df: DataFrame,
    text: Column,
    dictionary: DataFrame,
    output_col: str,
    whole_words: bool,
) -> DataFrame:
    df = df.withColumn("_text", text)
    anchored_entries = dictionary.select(
        F.substring("keyword", 1, ANCHOR_LENGTH).alias("_anchor"),
        F.struct("*").alias("_entry"),
    )
    anchor_lengths = [
        length
        for (length,) in anchored_entries.select(F.length("_anchor"))
        .dropna()
        .distinct()
        .collect()
    ]
    ngrams = (
        F.regexp_extract_all("_text", F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in anchor_lengths
    )

    keyword = F.col("_entry.keyword")
    is_match = F.col("_text").contains(keyword)
    if whole_words:
        escaped_keyword = F.regexp_replace(keyword, r"\p{Punct}", r"\\$0")
        is_match &= F.regexp_like(
            "_text", F.concat(F.lit(WORD_START), escaped_keyword, F.lit(WORD_END))
        )

    matches = (
        df.select("_text")
        .distinct()
        .select(
            "_text", F.explode(F.array_distinct(F.concat(*ngrams))).alias("_anchor")
        )
        .join(anchored_entries, "_anchor")
        .filter(is_match)
        .groupBy("_text")
        .agg(F.sort_array(F.collect_set("_entry")).alias(output_col))
    )
    return (
        null_safe_join(df, with_size_stats(matches), ["_text"])
        .withColumn(output_col, F.coalesce(output_col, F.array()))
        .drop("_text")
    )
