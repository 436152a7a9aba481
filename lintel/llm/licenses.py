"""Licence detection with a trained paragraph classifier, implemented as shuffle-free column expressions.

A logistic regression over word n-grams predicts each paragraph's licence family, or "unknown". A predicted
family is confirmed by comparing the paragraph with the family's templates.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.basics import nested_literal, let
from lintel.llm.corpus import add_column, add_struct_fields, sanitize_text
from lintel.llm.expressions import (
    contains_any,
    build_lookup,
    extract_lowercase_words,
    total,
)
from lintel.llm.license_notices import (
    VERSION_SUFFIXES,
    SENTENCE_TEMPLATES,
    LICENSING_TERMS,
    LICENSE_NAMES,
    LICENSE_PASSAGES,
    PROPRIETARY_FAMILY,
    SPELLING_NORMALIZATIONS,
    UNKNOWN,
)
from lintel.llm.logistic import SparseModel, fit_sparse, softmax

NO_NOTICE = "none"
MIN_SIMILARITY = 0.6
VARIANTS = 6
CALIBRATION_VARIANTS = 2
ONE_WORD_IN = 12

# A paragraph ends at a blank line, or with a line that ends a sentence or is too long to have been wrapped.
PARAGRAPH_BREAK = (
    r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?<=[^\n]{121}\n)|[ \t\r#*/;-]*+\n)"
)
# Boilerplate that often appears next to a notice without changing its meaning.
_COPYRIGHT_LINE = "Copyright (c) the authors. All rights reserved. "
_COMMON_WORDS = (
    " of the and to in a is that for it as was with be by on not this are or"
)


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated licence classifier, with the word bigrams of each template grouped by family."""

    families: list[str]
    classifier: SparseModel
    min_probability: float
    templates: list[list[list[str]]]

    def notices(self, text: Column | str) -> Column:
        """Return ``paragraph, family, probability, similarity, confirmed`` for each paragraph with a licensing term.

        The family is "unknown" if that is the top class or no other reaches ``min_probability``. ``similarity`` is
        the fraction of the closest template's bigrams found in the paragraph. A partial template match confirms a
        family only if the paragraph has a bigram unique to that family. Null or empty text yields no notices.
        """

        def classify_paragraphs(lower_text: Column) -> Column:
            def classify_paragraph(paragraph: Column, index: Column) -> Column:
                classified = let(
                    _ngrams(_tokenize(paragraph)), self._classify
                ).withField("paragraph", index)
                return F.when(contains_any(paragraph, LICENSING_TERMS), classified)

            return F.array_compact(
                F.transform(F.split(lower_text, PARAGRAPH_BREAK), classify_paragraph)
            )

        def find_notices(lower_text: Column) -> Column:
            return F.when(
                contains_any(lower_text, LICENSING_TERMS),
                classify_paragraphs(lower_text),
            ).otherwise(F.array())

        return let(F.lower(sanitize_text(text)), find_notices)

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add ``license, families, notices`` to every row, replacing any existing columns with these names.

        ``families`` lists the confirmed families. ``license`` is the most probable of them, with licence grants ranked
        above proprietary notices and ties broken by the name that sorts last. It is "unknown" if no notice is
        confirmed, and "none" if there are no notices.
        """

        def ranking_key(notice: Column) -> Column:
            return F.struct(
                notice["family"] != PROPRIETARY_FAMILY,
                notice["probability"],
                notice["family"].alias("family"),
            )

        confirmed = F.filter("notices", lambda notice: notice["confirmed"])
        fallback = F.when(F.size("notices") > 0, UNKNOWN).otherwise(NO_NOTICE)
        summary = F.struct(
            F.coalesce(
                F.array_max(F.transform(confirmed, ranking_key))["family"], fallback
            ).alias("license"),
            F.sort_array(F.array_distinct(confirmed["family"])).alias("families"),
            "notices",
        )
        return add_struct_fields(
            add_column(documents, "notices", self.notices("text")), summary
        )

    def _own_pairs(self) -> dict[str, list[str]]:
        """Return the bigrams unique to each family's templates."""
        family_bigrams = [
            {bigram for template in templates for bigram in template}
            for templates in self.templates
        ]
        shared = {
            bigram
            for bigram, n in Counter(
                bigram for bigrams in family_bigrams for bigram in bigrams
            ).items()
            if n > 1
        }
        return {
            family: sorted(bigrams - shared)
            for family, bigrams in zip(self.families, family_bigrams, strict=True)
        }

    def _classify(self, ngrams: Column) -> Column:
        weights = F.array_compact(
            F.transform(ngrams, build_lookup(self.classifier.weights, "array<double>"))
        )
        bias = nested_literal(self.classifier.bias, "array<double>")
        logits = F.aggregate(
            weights, bias, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)
        )

        def get_top_prediction(logits: Column) -> Column:
            class_index = (F.array_position(logits, F.array_max(logits)) - 1).cast(
                "int"
            )
            templates = nested_literal(self.templates, "array<array<array<string>>>")[
                class_index
            ]
            similarities = F.transform(
                templates,
                lambda bigrams: F.size(F.array_intersect(ngrams, bigrams))
                / F.size(bigrams),
            )
            return F.struct(
                F.lit(self.families)[class_index].alias("family"),
                (
                    1
                    / total(
                        F.transform(
                            logits, lambda logit: F.exp(logit - F.array_max(logits))
                        )
                    )
                ).alias("probability"),
                F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("similarity"),
            )

        def apply_thresholds(prediction: Column) -> Column:
            family = F.when(
                prediction["probability"] >= self.min_probability, prediction["family"]
            ).otherwise(UNKNOWN)
            has_unique_bigram = F.arrays_overlap(
                ngrams,
                nested_literal(self._own_pairs(), "map<string,array<string>>")[family],
            )
            confirmed = (family != UNKNOWN) & (
                prediction["similarity"]
                >= F.when(has_unique_bigram, MIN_SIMILARITY).otherwise(1)
            )
            return prediction.withField("family", family).withField(
                "confirmed", confirmed
            )

        return let(let(logits, get_top_prediction), apply_thresholds)


def fit_license_model(
    spark: SparkSession,
    names: Mapping[str, Sequence[str]] = LICENSE_NAMES,
    passages: Mapping[str, Sequence[str]] = LICENSE_PASSAGES,
) -> LicenseModel:
    """Train on augmented variants of each family's passages and of sentences containing its names.

    The passages and names also serve as the family's templates. Augmentation adds neutral words and drops others,
    but never words from the family's names. Held-out variants are used to calibrate the softmax temperature and
    the minimum probability for predicting a family.
    """
    families = sorted({*names, *passages, UNKNOWN})
    seed_texts = [
        (family, text, text)
        for family, family_passages in passages.items()
        for text in family_passages
    ]
    seed_texts += [
        (family, text, name)
        for family in names
        for text, name in _generate_notice_sentences(names[family])
    ]
    examples = _generate_training_variants(
        spark, [(*seed, " ".join(names.get(seed[0], ()))) for seed in seed_texts]
    ).collect()
    train_rows, calibration_rows = (
        [row for row in examples if (row.variant >= VARIANTS) == held_out]
        for held_out in (False, True)
    )

    def one_hot_targets(rows: list) -> np.ndarray:
        return np.eye(len(families))[[families.index(row.family) for row in rows]]

    vocabulary = {
        ngram for row in train_rows if row.variant == 0 for ngram in row.grams
    }
    classifier = fit_sparse(
        [[ngram for ngram in row.grams if ngram in vocabulary] for row in train_rows],
        one_hot_targets(train_rows),
        0.1,
    )
    logit_scale, min_probability = _calibrate(
        classifier.logits([row.grams for row in calibration_rows]),
        one_hot_targets(calibration_rows),
    )
    templates = defaultdict(set)
    for row in train_rows:
        templates[row.family].add(
            tuple([ngram for ngram in row.template if " " in ngram] or row.template)
        )
    family_templates = [
        sorted(map(list, filter(None, templates[family]))) if family != UNKNOWN else []
        for family in families
    ]
    return LicenseModel(
        families, classifier.scaled(logit_scale), min_probability, family_templates
    )


def _generate_notice_sentences(names: Sequence[str]) -> Iterator[tuple[str, str]]:
    """Yield ``(sentence, name)`` for each name and sentence template, cycling through the version suffixes."""
    for name_index, name in enumerate(names):
        for suffix_index, template in enumerate(SENTENCE_TEMPLATES, name_index):
            yield template.format(
                name + VERSION_SUFFIXES[suffix_index % len(VERSION_SUFFIXES)]
            ), name


def _tokenize(text: Column) -> Column:
    text = F.lower(text)
    for pattern, replacement in SPELLING_NORMALIZATIONS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return extract_lowercase_words(text)


def _ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams."""

    def build_ngrams(words: Column) -> Column:
        return F.array_union(
            words,
            F.transform(
                words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
            ),
        )

    return let(words, build_ngrams)


def _generate_training_variants(
    spark: SparkSession, seed_texts: list[tuple[str, str, str, str]]
) -> DataFrame:
    df = spark.range(1).select(
        F.explode(nested_literal(seed_texts, "array<array<string>>")).alias("given")
    )
    df = df.withColumn(
        "variant", F.explode(F.lit(list(range(VARIANTS + CALIBRATION_VARIANTS))))
    )
    (family, text, template, names), variant = (
        F.col("given")[n] for n in range(4)
    ), F.col("variant")

    def should_keep_word(word: Column, index: Column) -> Column:
        return (
            (variant < 2)
            | (F.xxhash64(text, variant, index) % ONE_WORD_IN != 0)
            | F.lower(names).contains(word)
        )

    retained_words = F.filter(_tokenize(text), should_keep_word)
    prefix = _tokenize(
        F.when((variant % 3 == 1) & (family != UNKNOWN), _COPYRIGHT_LINE).otherwise("")
    )
    suffix = _tokenize(F.when(variant % 2 == 1, _COMMON_WORDS).otherwise(""))
    ngrams = _ngrams(F.concat(prefix, retained_words, suffix))
    return df.select(family, variant, ngrams, _ngrams(_tokenize(template))).toDF(
        "family", "variant", "grams", "template"
    )


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Return the maximum-likelihood logit scale and the threshold that maximises correct minus incorrect predictions."""

    def log_likelihood(scale: float) -> float:
        return np.log(softmax(scale * logits)[targets > 0] + 1e-12).sum()

    scale = max(np.geomspace(0.25, 4, 33), key=log_likelihood)
    probabilities = softmax(scale * logits)
    gains = np.where(probabilities.argmax(axis=1) == targets.argmax(axis=1), 1, -1)
    min_probability = max(
        np.arange(0.5, 0.95, 0.05),
        key=lambda threshold: gains[probabilities.max(axis=1) >= threshold].sum(),
    )
    return float(scale), float(min_probability)
