"""Classify toxicity by compression distance: toxic text compresses better with a dictionary trained on toxic text.

Most words in a toxic document are non-toxic, so texts are compressed in one-word windows to keep the surrounding
text from diluting the signal. Each window is compressed with a toxic and a non-toxic Zstandard dictionary. The two
compressed lengths are discretised into a histogram cell, and each cell's weight is calibrated on documents held
out from dictionary training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.llm.batches import (
    Kernel,
    BoundedCache,
    mapped,
    to_python_objects,
    lengths_to_offsets,
    iter_slices,
)
from lintel.llm.corpus import sample_labelled_documents, sanitize_text
from lintel.llm.logistic import fit_sigmoid, sigmoid

TOXICITY_THRESHOLD = 0.5
CALIBRATION_FOLDS = 4
DICTIONARY_BYTES = 64 * 2**10
DICTIONARY_WINDOWS = 8_000

# A word or prefix is considered toxic if at least MIN_TOXIC_SHARE of its occurrences are in toxic documents and
# its log-likelihood ratio against the base rate is at least MIN_SURPRISE.
STEM_LENGTHS = range(3, 10)
MIN_TOXIC_SHARE, MIN_SURPRISE = 0.7, 10.0

# Prior over the toxic fraction of a toxic text. The small fractions help detect a single passage in a long text.
TOXIC_EXTENTS = {1: 0.9, 1 / 8: 0.05, 1 / 64: 0.05}

# Zstandard stores very short inputs uncompressed. Pad with a byte that never occurs in UTF-8 to force compression.
PADDING = b"\xfe" * 24
# Bins per cell dimension: compressed size with the toxic dictionary, bytes saved versus the raw word, and bytes
# saved versus the non-toxic dictionary (starting at -3).
CELL_STEPS, LEAST_LEAD = (10, 8, 8), -3
NUM_CELLS = int(np.prod(CELL_STEPS))


@dataclass(frozen=True)
class Windows:
    """The distinct one-word windows per text, stored as (text index, index into ``words``) pairs."""

    n_texts: int
    words: pa.Array
    text: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Windows:
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        encoded_tokens = tokens.flatten().dictionary_encode()
        token_parts = pc.split_pattern_regex(
            encoded_tokens.dictionary, r"[^\pL\pM\pN]+"
        )
        words = token_parts.flatten().dictionary_encode()
        words_by_token = pa.ListArray.from_arrays(
            token_parts.offsets, words.indices
        ).take(encoded_tokens.indices)
        text_idx = pc.list_parent_indices(tokens).to_numpy()[
            pc.list_parent_indices(words_by_token).to_numpy()
        ]
        word_idx = words_by_token.flatten().to_numpy()
        pairs = np.sort(
            (text_idx << 32 | word_idx)[
                pc.binary_length(words.dictionary).to_numpy()[word_idx] > 0
            ]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return cls(
            len(texts),
            words.dictionary,
            (pairs >> 32).astype(np.int32),
            pairs.astype(np.int32),
        )

    @classmethod
    def joined(cls, parts: list[Windows]) -> Windows:
        words = pa.concat_arrays([part.words for part in parts]).dictionary_encode()
        text_offsets = lengths_to_offsets(part.n_texts for part in parts)
        word_offsets = lengths_to_offsets(len(part.words) for part in parts)
        text_idx = np.concatenate(
            [part.text + offset for part, offset in zip(parts, text_offsets)]
        )
        word_idx = np.concatenate(
            [
                words.indices.to_numpy()[part.word + offset]
                for part, offset in zip(parts, word_offsets)
            ]
        )
        return cls(int(text_offsets[-1]), words.dictionary, text_idx, word_idx)

    def uses(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's document frequency among the texts selected by ``text_mask``."""
        return np.bincount(self.word[text_mask[self.text]], minlength=len(self.words))

    def originals(self, n_bands: int = 6, rows_per_band: int = 10) -> np.ndarray:
        """Return a near-deduplication mask of texts that have words and share no MinHash band with an earlier text."""
        starts = np.flatnonzero(np.diff(self.text, prepend=-1))
        rng = np.random.default_rng(0)
        first_seen_counts = np.zeros(self.n_texts, dtype=int)
        for _ in range(n_bands):
            minhashes = [
                np.minimum.reduceat(rng.random(len(self.words))[self.word], starts)
                for _ in range(rows_per_band)
            ]
            first_seen_counts[
                self.text[starts[np.unique(sum(minhashes), return_index=True)[1]]]
            ] += 1
        return first_seen_counts == n_bands

    def per_cell(self, word_cells: np.ndarray) -> np.ndarray:
        """Count windows by text and cell."""
        counts = np.bincount(
            self.text.astype(int) * NUM_CELLS + word_cells[self.word],
            minlength=self.n_texts * NUM_CELLS,
        )
        return counts.reshape(-1, NUM_CELLS)


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def cells(self) -> BoundedCache:
        """Build a cached word-to-cell lookup. It holds the compressors, so each task builds its own."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_nontoxic = _build_compressor(self.ordinary).compress
        overhead = len(compress_toxic(b"\x01" + PADDING)) - 1

        def assign_cells(words: list[str]) -> list[int]:
            windows = [_pad_word(word) + PADDING for word in words]
            raw_sizes = np.fromiter(map(len, windows), int) - len(PADDING) - 1
            toxic_sizes, nontoxic_sizes = (
                np.fromiter(map(len, map(f, windows)), int) - overhead
                for f in (compress_toxic, compress_nontoxic)
            )
            features = (
                toxic_sizes,
                raw_sizes - toxic_sizes,
                nontoxic_sizes - toxic_sizes - LEAST_LEAD,
            )
            return np.ravel_multi_index(features, CELL_STEPS, mode="clip").tolist()

        return BoundedCache(assign_cells)


@dataclass(frozen=True)
class LikelihoodModel:
    """Models a toxic text as a mixture of non-toxic text and toxic windows whose count grows with text length."""

    cell_ratios: np.ndarray
    toxic_windows: float
    toxic_share: float

    @classmethod
    def fit(
        cls, counts: np.ndarray, is_toxic: np.ndarray, iterations: int = 30
    ) -> LikelihoodModel:
        """Estimate the cell distribution and expected count of toxic windows by expectation-maximisation."""
        nontoxic_probs = (counts[~is_toxic].sum(axis=0) + 0.5) / max(
            counts[~is_toxic].sum(), 1
        )
        counts = counts[is_toxic]
        toxic_probs = (
            counts.sum(axis=0) > 2 * nontoxic_probs * counts.sum()
        ) / NUM_CELLS
        sizes = np.maximum(counts.sum(axis=1), 1)
        base_count = 2.0
        toxic_rate = 0.01
        for _ in range(iterations if toxic_probs.any() else 0):
            expected = base_count + toxic_rate * sizes
            soft_counts = (
                counts
                * np.outer(expected, toxic_probs)
                / (np.outer(expected, toxic_probs) + np.outer(sizes, nontoxic_probs))
            )
            toxic_probs = soft_counts.sum(axis=0) / soft_counts.sum()
            scale_factors = soft_counts.sum(axis=1) / expected
            base_count = base_count * scale_factors.mean()
            toxic_rate = toxic_rate * np.average(scale_factors, weights=sizes)
        return cls(toxic_probs / nontoxic_probs, base_count, toxic_rate)

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """Return each text's log-likelihood ratio, arcsinh-scaled so that long texts don't dominate calibration."""
        sizes = np.maximum(counts.sum(axis=1), 1)
        is_informative = self.cell_ratios > 0
        log_ratios = []
        for toxic_fraction, prior in TOXIC_EXTENTS.items():
            expected = self.toxic_windows + self.toxic_share * sizes * toxic_fraction
            cell_scores = counts[:, is_informative] * np.log1p(
                np.outer(expected / sizes, self.cell_ratios[is_informative])
            )
            log_ratios.append(cell_scores.sum(axis=1) - expected + np.log(prior))
        return np.arcsinh(np.logaddexp.reduce(log_ratios) / 4)


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    evidence: LikelihoodModel
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Uses only the text and requires no shuffle.

        Repeated words count once. Null texts and texts without words score 0.
        """
        kernel_factory = partial(
            _build_scoring_kernel,
            self.dictionaries,
            self.evidence,
            self.slope,
            self.intercept,
        )
        return mapped(sanitize_text(text), "double", kernel_factory)

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Keep rows whose ``text`` scores below ``TOXICITY_THRESHOLD``, preserving all columns and duplicates."""
        return documents.filter(self.score("text") < TOXICITY_THRESHOLD)


def _build_scoring_kernel(
    dictionaries: CompressionDictionaries,
    evidence: LikelihoodModel,
    slope: float,
    intercept: float,
) -> Kernel:
    lookup_cells = dictionaries.cells()

    def score_batch(texts: pa.Array) -> pa.Array:
        windows = Windows.of(texts)
        counts = windows.per_cell(
            np.array(lookup_cells(to_python_objects(windows.words)), dtype=int)
        )
        return pa.array(
            sigmoid(slope * evidence.weigh(counts) + intercept) * counts.any(axis=1)
        )

    return score_batch


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 24 * 2**20,
) -> ToxicityModel:
    """Train on a sample of full labelled texts, capped by document count and bytes. Held-out labels are never read.

    If no words distinguish the toxic examples (e.g. there are too few or none), the model scores every text 0.
    """
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.orderBy(F.xxhash64("doc_id"))
    )
    sample = sample_labelled_documents(
        documents, labels, "toxic", max_documents
    ).filter(F.octet_length("text") <= max_bytes // 8)
    sample = (
        sample.withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
        .select("text", "label")
    )
    model_row = (
        sample.coalesce(1)
        .mapInArrow(_fit_sample, "dictionaries array<binary>, numbers array<double>")
        .first()
    )
    if model_row is None:
        return ToxicityModel(
            CompressionDictionaries(b"", b""),
            LikelihoodModel(np.zeros(NUM_CELLS), 0.0, 0.0),
            0.0,
            -np.inf,
        )
    slope, intercept, toxic_windows, toxic_share, *cell_ratios = model_row.numbers
    likelihood_model = LikelihoodModel(
        np.array(cell_ratios), toxic_windows, toxic_share
    )
    return ToxicityModel(
        CompressionDictionaries(*map(bytes, model_row.dictionaries)),
        likelihood_model,
        slope,
        intercept,
    )


def _fit_sample(sample: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the model in a single task, keeping only the windows in memory rather than the full texts.

    Yields the model as one row, or nothing if no toxic words are found.
    """
    labels = []
    parts = [Windows.of(pa.array([], pa.string()))]
    for batch in sample:
        labels += batch["label"].to_pylist()
        parts += (
            Windows.of(batch["text"][row_slice])
            for row_slice in iter_slices(batch["text"])
        )
    windows = Windows.joined(parts)
    # Drop near-duplicates, or the non-toxic words in a heavily duplicated toxic text would be learned as toxic.
    dedup_mask = windows.originals()
    labels = np.array(labels, dtype=bool)
    is_toxic = dedup_mask & labels
    is_nontoxic = dedup_mask & ~labels
    stem_groupings = _group_by_stem(windows.words)
    folds = np.arange(len(is_toxic)) % CALIBRATION_FOLDS
    final_dictionaries = _train_dictionaries(
        windows, stem_groupings, is_toxic, is_nontoxic
    )
    if not final_dictionaries.toxic:
        return

    counts = np.zeros((len(is_toxic), NUM_CELLS), dtype=np.int32)
    for is_held_out in (folds == fold for fold in range(CALIBRATION_FOLDS)):
        word_cells = np.zeros(len(windows.words), dtype=int)
        word_mask = windows.uses(is_held_out) > 0
        fold_dictionaries = _train_dictionaries(
            windows, stem_groupings, is_toxic & ~is_held_out, is_nontoxic & ~is_held_out
        )
        word_cells[word_mask] = fold_dictionaries.cells()(
            to_python_objects(windows.words.filter(word_mask))
        )
        counts[is_held_out] = windows.per_cell(word_cells)[is_held_out]
    counts = counts[dedup_mask]
    is_toxic = is_toxic[dedup_mask]
    likelihood_model = LikelihoodModel.fit(counts, is_toxic)
    sigmoid_params = fit_sigmoid(likelihood_model.weigh(counts), is_toxic)
    params = [
        *sigmoid_params,
        likelihood_model.toxic_windows,
        likelihood_model.toxic_share,
        *likelihood_model.cell_ratios,
    ]
    yield pa.record_batch(
        {"dictionaries": [astuple(final_dictionaries)], "numbers": [params]}
    )


def _group_by_stem(words: pa.Array) -> list[np.ndarray]:
    """Return arrays of group ids: one for whole words, and one for each prefix length in ``STEM_LENGTHS``."""
    prefixes = (
        pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        for length in STEM_LENGTHS
    )
    return [
        np.arange(len(words)),
        *(encoded.indices.to_numpy() for encoded in prefixes),
    ]


def _train_dictionaries(
    windows: Windows,
    stem_groupings: list[np.ndarray],
    is_toxic: np.ndarray,
    is_nontoxic: np.ndarray,
) -> CompressionDictionaries:
    """Train the toxic and non-toxic dictionaries.

    Labels are document-level, so the toxic dictionary uses only words that are overrepresented in toxic documents.
    """
    toxic_freq = windows.uses(is_toxic)
    nontoxic_freq = windows.uses(is_nontoxic)
    base_rate = (toxic_freq.sum() + 1) / (toxic_freq.sum() + nontoxic_freq.sum() + 2)
    is_toxic_word = np.zeros(len(toxic_freq), dtype=bool)
    for stem_ids in stem_groupings:
        n_toxic = np.bincount(stem_ids, toxic_freq)
        n_nontoxic = np.bincount(stem_ids, nontoxic_freq)
        toxic_share = np.clip(
            n_toxic / np.maximum(n_toxic + n_nontoxic, 1), 1e-9, 1 - 1e-9
        )
        log_ratio = n_toxic * np.log(toxic_share / base_rate) + n_nontoxic * np.log(
            (1 - toxic_share) / (1 - base_rate)
        )
        is_toxic_word |= (
            (toxic_share >= max(MIN_TOXIC_SHARE, base_rate))
            & (log_ratio >= MIN_SURPRISE)
        )[stem_ids]
    toxic_train_freq = toxic_freq * (is_toxic_word & (toxic_freq >= nontoxic_freq))
    nontoxic_train_freq = nontoxic_freq * ~is_toxic_word
    return CompressionDictionaries(
        _train_zstd_dictionary(windows.words, toxic_train_freq),
        _train_zstd_dictionary(windows.words, nontoxic_train_freq),
    )


def _train_zstd_dictionary(words: pa.Array, doc_freq: np.ndarray) -> bytes:
    top_word_idx = np.argsort(-doc_freq, kind="stable")[
        : min(DICTIONARY_WINDOWS, np.count_nonzero(doc_freq))
    ]
    windows = [_pad_word(word) for word in to_python_objects(words.take(top_word_idx))]
    # The trainer looks for recurring segments, and needs multiple samples, each with trailing padding.
    samples = 8 * [
        b"".join(windows[start : start + 16]) + b"\n" * 8
        for start in range(0, len(windows), 16)
    ]
    if not samples:
        return b""
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def _pad_word(word: str) -> bytes:
    """Pad a word with spaces so that dictionary matches can distinguish word boundaries."""
    return f"  {word} ".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor from raw dictionary content, ignoring entropy tables to keep compressed sizes comparable."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=6,
        search_log=6,
        window_log=17,
        hash_log=17,
        chain_log=17,
    )
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dictionary, compression_params=params)
