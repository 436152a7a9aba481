"""Encode text with a ``tokenizers`` file into the little-endian uint32 token ids that training jobs read."""

from __future__ import annotations

import os
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lintel.llm.batches import (
    Kernel,
    BoundedCache,
    to_binary_array,
    mapped,
    to_python_objects,
    lengths_to_offsets,
)
from lintel.llm.corpus import sanitize_text

ID_TYPE = np.dtype("<u4")
WORDS_PER_CALL = 256

# Lookup table of UTF-8 lead bytes that can never start a whitespace character.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def encode_token_ids(
    spark: SparkSession, tokenizer_path: Path | str, text: Column | str
) -> Column:
    """Return the full text's token ids as binary (empty for null). Special tokens are neither added nor recognised."""
    broadcast_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return mapped(
        sanitize_text(text),
        "binary",
        lambda: _build_tokenizer_kernel(broadcast_json.value),
    )


def _build_tokenizer_kernel(tokenizer_json: str) -> Kernel:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    if _supports_per_word_encoding(tokenizer):
        return _CachedWordEncoder(tokenizer)
    return lambda texts: pa.array(
        [
            _encode_texts(tokenizer, [text]).tobytes()
            for text in to_python_objects(texts)
        ],
        pa.binary(),
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return np.concatenate([np.array(encoding.ids, ID_TYPE) for encoding in encodings])


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens_are_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain_byte_level
        and added_tokens_are_special
        and tokenizer.normalizer is None
    )


class _CachedWordEncoder:
    """Caches token ids per distinct word. This is safe because byte-level tokens split at the space before a word."""

    def __init__(self, tokenizer: Tokenizer):
        token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        self._ids_of = BoundedCache(partial(_encode_words, tokenizer, token_bytes))

    def __call__(self, texts: pa.Array) -> pa.Array:
        utf8_texts = to_python_objects(texts.cast(pa.binary()))
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = lengths_to_offsets(map(len, utf8_texts))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[text_offsets] = True
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[
            spaces[_IS_WORD_START_BYTE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = pa.array(
            self._ids_of(to_python_objects(words.dictionary)), pa.binary()
        ).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(word_offsets, text_offsets).astype(np.int32), ids
            ),
            b"",
        )


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: list[bytes]
) -> list[bytes]:
    """Encode words in concatenated chunks, then split the ids by word using token byte lengths.

    A text's first word starts a new chunk so that it can't merge with the preceding word.
    """
    first_word_idx = (
        i
        for i, word in enumerate(words)
        if word[0] != 0x20 or len(word) < 2 or not _IS_WORD_START_BYTE[word[1]]
    )
    chunk_offsets = sorted(
        {*first_word_idx, *range(0, len(words), WORDS_PER_CALL), len(words)}
    )
    ids = _encode_texts(
        tokenizer,
        [b"".join(words[start:end]).decode() for start, end in pairwise(chunk_offsets)],
    )
    token_ends = np.cumsum(token_bytes[ids])
    return to_python_objects(
        to_binary_array(
            ids,
            np.searchsorted(
                token_ends, lengths_to_offsets(map(len, words)), side="right"
            ),
        )
    )
