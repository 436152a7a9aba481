"""Byte-level BPE backed by a SentencePiece model built directly from a table of token ranks.

SentencePiece merges the adjacent pair whose merged piece has the highest score, leftmost first. With one character
per byte, the negative rank as the score and no normalization, this is equivalent to byte-level BPE.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lintel.llm.batches import (
    BoundedCache,
    mapped,
    to_python_objects,
    lengths_to_offsets,
)
from lintel.llm.corpus import sanitize_text

# Matches contractions; words, numbers and punctuation with an optional leading space; and runs of whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-to-character table: visible ASCII maps to itself and every other byte to a Latin letter.
BYTE_CHARACTERS = "".join(
    chr(byte if 0x20 < byte < 0x7F else 0x100 + byte) for byte in range(256)
)
# SentencePiece requires an unknown piece. This one is outside BYTE_CHARACTERS, so it can't collide with a token.
UNKNOWN_PIECE = "\N{DOUBLE QUESTION MARK}"

# Field numbers and enum values from SentencePiece's model protobuf.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_MODEL_TYPE = 3
_VOCABULARY_SIZE = 4
_UNKNOWN_ID = 40
_TYPE_BPE = 2
_RULE_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


class ByteLevelBpe:
    """Column expressions that encode text to token ids and back. Neither shuffles; only the model is broadcast."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        split_pattern: str = SPLIT_PATTERN,
    ):
        self._model = spark.sparkContext.broadcast(serialise_model(ranks))
        self._split_pattern = split_pattern

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, processing each match of the split pattern independently.

        Null and empty strings produce an empty array. Special tokens in the input are treated as ordinary text.
        """
        model, pattern = self._model, self._split_pattern
        return mapped(
            sanitize_text(text), "array<int>", lambda: _Encoder(model.value, pattern)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null, or any id is null or out of vocabulary."""
        model = self._model
        return mapped(
            F.col(ids) if isinstance(ids, str) else ids,
            "binary",
            lambda: _Decoder(model.value),
        )


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized SentencePiece model in which each token's id is its rank."""
    if sorted(ranks.values()) != list(range(len(ranks))) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            "The ranks have to run from 0 without gaps and include every single byte."
        )
    tokens = sorted(ranks, key=ranks.get)
    pieces = [
        {_PIECE_TEXT: _token_to_piece(token), _PIECE_SCORE: -float(rank)}
        for rank, token in enumerate(tokens)
    ]
    pieces.append({_PIECE_TEXT: UNKNOWN_PIECE, _PIECE_TYPE: _TYPE_UNKNOWN})
    trainer_spec = {
        _MODEL_TYPE: _TYPE_BPE,
        _VOCABULARY_SIZE: len(pieces),
        _UNKNOWN_ID: len(ranks),
    }
    normalizer_spec = {
        _RULE_NAME: "identity",
        _ADD_DUMMY_PREFIX: 0,
        _REMOVE_EXTRA_SPACES: 0,
        _ESCAPE_SPACES: 0,
    }
    fields = [
        *((_PIECES, piece) for piece in pieces),
        (_TRAINER, trainer_spec),
        (_NORMALISER, normalizer_spec),
    ]
    return b"".join(_encode_protobuf_field(*field) for field in fields)


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", BYTE_CHARACTERS)[0]


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | str | dict) -> bytes:
    """Encode one field in protobuf wire format. A dict is encoded as a nested message."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = (
        value.encode()
        if isinstance(value, str)
        else b"".join(_encode_protobuf_field(*field) for field in value.items())
    )
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


class _Encoder:
    def __init__(self, model: bytes, split_pattern: str):
        self._pre_tokens = regex.compile(split_pattern).findall
        self._packed_ids = BoundedCache(
            partial(_encode_pre_tokens, SentencePieceProcessor(model_proto=model))
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens = (
            self._pre_tokens(text, concurrent=False)
            for text in to_python_objects(texts)
        )
        packed_rows = [
            b"".join(self._packed_ids(row_pre_tokens)) for row_pre_tokens in pre_tokens
        ]
        ids = np.frombuffer(b"".join(packed_rows), "<i4")
        return pa.ListArray.from_arrays(
            lengths_to_offsets(len(packed_row) // 4 for packed_row in packed_rows), ids
        )


def _encode_pre_tokens(
    processor: SentencePieceProcessor, pre_tokens: list[str]
) -> list[bytes]:
    """Encode each pre-token as packed int32 ids.

    A pre-token that is in the vocabulary maps to a single token, even if BPE merges would not produce it.
    """
    pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
    unk_id = processor.unk_id()
    id_lists = (
        processor.encode(piece) if piece_id == unk_id else [piece_id]
        for piece, piece_id in zip(pieces, processor.piece_to_id(pieces), strict=True)
    )
    return [struct.pack(f"<{len(ids)}i", *ids) for ids in id_lists]


class _Decoder:
    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        char_to_byte = codecs.charmap_build(BYTE_CHARACTERS)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        self._tokens = pa.array(
            [
                codecs.charmap_encode(piece, "strict", char_to_byte)[0]
                for piece in pieces
            ],
            pa.binary(),
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = pa.array(
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )
