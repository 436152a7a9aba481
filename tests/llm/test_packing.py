import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lintel.llm.corpus import resolve_tokenizer_path
from lintel.llm.jobs import TOKENIZER_FILE, packed_documents, tokenize_and_chunk
from lintel.llm.packing import pack_chunks, assemble_sequences, shortest_pack_first
from lintel.llm.tokens import encode_token_ids
from lintel.operators.frames import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    write_documents,
)
from tests.support import read_table_rows


def encode(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that sequence IDs and chunk offsets are contiguous."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= 2048
    )
    return list(lengths.values())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "a",
        "'s",
        "1",
        ".",
        "é",
        " ",
        "　",
        "€",
        "\x1c",
        "\x7f",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
    ]
    encoded_rows = (
        documents(spark, texts)
        .select(encode_token_ids(spark, resolve_tokenizer_path(name), "text"))
        .collect()
    )
    assert [np.frombuffer(ids, "<u4").tolist() for (ids,) in encoded_rows] == encode(
        name, texts
    )


def test_packs_each_token_once_with_minimal_padding(spark, samples, tmp_path):
    texts = [*EDGE_CASE_TEXTS, " a" * 2047, " a" * 2048]
    texts += [row["text"] for row in read_table_rows(samples / "sf0.01", "documents")]
    chunks = packed_documents(spark, write_documents(spark, tmp_path, texts)).collect()
    ids_by_doc = [np.array([*ids, 1], "<u4") for ids in encode(TOKENIZER_FILE, texts)]
    packed_counts = defaultdict(int)
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert list(packed_counts.values()) == list(map(len, ids_by_doc))
    assert np.mean(sequence_lengths(chunks)) > 0.99 * 2048


def test_handles_skewed_chunk_lengths_and_duplicate_rows(spark):
    rows = [(doc_id, 0, 300) for doc_id in range(4000)] + 1000 * [
        (7, 0, 300),
        (None, 0, 300),
    ]
    packed_chunks = pack_chunks(
        create_local_dataframe(
            spark, rows, "doc_id bigint, start bigint, length bigint"
        )
    ).collect()
    assert Counter(chunk[:3] for chunk in packed_chunks) == Counter(
        rows
    ) and sequence_lengths(packed_chunks) == 1000 * [1800]


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    for n_words, expected in (
        (2, [257, 257, 1, 1]),
        (3, [257, 257, 257, 1, 1] + 2043 * [9]),
    ):
        chunks_df = tokenize_and_chunk(
            with_clashing_columns(documents(spark, [" a" * n_words, None]))
        )
        (sequence,) = assemble_sequences(pack_chunks(chunks_df), pad_id=9).collect()
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
        assert [(chunk.doc_id, chunk.offset) for chunk in sequence.pieces] == [
            (0, 0),
            (1, n_words + 1),
        ]


@hypothesis_settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_packing_patterns_cover_any_histogram_exactly(histogram):
    patterns = shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.tokens
            == sum(length * n_chunks for length, n_chunks in pattern.runs)
            <= 64
        )
        packed_counts.update(
            {length: n_chunks * pattern.count for length, n_chunks in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)
    assert sum(pattern.count for pattern in patterns if pattern.tokens <= 32) <= 1
