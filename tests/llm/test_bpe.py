import hashlib
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lintel.llm.bpe import SPLIT_PATTERN, ByteLevelBpe, read_ranks, serialise_model
from lintel.llm.corpus import resolve_tokenizer_path
from lintel.llm.jobs import RANKS_FILE, bpe_round_trip
from lintel.operators.frames import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, write_documents
from tests.support import assert_rows, read_table_rows


def encoding(ranks):
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_round_trip_digests_match_tiktoken(spark, samples, tmp_path):
    texts = EDGE_CASE_TEXTS + [
        row["text"] for row in read_table_rows(samples / "sf0.001", "documents")
    ]
    encode = encoding(read_ranks(resolve_tokenizer_path(RANKS_FILE))).encode_ordinary
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(encode(text or ""), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(x).hexdigest() for x in (ids, (text or "").encode())),
            )
        )
    assert_rows(
        bpe_round_trip(spark, write_documents(spark, tmp_path, texts)), expected
    )


def test_encoding_matches_tiktoken_for_all_assigned_characters(spark):
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(f" {c}'s  {c}" for c in assigned_chars[start : start + 2000])
        for start in range(0, len(assigned_chars), 2000)
    ]
    encoded_df = documents(spark, texts).select(
        ByteLevelBpe(spark, ranks).encode("text")
    )
    assert [ids for (ids,) in encoded_df.collect()] == list(
        map(encoding(ranks).encode_ordinary, texts)
    )


def test_handles_token_unreachable_by_merges_and_invalid_input(spark):
    codec = ByteLevelBpe(
        spark, {**{bytes([byte]): byte for byte in range(256)}, b"aa": 256, b"xyz": 257}
    )
    encoded_df = documents(spark, ["xyz", "aaa", "xyzx"]).select(codec.encode("text"))
    assert [ids for (ids,) in encoded_df.collect()] == [
        [257],
        [256, 97],
        [120, 121, 122, 120],
    ]
    ids_df = create_local_dataframe(
        spark,
        [([257, 255],), ([],), (None,), ([97, None],), ([258],), ([-1],)],
        "ids array<int>",
    )
    assert [text for (text,) in ids_df.select(codec.decode("ids")).collect()] == [
        b"xyz\xff",
        b"",
        *[None] * 4,
    ]
    invalid_utf8_df = spark.range(1).select(
        codec.decode(codec.encode(F.lit(b"a\xff").cast("string")))
    )
    assert invalid_utf8_df.first()[0] == "a�".encode()


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        serialise_model({b"a": 0})
