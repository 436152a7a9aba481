"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from lintel.llm import warc_format
from lintel.llm.jobs import warc_round_trip
from lintel.llm.sql import ARCHIVED_PAGES_SQL
from lintel.llm.warc import read_warc, resolve_revisits, write_warc
from lintel.operators.frames import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    write_table,
)
from tests.support import assert_matches_sql, assert_rows, read_table_rows

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-02",
    "WARC-Target-URI": "a:b",
}
VALID_RECORD = warc_format.format_record(HEADERS, b"hello")
compress_frame = zstandard.ZstdCompressor(write_checksum=True).compress


def read(data, **limits):
    return [
        record.error or record.payload
        for record in warc_format.read_archive(io.BytesIO(data), **limits)
    ]


def test_round_trip_matches_sql(spark, samples, tmp_path, as_if_large):
    texts = 2 * [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n\r\n" * 9,
        generate_text(0, 300_000),
    ]
    rows = [
        (-n, [None, "", "http://a.example/é\r\nX: y"][n % 3], text)
        for n, text in enumerate(texts, 1)
    ]
    rows += [*rows[7:9], *rows[-6:-4], (None, None, "é" * 50)]
    rows += [
        tuple(row.values()) for row in read_table_rows(samples / "sf0.001", "pages")
    ]
    assert_matches_sql(
        warc_round_trip(spark, write_table(spark, tmp_path, "pages", rows)),
        ARCHIVED_PAGES_SQL,
        tmp_path,
    )


def test_archives_embed_dictionary_and_are_valid_zstandard(spark, tmp_path):
    archive_dir = tmp_path / "an archive"
    texts = [generate_text(n, 200) for n in range(400)]
    rows = [(n, "http://a.example", text) for n, text in enumerate(texts)]
    pages_df = create_local_dataframe(
        spark, rows, "page_id int, url string, html string"
    )
    write_warc(
        with_clashing_columns(pages_df).coalesce(1),
        str(archive_dir),
        archive_bytes=250_000,
    )
    archives = [path.read_bytes() for path in archive_dir.glob("*.warc.zst")]
    record_count = 0
    for data in archives:
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(data[8 + size :]).dict_id
            == dictionary.dict_id()
        )
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
            data, read_across_frames=True
        )
        record_count += reader.read().count(b"WARC/1.1\r\n")
    assert len(archives) == 3 and record_count == 400
    for threshold in (0, 2**30):
        payloads_df = read_warc(
            spark, str(archive_dir), stream_from_bytes=threshold
        ).select("payload")
        assert_rows(payloads_df, [(text.encode(),) for text in texts])


def test_revisits_resolve_to_original_response_payload(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    shared_html = generate_text(0, 100)
    rows = [
        (1, None, shared_html),
        (1, None, shared_html),
        (2, None, shared_html),
        (3, None, shared_html),
        (4, None, "short"),
    ]
    write_warc(
        create_local_dataframe(spark, rows, "page_id int, url string, html string"),
        str(archive_dir),
    )
    (archive_dir / "broken.warc.zst").write_bytes(b"plain text")
    records_df = read_warc(spark, str(archive_dir)).selectExpr(
        "*", "1 AS row", "2 AS response", "3 AS original", "4 AS `a.b`"
    )
    resolved_df = resolve_revisits(records_df)
    assert resolved_df.dtypes == records_df.dtypes
    assert_rows(
        resolved_df.select("payload"),
        [*4 * [(shared_html.encode(),)], (b"short",), (None,)],
    )
    unmatched_df = resolve_revisits(
        records_df.filter("headers['warc-type'] = 'revisit'")
    )
    assert_rows(unmatched_df.select("payload", "original"), 2 * [(None, 3)])


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            compress_frame(VALID_RECORD.replace(b"Length: 5", b"Length: 4")),
            "content-length",
        ),
        (compress_frame(VALID_RECORD + VALID_RECORD), "content-length"),
        (compress_frame(VALID_RECORD[:-2]), "content-length"),
        (compress_frame(VALID_RECORD.replace(b"hello", b"jello")), "block digest"),
        (
            compress_frame(
                warc_format.format_record(
                    {**HEADERS, "WARC-Payload-Digest": "sha1:AA"}, b""
                )
            ),
            "payload digest",
        ),
        (
            compress_frame(VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1")),
            "not a WARC record",
        ),
        (
            compress_frame(VALID_RECORD.replace(b"WARC-Target-URI", b"Other")),
            "warc-target-uri is missing",
        ),
        (compress_frame(VALID_RECORD.replace(b"2025-01-02", b"today")), "not a date"),
        (compress_frame(VALID_RECORD)[:-4] + b"\0\0\0\0", "checksum"),
        (compress_frame(warc_format.format_record(HEADERS, bytes(10**6))), "too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    before, actual_error, after = read(
        compress_frame(VALID_RECORD) + damaged + compress_frame(VALID_RECORD),
        max_record_bytes=10**5,
    )
    assert before == after == b"hello" and error in actual_error


def test_framing():
    assert read(b"") == []
    assert read(compress_frame(VALID_RECORD) + compress_frame(VALID_RECORD)[:-9]) == [
        b"hello",
        "file is cut off",
    ]
    assert read(b"plain text") == ["not a Zstandard frame"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    record = warc_format.format_record(
        {**HEADERS, "WARC-Payload-Digest": digest, "Note": "folded\r\n line"}, b"hello"
    )
    dictionary = zstandard.train_dictionary(
        2000, [record + generate_text(n, 50).encode() for n in range(100)]
    )
    body = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(record)
    assert read(
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes() + body
    ) == [b"hello"]
    assert "ictionary" in read(body)[0]
