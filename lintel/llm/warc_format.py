"""The Zstandard-compressed WARC file format: a dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard magic numbers. WARC stores its dictionary in the skippable frame whose magic number ends in 0xD.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_SKIPPABLE_FRAME = struct.pack("<II", SKIPPABLE_MAGIC, 0)

DICTIONARY_BYTES = 110 * 2**10
TRAINING_BYTES = 2 * 2**20
MAX_RECORD_BYTES = 256 * 2**20

# The WARC standard's requirements for every record, and the record types that also require a target URI.
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
TYPES_REQUIRING_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed record with lowercase header names, or an ``error`` if the frame at ``offset`` is invalid."""

    offset: int
    headers: dict[str, str] | None = None
    http_headers: str | None = None
    payload: bytes | None = None
    error: str | None = None


class InvalidArchive(ValueError):
    pass


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, adding the block's digest and length and omitting headers whose value is ``None``."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}".encode()
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return b"\r\n".join([VERSIONS[-1], *lines]) + BLANK_LINE + block + BLANK_LINE


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress records into a complete archive, using a dictionary trained on them if there are enough samples."""
    samples = records[:: sum(map(len, records)) // TRAINING_BYTES + 1]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=1024, d=8
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dictionary_frame = (
            struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )
    return b"".join(
        [
            dictionary_frame,
            *map(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, write_checksum=True
                ).compress,
                records,
            ),
        ]
    )


def read_archive(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield records one frame at a time. Invalid records are reported and skipped; a framing error stops the read."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == FRAME_MAGIC:
                yield _decode_frame(
                    _read_rest_of_frame(stream, magic_bytes, max_record_bytes),
                    decompressor,
                    offset,
                    max_record_bytes,
                )
            elif magic & ~0xF == SKIPPABLE_MAGIC:
                size = int.from_bytes(_read_exact(stream, 4), "little")
                _require(size <= max_record_bytes, "skippable frame too large")
                content = _read_exact(stream, size)
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(content)
            else:
                raise InvalidArchive("not a Zstandard frame")
            offset = stream.tell()
    except (InvalidArchive, zstandard.ZstdError) as error:
        yield Record(offset, error=str(error))


def _require(condition: object, message: str) -> None:
    if not condition:
        raise InvalidArchive(message)


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    _require(len(data) == size, "file is cut off")
    return data


def _read_rest_of_frame(stream: BinaryIO, magic_bytes: bytes, limit: int) -> bytes:
    """Read to the end of the frame using its block headers, so that reading can continue past corrupt content."""
    frame = bytearray(magic_bytes + _read_exact(stream, 1))
    has_checksum, is_last = frame[4] & 0b100, False
    frame += _read_exact(stream, zstandard.frame_header_size(bytes(frame)) - len(frame))
    while not is_last:
        header = _read_exact(stream, 3)
        bits = int.from_bytes(header, "little")
        is_last, is_rle = bits & 1, bits >> 1 & 0b11 == 1
        block = _read_exact(stream, 1 if is_rle else bits >> 3)
        if len(frame) <= 2 * limit:
            frame += header + block
    return bytes(frame + _read_exact(stream, 4 if has_checksum else 0))


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    _require(zstandard.frame_content_size(frame) <= limit, "record too large")
    return decompressor.decompress(frame, max_output_size=limit)


def _build_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(content[:4], "little") == FRAME_MAGIC:
        content = _decompress(content, zstandard.ZstdDecompressor(), MAX_RECORD_BYTES)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decode_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, offset: int, limit: int
) -> Record:
    try:
        return _parse_record(_decompress(frame, decompressor, limit), offset)
    except (InvalidArchive, zstandard.ZstdError) as error:
        return Record(offset, error=str(error))


def _parse_record(record: bytes, offset: int) -> Record:
    raw_headers, _, rest = record.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = rest[: -len(BLANK_LINE)]
    length_matches = re.fullmatch(f"0*{len(block)}", headers["content-length"])
    _require(
        length_matches and rest.endswith(BLANK_LINE),
        "content-length doesn't match the block",
    )
    _require(
        _digest_matches(block, headers.get("warc-block-digest")),
        "block digest doesn't match",
    )

    http_headers, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")
    # These records declare the digest of a payload that they don't store verbatim, so it can't be verified.
    is_partial = headers["warc-type"] == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if not is_partial and "transfer-encoding:" not in (http_headers or "").lower():
        _require(
            _digest_matches(payload, headers.get("warc-payload-digest")),
            "payload digest doesn't match",
        )
    return Record(offset, headers, http_headers, payload)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", raw_headers).split(b"\r\n")
    _require(version in VERSIONS, "not a WARC record")
    headers = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        _require(colon, "header line without a colon")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    required = MANDATORY_HEADERS + (
        ("warc-target-uri",)
        if headers.get("warc-type") in TYPES_REQUIRING_TARGET_URI
        else ()
    )
    for name in required:
        _require(headers.get(name), f"{name} is missing")
    _require(DATE_PATTERN.fullmatch(headers["warc-date"]), "warc-date is not a date")
    return headers


def _digest_matches(data: bytes, expected: str | None) -> bool:
    """Check data against a base 16 or base 32 ``algorithm:value`` digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
