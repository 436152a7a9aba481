"""Helpers for writing landing files and parsing them with the standard library CSV reader."""

import csv
import io
from pathlib import Path

from lintel.plans.lakehouse.bronze import PLAIN_HEADERS


def write_landing_files(files: list[dict], data_dir: str) -> None:
    for file in files:
        name = (
            f"{file['file_id']}@{file['landed_at']:%Y%m%dT%H%M%S}@{file['file_name']}"
        )
        path = Path(data_dir, "landing", file["source"], name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["content"] or "").encode())


def parse_landed_file(file: dict) -> tuple[list[str] | None, list[list[str]]]:
    """Return the lowercased header and the data records of a landed file."""
    text = (
        (file["content"] or "").removeprefix("\ufeff")
        if file["file_name"].endswith(".csv")
        else ""
    )
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    return (
        ([name.lower() for name in records[0]], records[1:]) if records else (None, [])
    )


def extract_fields(file: dict, header_aliases=PLAIN_HEADERS) -> list[tuple]:
    header, records = parse_landed_file(file)
    source_columns = [
        next((name for name in aliases if name in (header or ())), None)
        for aliases in header_aliases.values()
    ]
    return [
        tuple(dict(zip(header, record)).get(name) or None for name in source_columns)
        for record in records
    ]
