"""Tests for bronze ingestion of landing files, using Python's CSV reader as the reference."""

import csv
import io
import random

import pytest

from lintel.plans.lakehouse import bronze, sql
from lintel.plans.lakehouse.refresh import medallion_refresh
from lintel.schemas import RAW_FIELDS
from lintel.sources.csv import read_csv, union_sources
from lintel.sources.landing import PART_BYTES, PART_BYTES_SETTING, read_landing
from tests.landed_files import extract_fields, write_landing_files, parse_landed_file
from tests.odd_rows import BASE_TIMESTAMP
from tests.support import add_rows, assert_rows, settings, read_table_rows


@pytest.fixture(scope="module")
def files(tables) -> list[dict]:
    return read_table_rows(tables, "landing_files")


def test_load_uses_per_file_headers_and_is_idempotent(spark, tables, files, warehouse):
    expected = [
        (file["file_id"], *fields) for file in files for fields in extract_fields(file)
    ]
    for _ in range(2):
        assert_rows(bronze.bronze_load(spark, tables), expected)
    rejected_df = warehouse.table(bronze.REJECTED_FILES_TABLE).read().select("file_id")
    assert_rows(
        rejected_df,
        [
            (file["file_id"],)
            for file in files
            if not file["file_name"].endswith(".csv")
        ],
    )


def test_header_mapping_preserves_portal_specific_columns(spark, tables, files):
    expected = [
        (file["file_id"], file["source"], *fields)
        for file in files
        for fields in extract_fields(file, bronze.PORTAL_HEADERS)
    ]
    assert_rows(bronze.bronze_load_mapped(spark, tables), expected)


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 8000])
def test_landing_directory_and_table_give_same_results(
    spark, tables, files, data_dir, part_bytes
):
    write_landing_files(files, data_dir)
    with settings(spark, {PART_BYTES_SETTING: part_bytes}):
        for job in (bronze.bronze_load_mapped, bronze.landing_file_check):
            assert_rows(job(spark, data_dir), job(spark, tables))


def test_splits_large_file_and_rejects_empty_spreadsheet(spark, data_dir, warehouse):
    rng, content = random.Random(5), io.StringIO()
    titles = [
        "".join(rng.choices('a,"\n\rش', k=rng.randint(1, 30))) for _ in range(2000)
    ]
    csv.writer(content).writerows(zip(["title", *titles]))
    file = {
        "file_id": 1,
        "source": "cardsite",
        "file_name": "a b.csv",
        "landed_at": BASE_TIMESTAMP,
    }
    spreadsheet = {**file, "file_id": 2, "file_name": "empty.xlsx", "content": ""}
    write_landing_files(
        [{**file, "content": "\ufeff" + content.getvalue()}, spreadsheet], data_dir
    )
    with settings(spark, {PART_BYTES_SETTING: 500}):
        assert (
            max(
                len(part.content)
                for part in read_landing(spark, f"{data_dir}/landing").collect()
            )
            < 1200
        )
        bronze_df = bronze.load_bronze(
            f"{data_dir}/landing", warehouse, keep=["record_no"]
        )
    assert_rows(bronze_df.select("record_no", "title"), enumerate(titles, 1))
    assert_rows(
        spark.table(bronze.REJECTED_FILES_TABLE).select("file_id", "file_name"),
        [(2, "empty.xlsx")],
    )


def test_file_check_detects_invalid_formats_ragged_records_and_duplicate_files(
    spark, tables, files
):
    def get_expected_check_result(file: dict) -> tuple:
        header, records = parse_landed_file(file)
        if header is None:
            return (
                "empty" if file["file_name"].endswith(".csv") else "not_csv",
                None,
                None,
                None,
            )
        missing_columns = [field for field in RAW_FIELDS if field not in header]
        ragged_count = sum(len(record) != len(header) for record in records)
        return (
            "missing_columns" if missing_columns else "ok",
            missing_columns,
            len(records),
            ragged_count,
        )

    def find_original_file_id(file: dict) -> int | None:
        matches = (
            other
            for other in files
            if all(other[name] == file[name] for name in ("file_name", "content"))
        )
        return min(
            (
                other["file_id"]
                for other in matches
                if other["file_id"] < file["file_id"]
            ),
            default=None,
        )

    expected = [
        (file["file_id"], *get_expected_check_result(file), find_original_file_id(file))
        for file in files
    ]
    assert_rows(bronze.landing_file_check(spark, tables), expected)


def test_random_text_round_trips_through_csv(spark, data_dir):
    rng, content = random.Random(3), io.StringIO()
    records = [
        ["".join(rng.choices('a ,"\n\r\\ش', k=rng.randrange(5))) for _ in RAW_FIELDS]
        for _ in range(500)
    ]
    csv.writer(content).writerows([RAW_FIELDS, *records])
    add_rows(
        data_dir,
        "landing_files",
        [(1, "cardsite", "random.csv", BASE_TIMESTAMP, content.getvalue())],
    )
    assert_rows(
        bronze.bronze_load(spark, data_dir),
        [(1, *(cell or None for cell in record)) for record in records],
    )


def test_unions_csv_sources_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufefftitle,bedrooms\n"two\nlines",03\n', encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("Beds,Other,TITLE,Price (EGP)\n2,x,Loft,5\n")
    source_dfs = [read_csv(spark, str(tmp_path / name)) for name in ("a.csv", "b.csv")]
    union_df = union_sources(source_dfs, bronze.PORTAL_HEADERS).select(
        "title", "price", "bedrooms"
    )
    assert_rows(union_df, [("two\nlines", None, "03"), ("Loft", "5", "2")])
