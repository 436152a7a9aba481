"""Expressions that split raw CSV text into records and cells.

Spark's CSV reader applies one header to every file in a scan. Landed files each have their own header, so
they are parsed with these expressions and the headers are matched per file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD = rf"(?!\r?\n)(?=[\s\S])({_CELL}(?:,{_CELL})*+)"
_BYTE_ORDER_MARK = "\ufeff"


def records(content: Column | str) -> Column:
    """Split CSV text into non-empty records, header first. Quoted cells may span multiple lines."""
    return F.regexp_extract_all(
        F.regexp_replace(content, rf"\A{_BYTE_ORDER_MARK}", ""), F.lit(RECORD), 1
    )


def cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_CELL}),"), 1)


def parse_cell(cell: Column) -> Column:
    """Unquote a cell without trimming it. Empty cells become null."""
    is_quoted = (F.length(cell) > 1) & cell.startswith('"') & cell.endswith('"')
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)


def parse_header(header: Column) -> Column:
    """Parse a header record into lowercase column names."""
    return F.transform(cells(header), lambda cell: F.lower(parse_cell(cell)))
