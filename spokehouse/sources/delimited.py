"""Parse CSV text using each file's own header.

Spark's CSV reader maps columns by position across all files in a scan, which misaligns files with
different schemas. Here each header is resolved in the task that splits the file, so any number of
schemas can be read in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.expressions import let

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
# Quoting starts only at a cell's first character. Possessive quantifiers avoid stack overflows.
_QUOTED = r'"((?:[^"]++|"")*+)"?'
_CELL = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_LINE = r"[^\r\n]+"


def records(text: Column, multiline: bool) -> Column:
    """Split text into non-empty records, header first. ``multiline`` allows quoted newlines."""
    body = F.regexp_replace(text, _BYTE_ORDER_MARK, "")
    return F.regexp_extract_all(body, F.lit(_RECORD if multiline else _LINE), 0)


def data_records(all_records: Column) -> Column:
    """Return all records except the header."""
    return F.slice(all_records, 2, F.size(all_records))


def header_positions(all_records: Column, column_names: Sequence[str]) -> Column:
    """Return the first zero-based index of each column name in the header, or -1 if missing."""
    header = cells(F.get(all_records, 0))
    return let(
        header,
        lambda fields: F.array(
            *(F.array_position(fields, name) - 1 for name in column_names)
        ),
    )


def explode_records(chunks_df: DataFrame) -> DataFrame:
    """Explode ``records`` into one ``record`` per row; a chunk with none yields a null record."""
    return chunks_df.withColumn("record", F.explode_outer("records")).drop("records")


def cells(record: Column) -> Column:
    """Split a record into an array of unquoted cell values."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def cell_at(all_cells: Column, position: Column) -> Column:
    """Return the cell value at ``position``, or null if it is missing or empty."""
    cell = F.get(all_cells, position.cast("int"))
    return F.when(cell != "", cell)


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(F.regexp_extract(cell, _QUOTED, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_replace(cell, rf"\A{_QUOTED}", "")
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)
