"""CSV record splitting as JVM-side column expressions.

A snapshot record is one CSV record (quoted fields may span lines).  Cells are
found with one regular expression and unquoted with built-in string functions,
so the work stays inside whole-stage code generation and scales with the
number of records, not with any single file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell per match, applied to the record with a comma put in front: every
# cell follows a comma and is either a quoted field (doubled quotes inside) or
# unquoted text up to the next comma.  Each match consumes its comma, so an
# empty first cell is never skipped.  Possessive quantifiers keep the Java
# matcher iterative on fields tens of thousands of characters long.
CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# Cell texts read as missing: the empty string plus the 18 usual missing-value
# spellings of CSV readers.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def strip_record_end(text: Column) -> Column:
    """Drop one carriage return that ends a record; it belongs to the line break."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def raw_cells(text: Column) -> Column:
    """The record's cells as written, quotes still on (array<string>)."""
    return F.regexp_extract_all(F.concat(F.lit(","), strip_record_end(text)), F.lit(CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """Remove the enclosing quotes of a quoted cell and undouble inner quotes."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(cell)


def missing_to_null(cell: Column) -> Column:
    return F.when(cell.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(cell)


def header_cells(text: Column) -> Column:
    """Header names: cells unquoted, spaces and case kept, empty names kept."""
    return F.transform(raw_cells(text), unquote)


def value_cells(text: Column) -> Column:
    """Data cells: unquoted, with the missing-value spellings turned into nulls."""
    return F.transform(raw_cells(text), lambda c: missing_to_null(unquote(c)))


def csv_field(value: Column) -> Column:
    """Write one value as a CSV field: null as empty, quoted only when it must be."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_line(values: list[Column]) -> Column:
    """A CSV record (no line break) from the given values, in order."""
    return F.concat_ws(",", *[csv_field(v) for v in values])


def python_csv_field(value: str | None) -> str:
    """The same field rule for driver-side header text."""
    if value is None:
        return ""
    if any(ch in value for ch in ',"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value
