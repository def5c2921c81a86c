"""Column expressions for parsing ``;``-delimited records into cells.

A double-quoted cell may contain ``;``, line breaks and ``""`` as an escaped quote. An unquoted cell cannot
contain any of these and is trimmed of surrounding spaces.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
NULL_TEXT = "NA"

CellReader = Callable[[Column], Column]

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long cells.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^";\r\n]*+)'


def cell_value(raw: Column) -> Column:
    """Parse a raw cell. Empty strings and ``NA`` become null, whether quoted or not."""
    return F.when(
        ~F.trim(raw).isin("", NULL_TEXT, '""', f'"{NULL_TEXT}"'), _unquote(raw)
    )


def parse_literal_cell(raw: Column, keep_blank: Column) -> Column:
    """Parse like ``cell_value``, but preserve quoted text. With ``keep_blank``, only unquoted ``NA`` becomes null."""
    trimmed = F.trim(raw)
    return F.when(
        (trimmed != NULL_TEXT) & (keep_blank | (trimmed != "")), _unquote(raw)
    )


def is_simple_record(record: Column) -> Column:
    """Check whether the record is free of quotes and line breaks, so it can be split without a regex."""
    return ~(record.contains('"') | record.contains("\n") | record.contains("\r"))


def is_properly_quoted(record: Column) -> Column:
    return record.rlike(rf"\A{_CELL_PATTERN}(?:;{_CELL_PATTERN})*+\z")


def split_cells(record: Column, read: CellReader = cell_value) -> Column:
    """Split a record into parsed cell values, returning null if its quoting is malformed."""
    quoted_cells = F.regexp_extract_all(
        F.concat(record, F.lit(SEPARATOR)), F.lit(f"({_CELL_PATTERN});"), 1
    )
    raw = F.when(is_simple_record(record), F.split(record, SEPARATOR)).when(
        is_properly_quoted(record), quoted_cells
    )
    return F.transform(raw, read)


def parse_header(header: Column) -> Column:
    """Parse a header into column names, stripping any byte-order mark. Returns null if it is malformed."""
    return split_cells(F.regexp_replace(header, "\\A\ufeff", ""))


def find_column_index(column_names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first column called ``name``, or -1 if it is absent."""
    return (F.array_position(column_names, name) - 1).cast("int")


def find_matching_columns(column_names: Column, pattern: str) -> Column:
    """Return the column names that contain a match for the regex, in header order."""
    return F.filter(column_names, lambda name: name.rlike(pattern))


def find_matching_column_index(column_names: Column, pattern: str) -> Column:
    """Return the zero-based index of the first column matching the regex, or null if none matches."""
    return find_column_index(
        column_names, F.get(find_matching_columns(column_names, pattern), 0)
    )


def _unquote(raw: Column) -> Column:
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return F.when(
        raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(F.trim(raw))
