"""Column expressions for parsing CSV text into records and cells.

Spark's CSV reader applies one header to all files, rewrites line breaks inside quoted cells and
cannot distinguish missing cells from empty ones. All three matter for exports, so they are parsed with
regular expressions. Possessive quantifiers prevent stack overflows on long cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = '(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_CELL}(?:,{_CELL})*+"
_UNCLOSED_QUOTE_LINE = rf'\A(?:(?:"{_QUOTED}"|(?!"))[^,]*+,)*+"{_QUOTED}\z'


def records(text: Column) -> Column:
    """Split CSV text into records without line terminators, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_raw_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1)


def unquote(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape doubled quotes."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    inner_text = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        cell
    )


def parse_header(record: Column) -> Column:
    """Parse a header record into trimmed column names."""
    return F.transform(
        split_raw_cells(record),
        lambda cell: F.btrim(unquote(cell), F.lit(" \t\n\v\f\r")),
    )


def get_cell_by_name(header: Column, cells: Column, name: str) -> Column:
    """Return the raw cell for column ``name``, or null if it is missing."""
    return F.get(cells, (F.array_position(header, name) - 1).cast("int"))


def unquote_cell(cell: Column) -> Column:
    """Unquote a raw cell, returning null if it is empty (quoted or not)."""
    return F.when(~cell.isin("", '""'), unquote(cell))


def parse_integer(cell: Column, data_type: str) -> Column:
    """Cast a cell to ``data_type``, returning null if it is not an integer or is out of range."""
    return F.when(cell.rlike(r"\A[+-]?[0-9]+\z"), cell.try_cast(data_type))


def strip_bom(text: Column) -> Column:
    """Strip the leading byte order mark (BOM) that spreadsheet applications add."""
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted cell. Only a leading quote opens one."""
    return line.rlike(_UNCLOSED_QUOTE_LINE)
