"""Expressions that parse CSV text in a string column into records and fields.

Spark's CSV reader maps all files to a single header by position. These expressions allow each CSV
string to have its own header and column count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.text import BYTE_ORDER_MARK

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_OPTIONAL_BOM_PATTERN = rf"(?:\A{BYTE_ORDER_MARK})?+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, preserving empty lines and line breaks inside quotes."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G{_OPTIONAL_BOM_PATTERN}(?!\z)({_RECORD_PATTERN})\r?\n?"), 1
    )


def extract_first_record(text: Column) -> Column:
    """Extract the first non-empty record without parsing the rest of the text."""
    return F.regexp_extract(
        text, rf"\A{_OPTIONAL_BOM_PATTERN}[\r\n]*+({_RECORD_PATTERN})", 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def unquote(cell: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes inside it."""
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(cell)


def get_field_by_name(
    field_name: Column | str, header_col: str, fields_col: str
) -> Column:
    """Return the unquoted value of the first field with this name, or null if empty or missing."""
    index = (F.array_position(header_col, field_name) - 1).cast("int")
    return F.nullif(unquote(F.get(fields_col, index)), F.lit(""))
