"""Lenient numeric parsing and arithmetic that return null for undefined results."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.text import quoted

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_NUMERIC_LITERAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NUMBER_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}({_NUMERIC_LITERAL_PATTERN}){_WHITESPACE_PATTERN}\z"
)


def parse_number(text: Column) -> Column:
    """Parse a number in decimal or scientific notation, returning null for anything else.

    A plain cast would also accept ``NaN``, ``Infinity`` and suffixed forms such as ``12d``.
    """
    return F.nullif(F.regexp_extract(text, NUMBER_PATTERN, 1), F.lit("")).cast("double")


def nan_to_null(col_name: str) -> Column:
    """Cast a column to double and replace NaN with null."""
    return F.expr(f"nanvl(double({quoted(col_name)}), NULL)")


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return true where all of the given columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in col_names))


def count_nulls(col_names: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in col_names))


def growth(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous``, or null if ``previous`` is null or zero."""
    return F.try_divide(current, previous) - 1


def varies(value: Column | str) -> Column:
    """Return whether a group has multiple distinct values. Unlike variance, this is exact."""
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))
