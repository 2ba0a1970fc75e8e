"""Column expressions shared by all corpus operators: word splitting, lowercasing and row keys."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For pure ASCII, Spark's built-in lower gives the same result several times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array, or an empty array if it has no elements."""
    return F.when(F.size(array) > 0, F.sequence(F.lit(0), F.size(array) - 1)).otherwise(
        F.array()
    )


def row_key(df: DataFrame, *extra_columns: str, id_column: str = "doc_id") -> Column:
    """Build a compact, non-null key that distinguishes rows even with null or duplicate ids.

    Rows have the same key when their id, text and ``extra_columns`` all match.
    """
    content_columns = [df[name] for name in ("text", *extra_columns)]
    return F.struct(
        F.xxhash64(df[id_column]).alias("id"),
        F.xxhash64(
            *content_columns, *[column.isNull() for column in content_columns]
        ).alias("content"),
    )
