"""Lookup joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

MAX_UNPACKED_BYTES = 8 << 20
SALTS = 4096


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's estimated uncompressed size is small enough to broadcast.

    This evaluates the table, so it should be materialised or cheap to compute.
    """
    size = table.agg(
        F.sum(_estimate_value_bytes(F.struct(*table.columns), table.schema))
    ).first()[0]
    return (size or 0) <= MAX_UNPACKED_BYTES


def broadcast_if_fits(table: DataFrame) -> DataFrame:
    """Broadcast a table if its measured size is small; otherwise fall back to a shuffle join."""
    return F.broadcast(table) if fits_broadcast(table) else table


def skew_safe_join(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialised lookup ``table`` on a key that may be heavily skewed.

    A small table is broadcast. Otherwise the join key is salted with a hash of ``salt_by``. Lookup
    rows are replicated only for the salts that occur, which avoids inflating rare keys.
    Wrap the key in a struct for a null-safe join.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(SALTS)))
    salted_lookup = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    word_size = F.lit(8).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            word_size,
        )
    if isinstance(dtype, ArrayType):
        total = F.aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return F.coalesce(total, word_size)
    if isinstance(dtype, StringType | BinaryType):
        return word_size + F.coalesce(F.octet_length(value), F.lit(0))
    return word_size
