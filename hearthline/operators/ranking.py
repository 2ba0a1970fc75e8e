"""Top-N selection per table or group, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SKEW_BUCKETS = 1024


def _filter_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark pushes the rank limit into each map task, but with many tasks the combined output is still
    too large for one reducer. Rows are therefore ranked within salted buckets first, and only each
    bucket's top rows enter the final ranking. Bucket assignment does not affect the result.
    """
    salted = df.withColumn("_heat", F.spark_partition_id() % _SKEW_BUCKETS)
    candidates = _filter_by_rank(salted, [*keys, "_heat"], order_by, n, rank_col).drop(
        "_heat"
    )
    return _filter_by_rank(candidates, keys, order_by, n, rank_col)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` (``dropDuplicates`` keeps any).

    Each map task shuffles at most one row per key, regardless of the number of duplicates.
    """
    return _filter_by_rank(df, keys, order_by, 1, "_rank").drop("_rank")


def top_and_bottom_n(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first and last ``n`` rows, with their ``side`` and ``position`` within it."""
    ascending = [F.asc_nulls_last(name) for name in order_by]
    descending = [F.desc_nulls_first(name) for name in order_by]
    head = df.orderBy(*ascending).limit(n).withColumn("side", F.lit("head"))
    tail = df.orderBy(*descending).limit(n).withColumn("side", F.lit("tail"))
    position = F.row_number().over(Window.partitionBy("side").orderBy(*ascending))
    return head.unionByName(tail).select(
        "side", position.alias("position"), *df.columns
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows from each group without replacement, numbered by ``draw_no``.

    Rows are ordered by a hash of the seed and ``id_cols``, so the sample is deterministic across
    storage layouts and task retries.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), *id_cols))
    return top_per_group(hashed, keys, ["_lot", *id_cols], n, "draw_no").drop("_lot")
