"""Performance helpers for partitioning, broadcasting and evaluation. None changes query results."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.io.paths import get_input_size_bytes

MAX_BROADCAST_BYTES = 1 << 20
# Inputs with more files than this are assumed to be large and are not measured.
MAX_MEASURED_FILES = 64
MIN_TASK_BYTES = 512 << 10
MAX_TASK_BYTES = 128 << 20
# Approximate maximum number of rows that one task sorts or groups.
MAX_TASK_ROWS = 250_000
# A key is hot above this fraction of all rows, with the threshold clamped to these row counts.
HOT_SHARE = 0.005
MIN_HOT_ROWS = 1_000
MAX_HOT_ROWS = 5_000_000
_KEY_BUCKETS = 4096


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Broadcast a lookup table if its input files are small; otherwise let Spark plan the join.

    Pass ``bounded_by`` to measure that table instead when ``df`` aggregates a large input to a few
    rows per row of that table, such as one row per state and study year.
    """
    size = get_input_size_bytes(
        df if bounded_by is None else bounded_by, MAX_MEASURED_FILES
    )
    return F.broadcast(df) if size is not None and size <= MAX_BROADCAST_BYTES else df


def repartition_small_input(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition rows that are expensive to convert if the scan would leave most cores idle.

    Only applies to inputs with few files and under one split per core, so never shuffles large ones.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = get_input_size_bytes(rows, min(cores // 2, MAX_MEASURED_FILES)) or 0
    num_tasks = min(cores, size // MIN_TASK_BYTES)
    should_repartition = num_tasks > 1 and size < cores * MAX_TASK_BYTES
    return rows.repartition(num_tasks, *unique_key) if should_repartition else rows


def measure_key_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[int, int | None]:
    """Return the total row count and the hot key threshold, which is ``None`` if no key is hot.

    Reads only the key columns and counts rows in a fixed number of hash buckets. An oversized
    bucket indicates a hot key.
    """
    buckets = rows.groupBy(F.pmod(F.hash(*keys), F.lit(_KEY_BUCKETS))).count()
    largest, total = (
        size or 0 for size in buckets.agg(F.max("count"), F.sum("count")).first()
    )
    threshold = min(max(MIN_HOT_ROWS, int(HOT_SHARE * total)), MAX_HOT_ROWS)
    return total, threshold if largest > total / _KEY_BUCKETS + threshold else None


def fits_default_partitions(spark: SparkSession, row_count: int) -> bool:
    """Return whether Spark's default partitioning keeps tasks within ``MAX_TASK_ROWS``."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return row_count <= MAX_TASK_ROWS * min(
        num_partitions, spark.sparkContext.defaultParallelism
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by keys, scaling the partition count with the row count to bound task memory.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition
    count, so its default is used only for small inputs.
    """
    if fits_default_partitions(rows.sparkSession, row_count):
        return rows.repartition(*keys)
    return rows.repartition(math.ceil(row_count / MAX_TASK_ROWS), *keys)


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by a key, unless it is skewed, so downstream per-key steps share one shuffle.

    Skewed input is returned unchanged. Each downstream step then runs its own shuffle after
    map-side aggregation.
    """
    row_count, hot_key_threshold = measure_key_skew(rows, [key])
    return rows if hot_key_threshold else repartition_by_keys(rows, [key], row_count)


def task_count(spark: SparkSession, rows: int, fewest_rows: int, most_rows: int) -> int:
    """Return the task count for expensive work: one per core, within limits on rows per task."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, math.ceil(rows / most_rows), min(cores, math.ceil(rows / fewest_rows))
    )


def task_memory_mb(spark: SparkSession) -> int:
    """Estimate the Spark-managed memory available to each running task, in MB."""
    context = spark.sparkContext
    executors = context._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [executor.totalOnHeapStorageMemory() >> 20 for executor in executors]
    return min(sizes, default=0) * max(1, len(sizes) - 1) // context.defaultParallelism


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, even if filtered on later.

    Predicate pushdown duplicates the expression below a projection, but stops at a generator.
    """
    packed = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(packed)))
