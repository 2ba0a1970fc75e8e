"""Filter documents by keep/drop decisions and index rows, without collecting a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.io.tables import checkpoint_table
from hearthline.operators.lookup import broadcast_if_fits
from hearthline.session import setting

BATCH_BYTES = 2 << 20


def checkpoint_with_batch_limit(
    df: DataFrame, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Checkpoint a DataFrame with Arrow batches limited to about ``batch_bytes``.

    Use this for plans that send whole documents to Python: Spark's default batches of 10,000
    documents are held in several copies outside the JVM heap.
    """
    with setting(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes
    ):
        return checkpoint_table(df)


def filter_by_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Return the unchanged rows of ``docs`` whose ``key`` is the ``row_key`` of a ``kept`` decision.

    With ``once``, deduplicate by key, keeping the first row as ordered by its other values.
    Only keys with rows to drop are joined, which avoids shuffling the texts when those keys are few.
    """
    key_stats = decisions.groupBy("row_key").agg(
        F.some("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_keys = checkpoint_table(
        key_stats.where(~F.col("kept") | (F.lit(once) & (F.col("n") > 1))).drop("n")
    )
    keys = broadcast_if_fits(affected_keys.select("row_key"))
    unaffected_docs = docs.join(keys, key == keys["row_key"], "left_anti")
    duplicate_keys = affected_keys.where("kept").select("row_key")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    keys = broadcast_if_fits(duplicate_keys)
    duplicates = docs.join(keys, key == keys["row_key"], "left_semi")
    keyed_docs = duplicates.select(key.alias("key"), F.struct("*").alias("doc"))
    deduplicated = keyed_docs.groupBy("key").agg(
        F.min_by("doc", F.to_json("doc")).alias("doc")
    )
    return unaffected_docs.union(deduplicated.select("doc.*"))


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive zero-based row index, either globally or ``within`` groups.

    The rows are range-partitioned and checkpointed, then each partition is offset by the row count
    of the preceding ones, so no group has to fit in a single partition. The ``within`` columns
    must not be null.
    """
    sort_keys = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_columns = {
        "_part": F.spark_partition_id(),
        "_index": F.monotonically_increasing_id(),
    }
    indexed_df = checkpoint_table(sorted_df.withColumns(position_columns))
    group_keys = ["_part", *within]
    counts = indexed_df.groupBy(*group_keys).agg(
        F.count("*").alias("_n"), F.min("_index").alias("_first")
    )
    running_count = F.sum("_n").over(Window.partitionBy(*within).orderBy("_part"))
    offset = running_count - F.col("_n") - F.col("_first")
    offsets = broadcast_if_fits(
        checkpoint_table(counts.select(*group_keys, offset.alias("_shift")))
    )
    row_index = F.col("_index") + F.col("_shift")
    return indexed_df.join(offsets, group_keys).select(
        *df.columns, row_index.alias(index_column)
    )
