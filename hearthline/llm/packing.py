"""Bin-pack token chunks into sequences: best fit within groups, then merge underfull bins."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.io.tables import checkpoint_table
from hearthline.llm.best_fit import best_fit_decreasing
from hearthline.llm.rows import checkpoint_with_batch_limit, with_row_index

PACKING_GROUP_SIZE = 50_000
MIN_FILL_RATIO = 0.98
# Stop merging when a level's ratio of underfull bins to input items exceeds this value.
_STALL_RATIO = 0.9
# Tokenization runs when chunks are checkpointed; texts in a batch reuse each word's token ids.
_TOKENISER_BATCH_BYTES = 7 << 20


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    lot_size: int = PACKING_GROUP_SIZE,
    nearly_full: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, without gaps.

    ``chunks`` needs a ``doc_id`` and a ``length`` from 1 to ``capacity``; any other length is an
    error. Other columns are passed through, except the two set here. A full-length chunk forms its
    own sequence. The rest are hashed into groups of about ``lot_size``, each packed with best-fit
    decreasing. Bins with a fill ratio of at least ``nearly_full`` are final; the others become the
    items of the next level, in fewer groups, until one group remains or merging stalls.

    Null ids and duplicate rows are treated as regular chunks. Which chunks share a sequence is
    independent of partitioning; sequence ids do depend on it and are not consecutive.
    """
    chunks = chunks.drop("sequence_id", "offset")
    is_valid = F.col("length").between(1, capacity)
    size = F.when(is_valid, F.col("length")).otherwise(
        F.raise_error(f"length not in 1..{capacity}")
    )
    row = F.struct("*").alias("row")
    item_id = F.monotonically_increasing_id().alias("item")
    sized_chunks = chunks.select(row, item_id, size.cast("long").alias("size"))
    checkpointed = checkpoint_with_batch_limit(sized_chunks, _TOKENISER_BATCH_BYTES)
    is_full = F.col("size") == capacity
    partial_chunks = checkpointed.where(~is_full)
    hashed = partial_chunks.select(
        "item", "size", F.xxhash64("row.doc_id").alias("draw")
    )
    items = with_row_index(hashed, ["draw", "size", "item"], "rank").drop("draw")
    assignments = _pack_by_levels(items, capacity, lot_size, nearly_full * capacity)
    full_chunks = checkpointed.where(is_full).select("row", "item", F.lit(0))
    packed = (
        partial_chunks.join(assignments, "item")
        .select("row", "bin", "offset")
        .union(full_chunks)
    )
    return packed.select("row.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: token ``ids``, ``length`` and each chunk's doc id and offset."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pack_by_levels(
    items: DataFrame, capacity: int, lot_size: int, min_fill: float
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each ``item``. A bin uses its first item's id."""

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity)

    levels, count = [], items.count()
    while True:
        n_groups = max(1, math.ceil(count / lot_size))
        grouped = items.withColumn(
            "lot", F.pmod(F.xxhash64("rank", F.lit(len(levels))), F.lit(n_groups))
        )
        schema = "item long, rank long, bin long, offset long, fill long"
        level = checkpoint_table(grouped.groupBy("lot").applyInArrow(pack, schema))
        levels.append(level.select("item", "bin", "offset"))
        if n_groups == 1:
            break
        underfull = level.where((F.col("offset") == 0) & (F.col("fill") < min_fill))
        items = underfull.select("item", "rank", F.col("fill").alias("size"))
        previous_count, count = count, items.count()
        if not 1 < count <= _STALL_RATIO * previous_count:
            break
    assignments = levels.pop()
    for level in reversed(levels):
        assignments = level.join(
            assignments.toDF("bin", "top", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("top", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return assignments


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([("size", "descending"), ("rank", "ascending")])
    sizes = group["size"].to_numpy()
    unique_sizes, counts = np.unique(sizes, return_counts=True)
    assignments = [
        (run.bin, run.offset + i * run.size)
        for run in best_fit_decreasing(
            zip(unique_sizes.tolist(), counts.tolist()), capacity
        )
        for i in range(run.count)
    ]
    bins, offsets = np.array(assignments).T
    return pa.table(
        {
            "item": group["item"],
            "rank": group["rank"],
            "bin": group["item"].to_numpy()[offsets == 0][bins],
            "offset": offsets,
            "fill": np.bincount(bins, sizes).astype(np.int64)[bins],
        }
    )
