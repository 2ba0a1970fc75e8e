"""Shard documents by best-fit-decreasing bin packing, keeping each group in one shard.

Best fit is sequential, but it only needs a histogram of group sizes. Sizes above 16 kB are
rounded up by at most 0.013%, so the histogram has under 420,000 rows for any corpus. A single
task packs the histogram, while groups and documents stay distributed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.io.tables import checkpoint_table
from hearthline.llm.best_fit import best_fit_decreasing
from hearthline.llm.rows import with_row_index
from hearthline.llm.text import text_or_empty
from hearthline.operators.lookup import broadcast_if_fits, skew_safe_join

ROW_OVERHEAD_BYTES = 8
_RANKS_PER_BLOCK = 1024
_SIGNIFICANT_BITS = 14


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    group: Column | None = None,
    carry: list[Column | str] | None = None,
) -> DataFrame:
    """Assign each document to a shard, co-locating each ``group`` (by default, identical texts).

    Pass either a ``capacity`` in bytes, to use as few shards as best fit finds, or a number of
    ``shards``, to derive the capacity from an even split. A group that exceeds the capacity gets a
    dedicated shard. If there are fewer groups than shards, some shards stay empty.

    Returns one row per input row: the ``carry`` columns (all by default), ``size`` (UTF-8 bytes
    plus ``ROW_OVERHEAD_BYTES``), ``shard`` and ``slot`` (consecutive from 0). These three overwrite
    existing columns of the same name. Slots are ordered by group hash and then id, nulls first.
    Groups of equal size are assigned in hash order. Null texts are treated as empty, and duplicate
    rows each get a slot.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity"
        )
    group_key = text_or_empty() if group is None else F.to_json(F.struct(group))
    rows = checkpoint_table(
        docs.select(
            F.struct(*(carry or ["*"])).alias("row"),
            "doc_id",
            F.unhex(F.sha2(group_key, 256)).alias("group"),
            (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
        )
    )
    groups = rows.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
    assignments = checkpoint_table(_assign_groups_to_shards(groups, shards, capacity))
    sharded_df = skew_safe_join(rows, assignments, "group", "doc_id")
    indexed_df = with_row_index(
        sharded_df, ["group", "doc_id"], "slot", within=["shard"]
    )
    added_columns = ("size", "shard", "slot")
    passthrough_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return indexed_df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_columns],
        *added_columns
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot across files."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def compute_balanced_capacity(size_counts: list[tuple[int, int]], shards: int) -> int:
    """Return the even per-shard capacity after giving oversized groups dedicated shards."""
    total = sum(size * count for size, count in size_counts)
    for size, count in sorted(size_counts, reverse=True):
        if size * shards <= total or count >= shards:
            break
        total = total - size * count
        shards = shards - count
    return -(-total // shards)


def _assign_groups_to_shards(
    groups: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    """Map each ``group`` to a ``shard`` by ranking on descending size and packing rank ranges."""

    def pack(histogram: pa.Table) -> pa.Table:
        return _pack_histogram(histogram, shards, capacity)

    ranked = with_row_index(groups, [F.desc("size"), "group"], "rank")
    size_counts = ranked.groupBy("size").count()
    rank_ranges = size_counts.groupBy().applyInArrow(
        pack, "size long, first long, last long, shard int"
    )
    # Add the rank block to the join key to avoid skew when many groups have the same size.
    blocks = F.explode(F.sequence(_block("first"), _block("last")))
    rank_ranges = broadcast_if_fits(
        checkpoint_table(rank_ranges.withColumn("block", blocks))
    )
    joined = ranked.withColumn("block", _block("rank")).join(
        rank_ranges, ["size", "block"]
    )
    return joined.where(F.col("rank").between(F.col("first"), F.col("last"))).select(
        "group", "shard"
    )


def _round_up_size(size: Column) -> Column:
    excess_bits = F.greatest(F.length(F.bin(size)) - _SIGNIFICANT_BITS, F.lit(0))
    return size + F.pmod(-size, F.pow(F.lit(2), excess_bits).cast("long"))


def _block(rank: str) -> Column:
    return F.floor(F.col(rank) / _RANKS_PER_BLOCK)


def _pack_histogram(
    histogram: pa.Table, shards: int | None, capacity: int | None
) -> pa.Table:
    size_counts = list(
        zip(histogram["size"].to_pylist(), histogram["count"].to_pylist())
    )
    shard_capacity = capacity or compute_balanced_capacity(size_counts, shards)
    sizes, counts, bins, _ = zip(
        *best_fit_decreasing(size_counts, shard_capacity, shards)
    )
    counts = pa.array(counts).to_numpy()
    ends = counts.cumsum()
    return pa.table(
        {
            "size": pa.array(sizes),
            "first": ends - counts,
            "last": ends - 1,
            "shard": pa.array(bins, pa.int32()),
        }
    )
