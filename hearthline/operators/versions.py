"""Version histories for skewed data, where one key may account for a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.io.tables import checkpoint_table
from hearthline.operators.layout import repartition_by_keys, measure_key_skew

_SLICE_BITS = 10
# Each hot key adds about a thousand boundaries and as many slices to the lookup tables.
_MAX_BROADCAST_KEYS = 200


def number_versions(
    updates: DataFrame,
    keys: Sequence[str],
    time: str,
    priority: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Add a 1-based ``version`` per key and ``valid_to``, the next version's timestamp.

    Updates with the same key and time are deduplicated, keeping the highest ``priority``.
    Hot keys are split at time quantiles into slices that are numbered in parallel. The hot keys
    and slice boundaries are checkpointed under ``out_dir``.
    """
    row_count, threshold = measure_key_skew(updates, keys)

    def number_unsliced(df: DataFrame) -> DataFrame:
        deduplicated = _deduplicate_by_priority(
            repartition_by_keys(df, keys, row_count), keys, time, priority
        )
        return _number_versions_by_key(deduplicated, keys, time)

    if threshold is None:
        return number_unsliced(updates)

    key_counts = updates.groupBy(*keys).count()
    hot_keys = checkpoint_table(
        key_counts.where(F.col("count") > threshold), out_dir, "hot_keys"
    )
    hot_key_count, hot_row_count = hot_keys.agg(F.count("*"), F.sum("count")).first()
    broadcast = hot_key_count <= _MAX_BROADCAST_KEYS
    lookup = F.broadcast(hot_keys) if broadcast else hot_keys
    hot_df, other_df = (
        updates.join(lookup, list(keys), how) for how in ("left_semi", "left_anti")
    )
    deduplicated = _deduplicate_by_priority(hot_df, keys, time, priority)
    # Checkpoint the boundaries because approximate quantiles can change when recomputed.
    bounds = checkpoint_table(
        _compute_slice_boundaries(hot_df, keys, time), out_dir, "time_cuts"
    )
    hot_versions = _number_versions_by_slice(
        deduplicated, keys, time, bounds, broadcast, hot_row_count or 0
    )
    return hot_versions.unionByName(number_unsliced(other_df))


def _deduplicate_by_priority(
    df: DataFrame, keys: Sequence[str], time: str, priority: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, time)]
    return df.groupBy(*keys, time).agg(
        *[F.max_by(name, priority).alias(name) for name in value_cols]
    )


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Return the sorted time quantiles that split each key's rows into roughly equal slices."""
    num_slices = 2**_SLICE_BITS
    quantiles = F.expr(
        f"array({', '.join(f'{n / num_slices}D' for n in range(1, num_slices))})"
    )
    return df.groupBy(*keys).agg(F.percentile_approx(time, quantiles).alias("_cuts"))


def _number_versions_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    bounds: DataFrame,
    broadcast: bool,
    row_count: int,
) -> DataFrame:
    """Number each slice, offset by earlier slices' row counts, and fill in its last ``valid_to``."""

    def maybe_broadcast(lookup: DataFrame) -> DataFrame:
        return F.broadcast(lookup) if broadcast else lookup

    slice_index = _find_slice_index("_cuts", time).alias("_slice")
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        df.join(maybe_broadcast(bounds), list(keys))
        .groupBy(*keys, slice_index)
        .agg(F.count("*").alias("_rows"), F.min(time).alias("_start"))
        .select(
            *slice_keys,
            (F.sum("_rows").over(slice_window) - F.col("_rows")).alias("_earlier"),
            F.lead("_start").over(slice_window).alias("_next_start"),
        )
    )
    sliced = df.join(maybe_broadcast(bounds), list(keys), "left").select(
        *df.columns, slice_index
    )
    sliced = repartition_by_keys(sliced, slice_keys, row_count)
    numbered = _number_versions_by_key(sliced, slice_keys, time).join(
        maybe_broadcast(offsets), slice_keys, "left"
    )
    return numbered.select(
        *df.columns,
        (F.col("version") + F.coalesce("_earlier", F.lit(0)))
        .cast("int")
        .alias("version"),
        F.coalesce("valid_to", "_next_start").alias("valid_to"),
    )


def _number_versions_by_key(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(time)
    return df.withColumns(
        {"version": F.row_number().over(window), "valid_to": F.lead(time).over(window)}
    )


def _find_slice_index(bounds: str, time: str) -> Column:
    """Count the sorted boundaries before ``time`` by binary search; 0 if ``bounds`` is null."""

    def advance(index: Column, step: Column) -> Column:
        candidate = index + step
        return F.when(
            F.element_at(bounds, candidate) < F.col(time), candidate
        ).otherwise(index)

    steps = F.lit([2**bit for bit in reversed(range(_SLICE_BITS))])
    return F.when(F.isnull(bounds), 0).otherwise(F.aggregate(steps, F.lit(0), advance))
