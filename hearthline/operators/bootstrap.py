"""Bootstrap confidence bands for trend lines, computed in a single pass.

Each point gets a Poisson(1) weight in each resample, which approximates sampling with replacement
on large datasets (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). The
weights come from a hash of the row key, so the bands do not depend on partitioning or task
retries. Each task emits only a few aggregates per resample.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.numbers import all_not_null

NUM_RESAMPLES = 1000

_MOMENT_COLUMNS = ("n", "mean_x", "mean_y", "sxx", "sxy", "low", "high")
_POINT_BATCH_SIZE = 64
_DRAW_BITS = 16
_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS),
).astype(np.uint8)
# Treat x as constant in a resample if sxx is below this fraction of the squared range of x.
_VARIANCE_TOLERANCE = 1e-12


def bootstrap_confidence_bands(
    df: DataFrame,
    id_cols: Sequence[str],
    group_col: str,
    x_col: str,
    y_col: str,
    resamples: int = NUM_RESAMPLES,
    confidence: float = 0.95,
    grid_size: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Return each group's regression line and percentile band on an evenly spaced grid of x.

    ``id_cols`` must uniquely identify rows within a group. Groups with constant x return no rows.
    """
    points = df.where(all_not_null([x_col, y_col])).select(
        F.col(group_col).alias("group"),
        F.xxhash64(F.lit(seed), *id_cols).alias("lot"),
        F.col(x_col).cast("double").alias("x"),
        F.col(y_col).cast("double").alias("y"),
    )
    moment_fields = ", ".join(f"{name} double" for name in _MOMENT_COLUMNS)
    partials = points.sortWithinPartitions("group").mapInArrow(
        partial(_compute_resample_moments, resamples),
        f"group {points.dtypes[0][1]}, resample long, {moment_fields}",
    )
    grid = _fit_resample_lines(partials).selectExpr(
        "*", f"explode(sequence(0, {grid_size - 1})) AS grid_no"
    )
    predictions = grid.selectExpr(
        "*",
        f"low + (high - low) * grid_no / {grid_size - 1} AS x_value",
        "mean_y + slope * (x_value - mean_x) AS value",
    )
    quantiles = f"array({(1 - confidence) / 2}D, {(1 + confidence) / 2}D)"
    bands = predictions.groupBy("group", "grid_no", "x_value").agg(
        F.expr("bigint(max(n) FILTER (WHERE resample = 0)) AS points"),
        F.expr("max(value) FILTER (WHERE resample = 0) AS fitted"),
        F.expr(
            f"sort_array(percentile(value, {quantiles}) FILTER (WHERE resample > 0)) AS band"
        ),
    )
    bounds = [F.col("band")[0].alias("lower"), F.col("band")[1].alias("upper")]
    key = F.col("group").alias(group_col)
    return bands.select(key, "grid_no", "points", "x_value", "fitted", *bounds)


def compute_resample_weights(hashes: np.ndarray, resamples: int) -> np.ndarray:
    """Return each point's weight in each resample, derived from its 64-bit hash."""
    # Multiply-shift hashing with a different odd multiplier gives each resample its own hash.
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, resamples, np.uint64
    ) | np.uint64(1)
    return poisson_counts(np.outer(hashes.view(np.uint64), multipliers)).astype(float)


def poisson_counts(hashes: np.ndarray) -> np.ndarray:
    """Map the top bits of unsigned 64-bit hashes to Poisson(1) counts."""
    return _POISSON_QUANTILES.take(
        (hashes >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
    )


def _fit_resample_lines(partials: DataFrame) -> DataFrame:
    """Merge partial moments and fit a line per group and resample, with the group's x range."""
    resample_window = Window.partitionBy("group", "resample")
    total_weight = F.sum("n").over(resample_window)
    means = {
        f"all_{v}": F.sum(F.expr(f"n * mean_{v}")).over(resample_window) / total_weight
        for v in "xy"
    }
    pooled = (
        partials.where("n > 0")
        .withColumns(means)
        .groupBy("group", "resample")
        .agg(
            F.sum("n").alias("n"),
            F.max("all_x").alias("mean_x"),
            F.max("all_y").alias("mean_y"),
            F.expr("sum(sxx + n * (mean_x - all_x) * (mean_x - all_x)) AS sxx"),
            F.expr("sum(sxy + n * (mean_x - all_x) * (mean_y - all_y)) AS sxy"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    group_window = Window.partitionBy("group")
    x_bounds = {
        "low": F.min("low").over(group_window),
        "high": F.max("high").over(group_window),
    }
    has_variance = (
        f"low < high AND sxx > {_VARIANCE_TOLERANCE} * (high - low) * (high - low)"
    )
    return (
        pooled.withColumns(x_bounds)
        .where(has_variance)
        .withColumn("slope", F.expr("sxy / sxx"))
    )


def _compute_resample_moments(
    resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield moments per group in a sorted partition: the full sample first, then each resample."""
    chunks = chain.from_iterable(map(_split_by_group, batches))
    for _, group_chunks in groupby(chunks, lambda chunk: chunk["group"][0].as_py()):
        first = next(group_chunks)
        centre = (first["x"][0].as_py(), first["y"][0].as_py())
        moments = _weighted_moments(chain([first], group_chunks), centre, resamples)
        keys = [pa.repeat(first["group"][0], resamples + 1), np.arange(resamples + 1)]
        yield pa.record_batch(
            [*keys, *moments], ["group", "resample", *_MOMENT_COLUMNS]
        )


def _split_by_group(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    codes = batch["group"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    boundaries = np.flatnonzero(np.diff(codes, prepend=-1, append=-1))
    return (batch[start:end] for start, end in pairwise(boundaries))


def _weighted_moments(
    chunks: Iterable[pa.RecordBatch], centre: tuple[float, float], resamples: int
) -> list[np.ndarray]:
    sums = np.zeros((5, resamples + 1))
    min_x = np.inf
    max_x = -np.inf
    for chunk in chunks:
        hashes, x, y = (chunk[name].to_numpy() for name in ("lot", "x", "y"))
        dx, dy = x - centre[0], y - centre[1]
        terms = np.array([np.ones(len(x)), dx, dy, dx * dx, dx * dy])
        min_x = min(min_x, x.min())
        max_x = max(max_x, x.max())
        sums[:, 0] += terms.sum(axis=1)
        for start in range(0, len(x), _POINT_BATCH_SIZE):
            rows = slice(start, start + _POINT_BATCH_SIZE)
            sums[:, 1:] += terms[:, rows] @ compute_resample_weights(
                hashes[rows], resamples
            )
    n = sums[0]
    dx, dy = sums[1:3] / np.maximum(n, 1)
    centred_sums = [sums[3] - n * dx * dx, sums[4] - n * dx * dy]
    x_bounds = [np.full_like(n, min_x), np.full_like(n, max_x)]
    return [n, centre[0] + dx, centre[1] + dy, *centred_sums, *x_bounds]
