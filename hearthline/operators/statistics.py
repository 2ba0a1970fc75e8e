"""Regression, correlation and weighted statistics built on map-side partial aggregation."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.numbers import all_not_null, varies
from hearthline.io.tables import create_local_dataframe
from hearthline.operators.moments import CellSummary

_BINS_PER_LOG_UNIT = 256


def fit_lines(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group, using rows where both are non-null.

    Returns ``points``, ``slope``, ``intercept``, ``correlation`` and ``r2``. Groups with no
    complete rows are kept. Statistics that are undefined for a constant ``x`` or ``y`` are null.
    """
    has_both = all_not_null([x, y])
    pairs = df.withColumns(
        {"_x": F.when(has_both, F.col(x)), "_y": F.when(has_both, F.col(y))}
    )
    moments = pairs.groupBy(*keys).agg(
        F.count("_x").alias("points"),
        F.avg("_x").alias("mean_x"),
        F.avg("_y").alias("mean_y"),
        F.when(varies("_x"), F.var_pop("_x")).alias("variance_x"),
        F.when(varies("_y"), F.var_pop("_y")).alias("variance_y"),
        F.when(varies("_y"), F.covar_pop("_x", "_y"))
        .otherwise(0.0)
        .alias("covariance"),
    )
    slope = F.try_divide("covariance", "variance_x")
    raw_corr = F.try_divide("covariance", F.sqrt("variance_x") * F.sqrt("variance_y"))
    correlation = F.when(F.abs(raw_corr) > 1, F.signum(raw_corr)).otherwise(raw_corr)
    return moments.select(
        *keys,
        "points",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        correlation.alias("correlation"),
        (correlation * correlation).alias("r2"),
    )


def correlations(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Return the number of non-null ``pairs`` and their Pearson ``correlation`` per group."""
    return fit_lines(df, keys, x, y).selectExpr(*keys, "points AS pairs", "correlation")


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, ignored by statistics, so empty input still yields a full report."""
    return df.unionByName(
        df.sparkSession.sql("SELECT 1").select(), allowMissingColumns=True
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise-complete correlations, returning one row per (x, y) column pair.

    The input is aggregated once, grouped by null pattern. Each matrix entry then pools the
    groups in which both of its columns are non-null.
    """
    not_null_flags = {f"has_{name}": F.isnotnull(name) for name in columns}
    summary = CellSummary.collect(
        df.withColumns(not_null_flags), list(not_null_flags), columns
    )
    entries = []
    for (x_index, x), (y_index, y) in product(enumerate(columns), repeat=2):
        has_both = summary.cells[f"has_{x}"] & summary.cells[f"has_{y}"]
        pair_stats = summary.where(has_both, whole_only=False)
        correlation = (
            pair_stats.pooled().correlation(x_index, y_index)
            if pair_stats.rows
            else None
        )
        entries.append((x, y, pair_stats.rows, correlation))
    schema = "x string, y string, pairs bigint, correlation double"
    return create_local_dataframe(df.sparkSession, entries, schema)


def density_grids(
    df: DataFrame, predictors: Sequence[str], y: str, bins: int
) -> DataFrame:
    """Compute a 2D histogram of ``y`` against each predictor, with ``bins`` bins per axis."""
    points = df.unpivot(y, list(predictors), "x", "value").where(
        all_not_null(["value", y])
    )
    bounds = points.groupBy("x").agg(
        F.min("value").alias("x_low"),
        F.max("value").alias("x_high"),
        F.min(y).alias("y_low"),
        F.max(y).alias("y_high"),
    )

    def bin_index(column: str, axis: str) -> Column:
        low = F.col(f"{axis}_low")
        high = F.col(f"{axis}_high")
        position = F.coalesce(
            F.try_divide(bins * (F.col(column) - low), high - low), F.lit(0.0)
        )
        return (
            F.least(F.floor(position), F.lit(bins - 1)).cast("int").alias(f"{axis}_bin")
        )

    # Safe to broadcast: the bounds have one row per predictor, regardless of input size.
    with_bounds = points.join(F.broadcast(bounds), "x")
    grouped = with_bounds.groupBy("x", bin_index("value", "x"), bin_index(y, "y"))
    return grouped.agg(F.count("*").alias("points"))


def weighted_median(
    df: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute the total ``weight``, weighted ``mean`` and weighted ``median`` per group.

    The median is the lowest value whose cumulative weight reaches half the total; weights must be
    positive. To avoid sorting entire groups, a log-scale histogram locates the narrow bin that
    contains the median, and only the distinct values in that bin are sorted.
    """
    weights = df.groupBy(*keys, F.col(value).alias("value")).agg(
        F.sum(weight).alias("amount")
    )
    signed_log = F.signum("value") * F.log1p(F.abs("value"))
    weights = weights.withColumn("bin", F.floor(signed_log * _BINS_PER_LOG_UNIT))

    group_window = Window.partitionBy(*keys)
    histogram = weights.groupBy(*keys, "bin").agg(
        F.sum("amount").alias("amount"),
        F.sum(F.col("amount") * F.col("value")).alias("mass"),
    )
    cumulative = histogram.select(
        "*",
        F.sum("amount").over(group_window.orderBy("bin")).alias("reached"),
        F.sum("amount").over(group_window).alias("total"),
    )
    reaches_half = F.col("reached") >= F.col("total") / 2
    median_bins = cumulative.groupBy(*keys).agg(
        F.min(F.when(reaches_half, F.col("bin"))).alias("bin"),
        F.max(F.when(reaches_half, 0.0).otherwise(F.col("reached"))).alias("below"),
        F.max("total").alias("weight"),
        (F.sum("mass") / F.max("total")).alias("mean"),
    )

    # A null-safe join adds no filter to either side, so both reuse one shuffle of the weights.
    join_condition = [
        F.expr(f"amounts.{name} <=> middle.{name}") for name in (*keys, "bin")
    ]
    median_bin_rows = weights.alias("amounts").join(
        median_bins.alias("middle"), join_condition
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    candidates = median_bin_rows.select("middle.*", "value", "amount").withColumn(
        "reached", F.col("below") + F.sum("amount").over(bin_window)
    )
    value_at_half = F.min(
        F.when(F.col("reached") >= F.col("weight") / 2, F.col("value"))
    )
    # Summation order differs, so rounding may leave the bin's last value just below half the total.
    median = F.coalesce(value_at_half, F.max("value"))
    medians = candidates.groupBy(*keys, "bin", "weight", "mean").agg(
        median.alias("median")
    )
    return medians.drop("bin")
