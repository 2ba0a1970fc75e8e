"""Mergeable quantile sketches, stored as rows of value counts in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Merging sums the counts, so unlike Spark's built-in
sketches, the quantiles do not depend on partitioning or merge order. Values from 1e-6 to 1e6 need
at most 1,400 buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Far enough below every other bucket that its value underflows to exactly zero.
_ZERO_BUCKET = -(1 << 30)


def sketch(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sketch non-negative measures per key as ``measure``, ``bucket`` and ``n``, ignoring nulls."""
    structs = [
        F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
        for name, value in measures.items()
    ]
    values = df.select(*keys, F.inline(F.array(*structs))).where(
        F.col("value").isNotNull()
    )
    bucket = F.when(
        F.col("value") > 0, F.ceil(F.ln("value") / math.log(_BUCKET_GROWTH_FACTOR))
    )
    buckets = values.groupBy(
        *keys, "measure", bucket.otherwise(_ZERO_BUCKET).alias("bucket")
    )
    return buckets.agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across crawls or sources."""
    return sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the count ``n`` and named quantiles per key and measure, within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys, "measure")
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (1 + _BUCKET_GROWTH_FACTOR)
    )
    quantiles = [
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    cumulative = sketches.withColumn("reached", cdf)
    return cumulative.groupBy(*keys, "measure").agg(F.sum("n").alias("n"), *quantiles)
