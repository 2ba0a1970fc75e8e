"""Totals and weighted means that can be rolled up a hierarchy in stages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rollup:
    """Aggregation spec: the columns to sum, and the columns to average with their weight columns.

    Each mean is stored as a weighted sum and a total weight until :meth:`finish`, so merging partial
    aggregates from different states or batches gives the same result as a single pass.
    """

    totals: Sequence[str]
    weighted_means: Mapping[str, str]

    def partial(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Compute partial sums per key.

        Null measures contribute no weight, since that would bias the mean towards zero.
        """
        sums = [F.sum(name).alias(name) for name in self.totals]
        for name, weight in self.weighted_means.items():
            sums.append(F.sum(F.col(name) * F.col(weight)).alias(f"{name}_mass"))
            sums.append(
                F.sum(F.when(F.isnotnull(name), F.col(weight))).alias(f"{name}_weight")
            )
        return df.groupBy(*keys).agg(*sums)

    def combine(self, partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial sums into one partial aggregate per key."""
        mean_cols = [
            f"{name}_{suffix}"
            for name in self.weighted_means
            for suffix in ("mass", "weight")
        ]
        sums = [F.sum(name).alias(name) for name in (*self.totals, *mean_cols)]
        return partials.groupBy(*keys).agg(*sums)

    def finish(self, partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute final totals and weighted means per key from partial sums.

        Keys with no contributing rows are dropped, and a mean is null if its weights sum to zero.
        """
        contribution = F.coalesce(
            *self.totals, *[f"{name}_weight" for name in self.weighted_means]
        )
        totals = [F.sum(name).alias(name) for name in self.totals]
        means = [
            F.try_divide(F.sum(f"{name}_mass"), F.sum(f"{name}_weight")).alias(name)
            for name in self.weighted_means
        ]
        return (
            partials.where(contribution.isNotNull()).groupBy(*keys).agg(*totals, *means)
        )

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute totals and weighted means per key in one step."""
        return self.finish(self.partial(df, keys), keys)


def reject_grouping_keys(*source_cols: str) -> list[Column]:
    """Return grouping keys that keep ``source_cols`` for rows with a ``reason`` and merge the rest.

    This preserves rejected rows through the rollup, so an expensive parse does not run twice.
    """
    is_rejected = F.col("reason").isNotNull()
    return [
        F.col("reason"),
        *[F.when(is_rejected, F.col(name)).alias(name) for name in source_cols],
    ]
