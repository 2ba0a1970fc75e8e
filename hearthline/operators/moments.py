"""Sufficient statistics for linear models on panel data, computed in one aggregation.

The panel is grouped into cells, such as division and month, within which the time index and all
dummies are constant. Only the few measures need row-level cross-products. Cells can then be pooled
over any period, so splits, backtests and penalty searches need no further scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.numbers import all_not_null
from hearthline.session import setting

MAX_CELLS = 200_000
# Sums of products lose two digits of precision per order of magnitude of mean / standard deviation.
_MAX_MEAN_TO_SPREAD = 100
# Spark disables whole-stage codegen above 100 fields, making this aggregation several times slower.
_MAX_COMPILED_FIELDS = 200


def collect_cells(cells: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Collect one row per cell to the driver, sorted by key. Raise if over ``MAX_CELLS`` rows."""
    table = cells.limit(MAX_CELLS + 1).toArrow()
    if table.num_rows > MAX_CELLS:
        raise ValueError(
            f"Too many levels to encode: over {MAX_CELLS:,} of ({', '.join(keys)})"
        )
    return table.sort_by([(key, "ascending") for key in keys])


@dataclass(frozen=True)
class Moments:
    """Row count, column means and centred cross-products (exactly zero for constant columns)."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of an in-memory matrix."""
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        centred = shifted - offset
        return cls(len(matrix), matrix[0] + offset, centred.T @ centred)

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.maximum(self.scatter.diagonal(), 0) / self.rows)

    @property
    def scale(self) -> np.ndarray:
        """Divisors for standardisation: each column's standard deviation, or 1 if constant."""
        std = self.deviation
        return np.where(std > 0, std, 1.0)

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of columns i and j, or ``None`` if either is constant."""
        denominator = self.rows * self.deviation[i] * self.deviation[j]
        return (
            float(np.clip(self.scatter[i, j] / denominator, -1, 1))
            if denominator > 0
            else None
        )


@dataclass(frozen=True)
class CellSummary:
    """Per-cell moments, minima and maxima of a panel's value columns.

    ``cells`` holds the keys, a row count (``rows``) and a completeness flag (``whole``). Rows with
    null values form separate, incomplete cells, which record their keys but are not used to fit.
    """

    cells: pd.DataFrame
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def collect(
        cls, rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
    ) -> "CellSummary":
        """Aggregate by cell, with a second, centred pass if a mean is far larger than its stddev."""
        summary = cls._around(rows, keys, value_cols, np.zeros(len(value_cols)))
        complete = summary.where(summary.cells["whole"])
        if complete.rows == 0:
            return summary
        overall = complete.pooled()
        varying = complete.low.min(axis=0) < complete.high.max(axis=0)
        if np.any(
            varying & (np.abs(overall.mean) > _MAX_MEAN_TO_SPREAD * overall.deviation)
        ):
            return cls._around(rows, keys, value_cols, overall.mean)
        return summary

    @classmethod
    def _around(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        value_cols: Sequence[str],
        centre: np.ndarray,
    ) -> "CellSummary":
        num_cols = len(value_cols)
        left, right = np.triu_indices(num_cols)
        terms = [
            f"({name} - {shift}D)" if shift else name
            for name, shift in zip(value_cols, centre)
        ]
        aggregates = {
            "sums": [f"sum({term})" for term in terms],
            "products": [f"sum({terms[i]} * {terms[j]})" for i, j in zip(left, right)],
            "low": [f"min({name})" for name in value_cols],
            "high": [f"max({name})" for name in value_cols],
        }
        grouped = rows.groupBy(*keys, all_not_null(value_cols).alias("whole")).agg(
            F.count("*").alias("rows"),
            *[
                F.expr(f"array({', '.join(exprs)}) AS {name}")
                for name, exprs in aggregates.items()
            ],
        )
        with setting(
            rows.sparkSession, "spark.sql.codegen.maxFields", _MAX_COMPILED_FIELDS
        ):
            table = collect_cells(grouped, [*keys, "whole"])
        sums, products, low, high = (
            table[name]
            .combine_chunks()
            .flatten()
            .to_numpy(False)
            .reshape(-1, len(exprs))
            for name, exprs in aggregates.items()
        )
        cells = table.select([*keys, "whole", "rows"]).to_pandas()

        offset = sums / cells["rows"].to_numpy()[:, None]
        varying = low < high
        centred = products - sums[:, left] * offset[:, right]
        centred[~(varying[:, left] & varying[:, right])] = 0
        scatter = np.zeros((len(cells), num_cols, num_cols))
        scatter[:, left, right] = scatter[:, right, left] = centred
        return cls(cells, np.where(varying, centre + offset, low), scatter, low, high)

    @property
    def rows(self) -> int:
        """Total number of panel rows across all cells."""
        return int(self.cells["rows"].sum())

    def where(self, chosen: pd.Series, whole_only: bool = True) -> "CellSummary":
        """Filter cells by the boolean mask ``chosen``, excluding incomplete cells by default."""
        mask = (chosen & self.cells["whole"] if whole_only else chosen).to_numpy(
            dtype=bool
        )
        stats = (self.mean, self.scatter, self.low, self.high)
        return CellSummary(self.cells[mask], *(stat[mask] for stat in stats))

    def pooled(self, cell_features: np.ndarray | None = None) -> Moments:
        """Return the pooled moments of all rows in these cells.

        ``cell_features`` holds extra columns that are constant within each cell. They are inserted
        before the last value column, which by convention is the label.
        """
        cell_features = (
            np.empty((len(self.cells), 0)) if cell_features is None else cell_features
        )

        def add_features(values: np.ndarray) -> np.ndarray:
            return np.hstack([values[:, :-1], cell_features, values[:, -1:]])

        counts = self.cells["rows"].to_numpy()
        means = add_features(self.mean)
        low = add_features(self.low).min(axis=0)
        high = add_features(self.high).max(axis=0)
        mean = np.where(low < high, np.average(means, axis=0, weights=counts), low)
        centred_means = means - mean
        scatter = (centred_means * counts[:, None]).T @ centred_means
        value_indices = [*range(self.mean.shape[1] - 1), len(mean) - 1]
        scatter[np.ix_(value_indices, value_indices)] += self.scatter.sum(axis=0)
        return Moments(self.rows, mean, scatter)
