"""Feature engineering for panel data: time-based split, time index, dummy encoding and scaling.

Long expressions are written as SQL strings. Building them from ``Column`` objects would take a
separate JVM call for each of their hundreds of terms.
"""

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.months import month_number_of, months_since
from hearthline.functions.text import quoted
from hearthline.operators.moments import collect_cells
from hearthline.schema import INDICATORS

TRAIN_FRACTION = 0.8
DIVISION_PREFIX = "division_"
MONTH_PREFIX = "month_"


def validate_train_fraction(train_fraction: float) -> None:
    """Reject a fraction that would always leave the training or test set empty."""
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"The training share must lie strictly between 0 and 1, not {train_fraction}"
        )


def split_date(
    dates: Iterable[dt.date], train_fraction: float = TRAIN_FRACTION
) -> dt.date | None:
    """Return the first test date; ``train_fraction`` of distinct dates, rounded down, precede it.

    The split counts dates rather than rows, so months with many markets do not shift the cutoff.
    """
    validate_train_fraction(train_fraction)
    distinct_dates = sorted(set(dates))
    return (
        distinct_dates[int(len(distinct_dates) * train_fraction)]
        if distinct_dates
        else None
    )


def collect_distinct_keys(
    df: DataFrame, keys: Sequence[str] = ("division", "date")
) -> pd.DataFrame:
    """Collect the distinct combinations of a few low-cardinality keys to the driver."""
    return collect_cells(df.select(*keys).distinct(), keys).to_pandas()


def dummy_levels(values: Iterable) -> tuple:
    """Return the levels to encode: sorted as strings (1, 10, 11, 12, 2, ...), dropping the first."""
    return tuple(sorted(set(values), key=str)[1:])


def to_sql_double_array(values: Iterable[float]) -> str:
    """Format values as a SQL array literal of full-precision doubles."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


@dataclass(frozen=True)
class FeatureSpace:
    """A model's features: measures, months since ``origin``, then division and month dummies.

    ``divisions`` and ``months`` list only the levels with a dummy; others encode as all zeros.
    """

    measures: tuple[str, ...]
    origin: dt.date
    divisions: tuple[str, ...]
    months: tuple[int, ...]

    @classmethod
    def fit(
        cls, cells: pd.DataFrame, measures: Sequence[str] = INDICATORS
    ) -> "FeatureSpace":
        """Infer the origin and dummy levels from the panel cells' dates and divisions, if any."""
        dates = set(cells["date"])
        return cls(
            tuple(measures),
            min(dates, default=dt.date.max),
            dummy_levels(cells.get("division", ())),
            dummy_levels(date.month for date in dates),
        )

    @property
    def numeric(self) -> list[str]:
        """The names of the numeric (non-dummy) features."""
        return [*self.measures, "time_index"]

    @property
    def families(self) -> dict[str, list[str]]:
        """Feature names grouped by source variable; all dummies of one column form one group."""
        return {name: [name] for name in self.numeric} | {
            "division": [f"{DIVISION_PREFIX}{level}" for level in self.divisions],
            "month": [f"{MONTH_PREFIX}{level}" for level in self.months],
        }

    @property
    def names(self) -> list[str]:
        """All feature names, in the same order as the feature vectors and weights."""
        return [name for group in self.families.values() for name in group]

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add ``time_index`` and the dummy indices ``division_no`` and ``month_no`` (0 if none)."""
        return df.withColumns(
            {
                "time_index": months_since(self.origin, "date"),
                "division_no": _level_index(F.col("division"), self.divisions),
                "month_no": _level_index(F.month("date"), self.months),
            }
        )

    @property
    def expressions(self) -> list[str]:
        """The SQL expression for each feature, evaluated on the output of :meth:`indexed`."""
        return [
            *self.numeric,
            *[f"int(division_no = {n + 1})" for n in range(len(self.divisions))],
            *[f"int(month_no = {n + 1})" for n in range(len(self.months))],
        ]

    def encode(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Select ``passthrough_columns`` followed by one named column per feature."""
        feature_exprs = [
            f"{sql} AS {quoted(name)}"
            for sql, name in zip(self.expressions, self.names)
        ]
        return self.indexed(df).selectExpr(*passthrough_columns, *feature_exprs)

    def of_cells(self, cells: pd.DataFrame) -> np.ndarray:
        """Build a matrix of the time index and dummies for each (division, date) cell."""
        month_numbers = np.array([month_number_of(date) for date in cells["date"]])
        columns = [
            month_numbers - month_number_of(self.origin),
            *[cells["division"] == level for level in self.divisions],
            *[month_numbers % 12 + 1 == level for level in self.months],
        ]
        return np.column_stack(columns).astype(float)


def _level_index(value: Column, levels: Sequence) -> Column:
    if not levels:
        return F.lit(0)
    return F.array_position(F.lit(list(levels)), value).cast("int")


@dataclass(frozen=True)
class Scaler:
    """Standardizes features using the training mean and population standard deviation."""

    space: FeatureSpace
    mean: np.ndarray
    scale: np.ndarray

    @property
    def expressions(self) -> list[str]:
        """The SQL expression for each standardized feature, evaluated on the indexed rows."""
        feature_stats = zip(self.space.expressions, self.mean, self.scale, strict=True)
        return [f"({sql} - {mean}D) / {scale}D" for sql, mean, scale in feature_stats]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the array of all standardized features."""
        input_columns = map(quoted, df.columns)
        scaled_sql = ", ".join(self.expressions)
        return self.space.indexed(df).selectExpr(
            *input_columns, f"array({scaled_sql}) AS features"
        )


def encode_dummies(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Replace a column with a 0/1 column ``<column>_<level>`` for each of the given levels."""
    value = F.col(column)
    dummies = [
        value.eqNullSafe(level).cast("int").alias(f"{column}_{level}")
        for level in levels
    ]
    return df.select(*[name for name in df.columns if name != column], *dummies)


def decode_dummies(
    encoded: DataFrame, prefix: str, baseline: str, name: str
) -> DataFrame:
    """Collapse the ``prefix`` dummies into one column: the first level set, else ``baseline``."""
    # Levels may differ only by case, which is ambiguous in Spark's column resolution.
    columns_by_alias = {f"_{n}": column for n, column in enumerate(encoded.columns)}
    level_exprs, other_columns = [], []
    for alias, column in columns_by_alias.items():
        if column.startswith(prefix):
            level_exprs.append(F.when(F.col(alias) == 1, column.removeprefix(prefix)))
        else:
            other_columns.append(F.col(alias).alias(column))
    return encoded.toDF(*columns_by_alias).select(
        *other_columns, F.coalesce(*level_exprs, F.lit(baseline)).alias(name)
    )
