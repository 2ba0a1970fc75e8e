"""Regression metrics and feature ranking."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.numbers import varies
from hearthline.models.linear import PREDICTION_COLUMN
from hearthline.schema import LABEL


def mean_absolute_error(predicted: str, actual: str) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.expr(f"avg(abs({predicted} - {actual}))")


def root_mean_squared_error(predicted: str, actual: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(_mean_squared_error(predicted, actual))


def score(
    predictions: DataFrame,
    keys: Sequence[Column | str],
    actual: str = LABEL,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``test_rows``, ``bias``, ``mae``, ``rmse``, ``r2`` and any ``extra_aggs`` per group.

    R-squared is relative to the group's own mean, and is null if the actual values are constant.
    """
    unexplained = F.try_divide(
        _mean_squared_error(PREDICTION_COLUMN, actual), F.var_pop(actual)
    )
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("test_rows"),
        F.expr(f"avg({PREDICTION_COLUMN} - {actual})").alias("bias"),
        mean_absolute_error(PREDICTION_COLUMN, actual).alias("mae"),
        root_mean_squared_error(PREDICTION_COLUMN, actual).alias("rmse"),
        F.when(varies(actual), 1 - unexplained).alias("r2"),
        *extra_aggs,
    )


def rank_features(importances: Mapping[str, float]) -> list[tuple[str, float, int]]:
    """Return (feature, value, rank) tuples by descending absolute value, breaking ties by name."""
    sorted_names = sorted(importances, key=lambda name: (-abs(importances[name]), name))
    return [
        (name, importances[name], rank)
        for rank, name in enumerate(sorted_names, start=1)
    ]


def _mean_squared_error(predicted: str, actual: str) -> Column:
    return F.expr(f"avg(({predicted} - {actual}) * ({predicted} - {actual}))")
