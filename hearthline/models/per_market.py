"""Models with per-market parameters that scale to any number of markets.

A market's time series fits in memory, so each task processes whole markets. Data with a row or
column per market is never collected to the driver.
"""

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.months import month_number, month_number_of
from hearthline.models.features import FeatureSpace
from hearthline.models.linear import PREDICTION_COLUMN
from hearthline.models.weights import normal_equations, ridge_weights
from hearthline.operators.entities import EntityBlock, map_entities
from hearthline.operators.moments import Moments
from hearthline.schema import LABEL

# Slopes are not unique if the fixed effects leave less than this share of an indicator's variance.
_MIN_RESIDUAL_VARIATION = 1e-10


def predict_per_entity(
    df: DataFrame,
    entity: str,
    space: FeatureSpace,
    split_date: dt.date,
    min_train_rows: int,
    alpha: float,
) -> DataFrame:
    """Fit a ridge model per entity on labelled rows before the split, and score its test rows."""
    time_column = space.names.index("time_index")
    first_test_index = month_number_of(split_date) - month_number_of(space.origin)
    columns = {
        entity: df.schema[entity].dataType.simpleString(),
        "date": "date",
        "train_rows": "bigint",
        "actual_zhvi": "double",
        PREDICTION_COLUMN: "double",
    }

    def fit_and_predict(blocks: Iterator[EntityBlock]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            values = block.values
            train_counts = np.zeros(len(values), dtype=np.int64)
            predicted = np.zeros(len(values))
            for start, end in zip(block.starts, block.starts + block.sizes):
                split = start + np.searchsorted(
                    values[start:end, time_column], first_test_index
                )
                if max(min_train_rows, 1) <= split - start and split < end:
                    train_counts[split:end] = split - start
                    predicted[split:end] = _fit_predict_ridge(
                        values[start:split], values[split:end], alpha
                    )
            arrays = [*block.keys.columns, train_counts, values[:, -1], predicted]
            yield from pa.table(arrays, names=list(columns)).filter(
                train_counts > 0
            ).to_batches()

    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    inputs = [*space.expressions, LABEL]
    return map_entities(space.indexed(df), entity, inputs, fit_and_predict, schema)


def _fit_predict_ridge(train: np.ndarray, test: np.ndarray, alpha: float) -> np.ndarray:
    moments = Moments.of(train)
    coefficients = ridge_weights(*normal_equations(moments), alpha) / moments.scale[:-1]
    return moments.mean[-1] + (test - moments.mean)[:, :-1] @ coefficients


class TwoWayFit(NamedTuple):
    """Two-way fixed effects slopes (``None`` if not unique) and the panel's dimensions."""

    slopes: np.ndarray | None
    rows: int
    entities: int
    months: int


def fit_two_way_effects(
    df: DataFrame, entity: str, measures: Sequence[str], calendar: Iterable[dt.date]
) -> TwoWayFit:
    """Regress home value on the measures with entity and month fixed effects.

    Demeaning by entity absorbs the entity effects. Month effects remain as dummies, since the
    calendar bounds their number, and each task sums the demeaned cross-products. Solving that small
    system gives the exact joint solution on an unbalanced panel in one pass, without iterating.
    """
    month_numbers = np.array(sorted(map(month_number_of, calendar)))
    num_months = len(month_numbers)
    width = num_months + len(measures) + 1

    def aggregate_partition(blocks: Iterator[EntityBlock]) -> Iterator[pa.RecordBatch]:
        num_entities = 0
        rows_per_month = np.zeros(num_months)
        products = np.zeros((width, width))
        for block in blocks:
            month_index = np.searchsorted(month_numbers, block.values[:, 0])
            num_entities += len(block.starts)
            rows_per_month += np.bincount(month_index, minlength=num_months)
            products += _demeaned_cross_products(block, month_index, num_months)
        if num_entities:
            yield pa.record_batch(
                {"totals": [np.r_[num_entities, rows_per_month, products.ravel()]]}
            )

    indexed = df.withColumn("month_number", month_number("date"))
    inputs = ["month_number", *measures, LABEL]
    partial_sums = map_entities(
        indexed, entity, inputs, aggregate_partition, "totals array<double>"
    )
    entries = partial_sums.select(F.posexplode("totals").alias("at", "part"))
    totals = (
        entries.groupBy("at").agg(F.sum("part").alias("total")).toArrow().sort_by("at")
    )
    if totals.num_rows == 0:
        return TwoWayFit(None, 0, 0, 0)
    num_entities, rows_per_month, products = np.split(
        totals["total"].to_numpy(), [1, 1 + num_months]
    )
    return TwoWayFit(
        _solve_fixed_effects_slopes(products.reshape(width, width), num_months),
        int(rows_per_month.sum()),
        int(num_entities[0]),
        int(np.count_nonzero(rows_per_month)),
    )


def _demeaned_cross_products(
    block: EntityBlock, month_index: np.ndarray, num_months: int
) -> np.ndarray:
    """Compute cross-products of the month dummies and the values, all demeaned by entity."""
    sizes = block.sizes
    entity_index = np.repeat(np.arange(len(sizes)), sizes)
    # Subtract each entity's first row before demeaning so that constant values become exact zeros.
    values = block.values[:, 1:] - block.values[block.starts, 1:][entity_index]
    values -= (np.add.reduceat(values, block.starts) / sizes[:, None])[entity_index]

    observed = np.zeros((len(sizes), num_months))
    observed[entity_index, month_index] = 1
    dummy_gram = (
        np.diag(observed.sum(axis=0)) - (observed / sizes[:, None]).T @ observed
    )
    cross_terms = np.column_stack(
        [np.bincount(month_index, column, num_months) for column in values.T]
    )
    return np.block([[dummy_gram, cross_terms], [cross_terms.T, values.T @ values]])


def _solve_fixed_effects_slopes(
    products: np.ndarray, num_months: int
) -> np.ndarray | None:
    dummy_gram = products[:num_months, :num_months]
    cross_terms = products[:num_months, num_months:]
    value_gram = products[num_months:, num_months:]
    residual_gram = (
        value_gram
        - cross_terms.T
        @ np.linalg.pinv(dummy_gram, rcond=1e-12, hermitian=True)
        @ cross_terms
    )
    scale = np.sqrt(value_gram.diagonal()[:-1])
    if not scale.all():
        return None
    scaled_gram = residual_gram[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled_gram)[0] < _MIN_RESIDUAL_VARIATION:
        return None
    return np.linalg.solve(scaled_gram, residual_gram[:-1, -1] / scale) / scale
