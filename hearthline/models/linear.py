"""Least squares, ridge and lasso on standardised features, solved from pooled moments.

Spark handles the steps that scale with data size: aggregating moments and applying weights.
"""

import datetime as dt
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.text import quoted
from hearthline.io.paths import require_committed
from hearthline.io.tables import create_local_dataframe, write_table
from hearthline.models.features import FeatureSpace, Scaler, to_sql_double_array
from hearthline.models.weights import lasso_weights, normal_equations, ridge_weights
from hearthline.operators.moments import CellSummary, Moments

PREDICTION_COLUMN = "predicted_zhvi"
RIDGE_ALPHA = 1.0

_SAVED_MODEL_SCHEMA = (
    "measures array<string>, origin date, divisions array<string>, months array<int>, "
    "mean array<double>, scale array<double>, weights array<double>, intercept double, "
    "split_date date"
)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model on standardised features, with the scaler needed to apply it."""

    scaler: Scaler
    weights: np.ndarray
    intercept: float

    @property
    def influence(self) -> dict[str, float]:
        """Each feature's signed weight."""
        return dict(zip(self.scaler.space.names, self.weights.tolist(), strict=True))

    @property
    def terms(self) -> list[float]:
        """Unscaled coefficients: intercept, slopes, then each dummy group led by a baseline 0."""
        space = self.scaler.space
        coefficients = self.weights / self.scaler.scale
        intercept = self.intercept - coefficients @ self.scaler.mean
        boundaries = np.cumsum([len(space.numeric), len(space.divisions)])
        slopes, divisions, months = np.split(coefficients, boundaries)
        return [intercept, *slopes, 0.0, *divisions, 0.0, *months]

    def predict(self, df: DataFrame, name: str = PREDICTION_COLUMN) -> DataFrame:
        """Add a prediction column using a SQL expression, which also supports streaming input."""
        return _with_linear_prediction(
            df, self.scaler.space, to_sql_double_array(self.terms), name
        )

    def save(self, spark: SparkSession, path: str, split_date: dt.date) -> DataFrame:
        """Write the model and its split date (the exclusive training cutoff) as a one-row table."""
        space = self.scaler.space
        features = (space.measures, space.origin, space.divisions, space.months)
        params = (self.scaler.mean, self.scaler.scale, self.weights, self.intercept)
        df = create_local_dataframe(
            spark, [(*features, *params, split_date)], _SAVED_MODEL_SCHEMA
        )
        return write_table(df, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> tuple["LinearModel", dt.date]:
        """Load a saved model and its split date."""
        [row] = (
            spark.read.schema(_SAVED_MODEL_SCHEMA)
            .parquet(require_committed(spark, path))
            .collect()
        )
        space = FeatureSpace(
            tuple(row.measures), row.origin, tuple(row.divisions), tuple(row.months)
        )
        scaler = Scaler(space, np.array(row.mean), np.array(row.scale))
        return cls(scaler, np.array(row.weights), row.intercept), row.split_date


def predict_by_key(
    df: DataFrame,
    key: str,
    models: Mapping[int, LinearModel],
    name: str = PREDICTION_COLUMN,
) -> DataFrame:
    """Score each row with the model for its ``key``. All models must share a feature space."""
    entries = ", ".join(
        f"{model_id}, {to_sql_double_array(model.terms)}"
        for model_id, model in models.items()
    )
    space = next(iter(models.values())).scaler.space
    return _with_linear_prediction(df, space, f"map({entries})[{key}]", name)


def predict_with_each_model(
    df: DataFrame, key: str, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Score every row with each of a few models in one pass; ``key`` identifies the model used."""
    return predict_by_key(
        df.withColumn(key, F.explode(F.lit(list(models)))), key, models
    )


def _with_linear_prediction(
    df: DataFrame, space: FeatureSpace, terms_sql: str, name: str
) -> DataFrame:
    division_offset = 1 + len(space.numeric)
    month_offset = division_offset + 1 + len(space.divisions)
    summands = [
        "_terms[0]",
        *[f"_terms[{i + 1}] * {feature}" for i, feature in enumerate(space.numeric)],
        f"_terms[{division_offset} + division_no]",
        f"_terms[{month_offset} + month_no]",
    ]
    prepared = space.indexed(df).withColumn("_terms", F.expr(terms_sql))
    return prepared.select(
        *map(quoted, df.columns), F.expr(" + ".join(summands)).alias(name)
    )


@dataclass(frozen=True)
class LinearProblem:
    """A regression training set, summarised by the moments of its features and label."""

    space: FeatureSpace
    moments: Moments

    @classmethod
    def of(cls, space: FeatureSpace, summary: CellSummary) -> "LinearProblem":
        """Build a regression problem by pooling the moments of all cells in ``summary``."""
        return cls(space, summary.pooled(space.of_cells(summary.cells)))

    @property
    def scaler(self) -> Scaler:
        """The feature scaler fitted to this training set."""
        return Scaler(self.space, self.moments.mean[:-1], self.moments.scale[:-1])

    @property
    def strongest_pull(self) -> float:
        """The smallest lasso ``alpha`` at which no feature is selected."""
        return float(
            np.abs(normal_equations(self.moments)[1]).max() / self.moments.rows
        )

    def least_squares(self) -> LinearModel:
        """Fit an ordinary least squares model."""
        return self.ridge(0.0)

    def ridge(
        self, alpha: float = RIDGE_ALPHA, without: Collection[str] = ()
    ) -> LinearModel:
        """Fit a ridge model, excluding features in ``without``. The intercept is not penalised."""
        if alpha < 0:
            raise ValueError(f"The ridge penalty cannot be negative: {alpha}")
        gram, target = normal_equations(self.moments)
        mask = np.array([name not in without for name in self.space.names])
        return self._model(
            ridge_weights(gram * np.outer(mask, mask), target * mask, alpha)
        )

    def lasso(self, alpha: float) -> LinearModel:
        """Fit a lasso model, minimising MSE / 2 plus ``alpha`` times the L1 norm of the weights."""
        gram, target = normal_equations(self.moments)
        return self._model(lasso_weights(gram, target, alpha * self.moments.rows))

    def rmse(self, model: LinearModel) -> float:
        """Compute a model's RMSE on this dataset. The model may have been fitted on other data."""
        residual = np.append(model.weights / model.scaler.scale, -1)
        bias = residual @ (
            self.moments.mean - np.append(model.scaler.mean, model.intercept)
        )
        variance = residual @ self.moments.scatter @ residual / self.moments.rows
        return float(np.sqrt(max(variance, 0) + bias * bias))

    def explained_share(self, feature: str) -> float | None:
        """Return the R-squared of a feature regressed on the others; ``None`` if it is constant."""
        gram, _ = normal_equations(self.moments)
        index = self.space.names.index(feature)
        if gram[index, index] == 0:
            return None
        others = np.arange(len(gram)) != index
        weights = ridge_weights(gram[np.ix_(others, others)], gram[others, index], 0.0)
        return float(np.clip(weights @ gram[others, index] / gram[index, index], 0, 1))

    def _model(self, weights: np.ndarray) -> LinearModel:
        return LinearModel(self.scaler, weights, float(self.moments.mean[-1]))
