"""Forecast a market's future home value using only data available in an earlier month.

Annual figures are published after the year they cover, so they are lagged by twelve months.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.months import add_months
from hearthline.functions.numbers import all_not_null
from hearthline.io.tables import checkpoint_table
from hearthline.models.features import FeatureSpace, split_date
from hearthline.models.linear import (
    PREDICTION_COLUMN,
    LinearModel,
    LinearProblem,
    predict_by_key,
)
from hearthline.models.metrics import mean_absolute_error, root_mean_squared_error
from hearthline.models.study import Study
from hearthline.operators.moments import CellSummary
from hearthline.operators.ranking import first_per_key
from hearthline.operators.timeline import with_month_offsets
from hearthline.schema import ANNUAL_COLUMNS, LABEL, MONTHLY_MEASURES, STUDY_YEARS
from hearthline.sources.panels import Panel

HORIZONS = (1, 3)
ACTUAL = "actual_zhvi"

_YEAR_AGO = {f"{name}_year_ago": (name, -12) for name in (LABEL, *ANNUAL_COLUMNS)}
_INPUTS = (*MONTHLY_MEASURES, *_YEAR_AGO)
_SPACE = FeatureSpace(
    _INPUTS,
    origin=dt.date(STUDY_YEARS[0], 1, 1),
    divisions=(),
    months=tuple(range(2, 13)),
)


def with_history(
    first_rows: DataFrame, entity: str, horizons: Sequence[int]
) -> DataFrame:
    """Add the 12-month lag features and the future home value for each horizon."""
    leads = {f"ahead_{horizon}": (LABEL, horizon) for horizon in horizons}
    return with_month_offsets(first_rows, entity, **_YEAR_AGO, **leads)


def origins(history: DataFrame) -> DataFrame:
    """Filter to valid forecast origins: the rows with no null inputs."""
    return history.where(all_not_null(_INPUTS))


def expand_horizons(history: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Unpivot to one row per month and ``horizon``, with its ``target_date`` and actual value."""
    structs_sql = ", ".join(
        f"struct({n} AS horizon, ahead_{n} AS {ACTUAL})" for n in horizons
    )
    unpivoted = history.selectExpr("*", f"inline(array({structs_sql}))")
    return unpivoted.withColumn("target_date", F.add_months("date", "horizon"))


def predict(
    examples: DataFrame, models: Mapping[int, LinearModel], key: str = "horizon"
) -> DataFrame:
    """Score each row with the model for its ``key``, dropping rows that have no model."""
    if not models:
        return examples.limit(0).withColumn(
            PREDICTION_COLUMN, F.lit(None).cast("double")
        )
    return predict_by_key(examples.where(F.col(key).isin(*models)), key, models)


def from_latest(
    history: DataFrame, entity: str, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Forecast from each entity's latest origin for every horizon that has a model."""
    latest = first_per_key(origins(history), [entity], [F.desc("date")])
    exploded = latest.withColumn(
        "horizon", F.explode(F.lit(list(models)).cast("array<int>"))
    )
    return predict(
        exploded.withColumn("target_date", F.add_months("date", "horizon")), models
    )


def compare_to_naive_baseline(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare forecast errors with those of a naive last-value baseline, grouped by ``keys``."""
    scores = forecasts.groupBy(*keys).agg(
        F.count("*").alias("test_rows"),
        mean_absolute_error(PREDICTION_COLUMN, ACTUAL).alias("mae"),
        root_mean_squared_error(PREDICTION_COLUMN, ACTUAL).alias("rmse"),
        *naive_errors(),
    )
    return scores.withColumn("relative_mae", F.try_divide("mae", "naive_mae"))


def naive_errors() -> list[Column]:
    """Return MAE and RMSE aggregate expressions for the naive last-value baseline."""
    return [
        mean_absolute_error(LABEL, ACTUAL).alias("naive_mae"),
        root_mean_squared_error(LABEL, ACTUAL).alias("naive_rmse"),
    ]


@dataclass(frozen=True)
class Forecaster:
    """Ridge forecaster for a panel. One pass covers all horizons, with and without a holdout.

    Set ``out_dir`` for multi-pass jobs, so that the lag and lead columns are computed once and
    checkpointed there.
    """

    panel: Panel
    horizons: Sequence[int] = HORIZONS
    out_dir: str | None = None

    @cached_property
    def summary(self) -> CellSummary:
        """Summary statistics grouped by horizon, month and the ``complete`` flag."""
        examples = expand_horizons(self._history(), self.horizons)
        return CellSummary.collect(
            examples, ["horizon", "date", "complete"], [*_INPUTS, ACTUAL]
        )

    @cached_property
    def split_date(self) -> dt.date | None:
        """The first month of the holdout; ``None`` if no month is complete."""
        return split_date(self.summary.cells["date"][self.summary.cells["complete"]])

    def study(self, horizon: int) -> Study:
        """Build one horizon's study, excluding training rows whose target is in the holdout."""
        cutoff = self.split_date or dt.date.max
        crosses_split = (F.col("date") < cutoff) & (F.col("target_date") >= cutoff)
        df = expand_horizons(origins(self._history()), [horizon]).where(~crosses_split)
        columns = [
            self.panel.entity,
            "date",
            "target_date",
            "division",
            *_INPUTS,
            ACTUAL,
        ]
        cells = self.summary.cells
        no_leakage = (cells["date"] < add_months(cutoff, -horizon)) | (
            cells["date"] >= cutoff
        )
        horizon_summary = self.summary.where((cells["horizon"] == horizon) & no_leakage)
        return Study(
            df.select(columns),
            self.panel.entity,
            ACTUAL,
            horizon_summary,
            _SPACE,
            cutoff,
        )

    def models(self, cutoff: dt.date = dt.date.max) -> dict[int, LinearModel]:
        """Fit a model for each horizon that has labelled rows with a target before ``cutoff``."""
        cells, models = self.summary.cells, {}
        for horizon in self.horizons:
            target_before_cutoff = cells["date"] < add_months(cutoff, -horizon)
            train_summary = self.summary.where(
                (cells["horizon"] == horizon) & target_before_cutoff
            )
            if train_summary.rows:
                models[horizon] = LinearProblem.of(_SPACE, train_summary).ridge()
        return models

    def holdout(self) -> DataFrame:
        """Forecast from every holdout month using models trained only on pre-holdout data."""
        cutoff = self.split_date
        history = self._history(cutoff and add_months(cutoff, -12))
        examples = expand_horizons(
            origins(history).where(F.col("date") >= cutoff), self.horizons
        )
        return predict(
            examples.where(F.isnotnull(ACTUAL)), self.models(cutoff) if cutoff else {}
        )

    def outlook(self) -> DataFrame:
        """Forecast from each entity's latest origin using models trained on all data."""
        return from_latest(self._history(), self.panel.entity, self.models())

    @cached_property
    def _stored_history(self) -> DataFrame:
        history = with_history(
            self.panel.first_rows(), self.panel.entity, self.horizons
        )
        return checkpoint_table(
            history.drop(*ANNUAL_COLUMNS, "labelled"), self.out_dir, "origins"
        )

    def _history(self, since: dt.date | None = None) -> DataFrame:
        if self.out_dir:
            return self._stored_history
        df = self.panel.first_rows()
        df = df.where(F.col("date") >= since) if since else df
        return with_history(df, self.panel.entity, self.horizons)
