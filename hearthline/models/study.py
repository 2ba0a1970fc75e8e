"""A panel prepared for modelling, with a train/test split, feature space and summary statistics."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.models.features import (
    TRAIN_FRACTION,
    FeatureSpace,
    validate_train_fraction,
    split_date,
)
from hearthline.models.linear import LinearProblem
from hearthline.operators.moments import CellSummary
from hearthline.schema import INDICATORS, LABEL
from hearthline.sources.panels import Panel


@dataclass(frozen=True)
class Study:
    """A panel's usable rows and their summary statistics, computed in a single pass.

    Unlabelled rows count towards the split date and the dummy levels, but are not used in training.
    """

    rows: DataFrame
    entity: str
    label: str
    summary: CellSummary
    space: FeatureSpace
    split_date: dt.date

    @classmethod
    def of(cls, panel: Panel, train_share: float = TRAIN_FRACTION) -> "Study":
        """Build a study of a panel's home value against its eight same-month indicators."""
        return cls.of_rows(panel.complete_rows(), panel.entity, train_share=train_share)

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        entity: str,
        measures: Sequence[str] = INDICATORS,
        label: str = LABEL,
        train_share: float = TRAIN_FRACTION,
        apart: Sequence[str] = (),
    ) -> "Study":
        """Build a study of any label from rows with a division, a date and all given measures.

        ``apart`` lists additional grouping columns for the summary.
        """
        validate_train_fraction(train_share)
        summary = CellSummary.collect(
            df, [*apart, "division", "date"], [*measures, label]
        )
        space = FeatureSpace.fit(summary.cells, measures)
        first_test_date = split_date(summary.cells["date"], train_share) or dt.date.max
        return cls(df, entity, label, summary, space, first_test_date)

    def period(
        self, since: dt.date = dt.date.min, before: dt.date = dt.date.max
    ) -> CellSummary:
        """Return summary statistics for the labelled rows in the date range ``[since, before)``."""
        dates = self.summary.cells["date"]
        return self.summary.where((dates >= since) & (dates < before))

    def problem(self, train_summary: CellSummary) -> LinearProblem:
        """Build a regression problem from a training period's summary statistics."""
        if train_summary.rows == 0:
            raise ValueError("There are no labelled training rows to fit a model on")
        return LinearProblem.of(self.space, train_summary)

    @cached_property
    def training(self) -> LinearProblem:
        """The regression problem for all labelled rows before the split date."""
        return self.problem(self.period(before=self.split_date))

    def labelled_rows(
        self, since: dt.date | None = None, before: dt.date | None = None
    ) -> DataFrame:
        """Return labelled rows in ``[since, before)``. Date filters are pushed down to the scan."""
        df = self.rows.where(F.isnotnull(self.label))
        df = df if since is None else df.where(F.col("date") >= since)
        return df if before is None else df.where(F.col("date") < before)

    @property
    def train_rows(self) -> DataFrame:
        """The labelled rows before the split date."""
        return self.labelled_rows(before=self.split_date)

    @property
    def test_rows(self) -> DataFrame:
        """The labelled rows on or after the split date."""
        return self.labelled_rows(since=self.split_date)

    @property
    def test_count(self) -> int:
        """The number of test rows, read from the summary to avoid another scan."""
        return self.period(since=self.split_date).rows
