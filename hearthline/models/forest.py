"""Random forest regression of home value, fitted on the full training set."""

import random
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.io.tables import cached
from hearthline.models.features import Scaler
from hearthline.models.linear import PREDICTION_COLUMN
from hearthline.models.splits import SplitCandidates, compute_bin_thresholds
from hearthline.models.study import Study
from hearthline.models.trees import TreeEnsemble, train_trees
from hearthline.operators.layout import task_memory_mb
from hearthline.session import run_concurrently

TREES = 100
SEED = 42
MAX_DEPTH = 8
MAX_BINS = 32
HISTOGRAM_MB = 0
# MLlib stores about a kilobyte per row for 100 trees and reads it in every pass.
MAX_MLLIB_ROWS = 400_000

# Each task returns a histogram per open node, so prefer a few large partitions. The partition
# count doubles above each of these row counts.
_DOUBLING_ROWS = (2_000, 200_000)
_FEW_TASKS = 8
# Split thresholds are quantiles of a random sample, as in MLlib (which samples 10,000 rows).
_THRESHOLD_ROWS = 50_000
# MLlib's fixed 256 MB histogram budget exhausts a small executor's heap.
_HISTOGRAM_MB_RANGE = (32, 256)


@dataclass(frozen=True)
class TreeParams:
    """Tree training parameters: maximum depth, maximum bins per feature and histogram memory.

    ``histogram_mb`` is the memory budget per task; 0 means a quarter of the task's memory. A larger
    budget needs fewer passes and does not change the result.
    """

    max_depth: int = MAX_DEPTH
    max_bins: int = MAX_BINS
    histogram_mb: int = HISTOGRAM_MB


@dataclass(frozen=True)
class ForestModel(ABC):
    """A fitted random forest with its feature scaler and label range.

    All trees are weighted equally.
    """

    scaler: Scaler
    label_range: tuple[float, float]

    @property
    def influence(self) -> dict[str, float]:
        """Feature importances: each feature's mean share of a tree's squared error reduction."""
        return dict(zip(self.scaler.space.names, self._shares().tolist(), strict=True))

    def predict(self, rows: DataFrame, name: str = PREDICTION_COLUMN) -> DataFrame:
        """Add a column with the mean prediction across all trees."""
        return self.predict_features(self.scaler.transform(rows), name)

    def predict_features(
        self, rows: DataFrame, name: str = PREDICTION_COLUMN
    ) -> DataFrame:
        """Replace the standardised ``features`` column with a prediction column."""
        scored, vote_columns, mean = self._with_votes(rows)
        return scored.withColumn(name, self._within_range(mean)).drop(
            "features", *vote_columns
        )

    def predict_variants(
        self, rows: DataFrame, variants: Sequence[Sequence[int]]
    ) -> DataFrame:
        """Return one scored row per input row and zero-based ``variant``.

        Each variant lists the indices of its standardised features in the row's ``values`` array.
        """
        indices = [
            f"array({', '.join(map(str, column))})[variant]"
            for column in zip(*variants)
        ]
        features = F.expr(
            f"array({', '.join(f'`values`[{index}]' for index in indices)})"
        )
        exploded = rows.withColumn(
            "variant", F.expr(f"explode(sequence(0, {len(variants) - 1}))")
        )
        return self.predict_features(
            exploded.withColumn("features", features).drop("values")
        )

    def _within_range(self, prediction: Column) -> Column:
        """Clip to the label range, which a mean of leaf values can exceed due to rounding error."""
        low, high = map(F.lit, self.label_range)
        return F.least(F.greatest(prediction, low), high)

    @abstractmethod
    def _shares(self) -> np.ndarray:
        """Return the feature importances in feature order."""

    @abstractmethod
    def _with_votes(self, rows: DataFrame) -> tuple[DataFrame, list[str], Column]:
        """Return the rows with vote columns added, their names and the mean over all trees."""


@dataclass(frozen=True)
class MllibForest(ForestModel):
    """A forest made up of one or more MLlib ensembles, stored in ``groves``."""

    groves: tuple[RandomForestRegressionModel, ...]

    @property
    def tree_counts(self) -> list[int]:
        """The number of trees in each ensemble."""
        return [ensemble.getNumTrees for ensemble in self.groves]

    def _shares(self) -> np.ndarray:
        importances = [
            ensemble.featureImportances.toArray() for ensemble in self.groves
        ]
        return np.average(importances, axis=0, weights=self.tree_counts)

    def _with_votes(self, rows: DataFrame) -> tuple[DataFrame, list[str], Column]:
        scored = rows.withColumn("features", array_to_vector("features"))
        for ensemble in self.groves:
            scored = ensemble.transform(scored)
        names = [ensemble.getPredictionCol() for ensemble in self.groves]
        counts = self.tree_counts
        mean = sum(F.col(name) * count for name, count in zip(names, counts)) / sum(
            counts
        )
        return scored, names, mean


@dataclass(frozen=True)
class BinnedForest(ForestModel):
    """A forest trained on binned features, for datasets too large for MLlib."""

    grove: TreeEnsemble

    def predict_variants(
        self, rows: DataFrame, variants: Sequence[Sequence[int]]
    ) -> DataFrame:
        """Score all variants of a row in one call, then explode to one row per variant."""
        votes = rows.withColumn("_votes", self.grove.mean_votes("values", variants))
        exploded = votes.select(
            "*", F.posexplode("_votes").alias("variant", PREDICTION_COLUMN)
        )
        scored = exploded.withColumn(
            PREDICTION_COLUMN, self._within_range(F.col(PREDICTION_COLUMN))
        )
        return scored.drop("values", "_votes")

    def _shares(self) -> np.ndarray:
        return self.grove.shares

    def _with_votes(self, rows: DataFrame) -> tuple[DataFrame, list[str], Column]:
        votes = self.grove.mean_votes("features", [range(len(self.scaler.mean))])
        return rows.withColumn("_votes", votes), ["_votes"], F.col("_votes")[0]


def fit_forest(
    study: Study,
    growth: TreeParams = TreeParams(),
    trees: int = TREES,
    seed: int = SEED,
) -> ForestModel:
    """Train regression trees on bootstrap samples, considering every feature at every split.

    The result is deterministic for a given seed, regardless of input layout, core count or
    executor loss.
    """
    exact_scaler = study.training.scaler
    train_summary = study.period(before=study.split_date)
    # Round to float32 because the last digits of a mean depend on summation order.
    scaler = Scaler(
        exact_scaler.space,
        *np.float32([exact_scaler.mean, exact_scaler.scale]).astype(float),
    )
    label_range = (
        float(train_summary.low[:, -1].min()),
        float(train_summary.high[:, -1].max()),
    )
    default_mb = int(
        np.clip(task_memory_mb(study.rows.sparkSession) // 4, *_HISTOGRAM_MB_RANGE)
    )
    growth = replace(growth, histogram_mb=growth.histogram_mb or default_mb)
    train_args = (study, scaler, train_summary.rows, growth, trees, seed)
    if train_summary.rows <= MAX_MLLIB_ROWS:
        return MllibForest(scaler, label_range, _train_mllib_ensembles(*train_args))
    return BinnedForest(scaler, label_range, _train_binned_ensemble(*train_args))


def _train_binned_ensemble(
    study: Study,
    scaler: Scaler,
    row_count: int,
    growth: TreeParams,
    trees: int,
    seed: int,
) -> TreeEnsemble:
    if growth.max_bins < 2 or growth.max_depth < 0 or trees < 1:
        raise ValueError(
            "A forest needs a tree, two bins and a depth that is not negative"
        )
    space = scaler.space
    num_numeric = len(scaler.space.numeric)
    measures = [
        F.expr(sql).alias(name) for sql, name in zip(scaler.expressions, space.numeric)
    ]
    categorical_columns = [
        f"{name}_no" for name in ("division", "month") if space.families[name]
    ]
    examples = space.indexed(study.train_rows).select(
        F.xxhash64(F.lit(seed), study.entity, "date").alias("lot"),
        F.col(study.label).cast("double").alias("label"),
        *measures,
        *categorical_columns,
    )
    step = max(1, row_count // max(_THRESHOLD_ROWS, growth.max_bins**2))
    sample = (
        examples.where(F.xxhash64("lot") % step == 0).select(*space.numeric).toArrow()
    )
    thresholds = [
        compute_bin_thresholds(column.to_numpy(), growth.max_bins)
        for column in sample.columns
    ]
    dummy_thresholds = ((0.5 - scaler.mean) / scaler.scale)[num_numeric:, None]
    group_sizes = [len(names) for names in space.families.values() if names]
    candidates = SplitCandidates([*thresholds, *dummy_thresholds], group_sizes)
    return train_trees(
        examples, candidates, trees, growth.max_depth, growth.histogram_mb, row_count
    )


def _train_mllib_ensembles(
    study: Study,
    scaler: Scaler,
    row_count: int,
    growth: TreeParams,
    trees: int,
    seed: int,
) -> tuple[RandomForestRegressionModel, ...]:
    """Train ensembles concurrently, since there are too few partitions to keep all cores busy.

    MLlib samples per partition, so the rows are first repartitioned and sorted by key, with a
    partition count that depends only on the row count.
    """
    keys = [study.entity, "date"]
    num_partitions = 2 ** bisect_left(_DOUBLING_ROWS, row_count)
    partitioned = study.train_rows.repartition(
        num_partitions, *keys
    ).sortWithinPartitions(*keys)
    vector = array_to_vector("features").alias("features")
    examples = scaler.transform(partitioned).select(vector, study.label)
    num_ensembles = max(1, min(trees, _FEW_TASKS // num_partitions))
    rng = random.Random(seed)
    estimators = [
        RandomForestRegressor(
            labelCol=study.label,
            predictionCol=f"_grove_{i}",
            numTrees=len(range(i, trees, num_ensembles)),
            maxDepth=growth.max_depth,
            maxBins=growth.max_bins,
            featureSubsetStrategy="all",
            seed=rng.getrandbits(62),
            cacheNodeIds=True,
            maxMemoryInMB=growth.histogram_mb,
        )
        for i in range(num_ensembles)
    ]
    with cached(examples):
        fit_jobs = [partial(estimator.fit, examples) for estimator in estimators]
        return tuple(run_concurrently(examples.sparkSession, *fit_jobs))
