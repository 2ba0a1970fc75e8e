"""Test the random forest implementation for panels too large for MLlib, using small panels."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Accumulator, TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from hearthline.io.tables import read_table
from hearthline.models import forecast, forest, trees
from hearthline.models.forest import ForestModel, TreeParams, fit_forest
from hearthline.models.inspection import partial_dependence, permutation_scores
from hearthline.models.splits import SplitCandidates
from hearthline.models.study import Study
from hearthline.operators.bootstrap import compute_resample_weights
from hearthline.plans import forecasting, influence, modelling
from hearthline.schema import INDICATORS
from hearthline.sources.panels import market_panel
from tests.support import assert_same_rows, month, write_inputs


@pytest.fixture(scope="module", autouse=True)
def as_if_large():
    """Force the large-panel code path, with multiple tasks and without MLlib."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "MAX_MLLIB_ROWS", 0)
        patch.setattr(trees, "_TASK_ROWS", (400, 400))
        patch.delattr(forest, "RandomForestRegressor")
        yield


@pytest.fixture(scope="module")
def panel_dir(tmp_path_factory) -> str:
    """Write a panel where value rises with income (faster at low vacancy) and is higher in division B."""
    rng, rows = np.random.default_rng(5), []
    for n in range(1200):
        x = dict(zip(INDICATORS, rng.random(8))) | {"bachelors_pct": 0.3}
        value = 100 * x["median_income"] * (3 if x["rental_vacancy_rate"] < 0.4 else 1)
        value += 80 * (n % 3 == 1) + rng.random()
        rows.append(
            (n, n % 30, "ABC"[n % 3], month(2015, 1 + n // 30), value, *x.values())
        )
    return write_inputs(tmp_path_factory.mktemp("panel"), market_panel=rows)


@pytest.fixture(scope="module")
def study(spark, panel_dir) -> Study:
    return Study.of(market_panel(read_table(spark, panel_dir, "market_panel")))


@pytest.fixture
def watch_adding(spark, monkeypatch):
    """Set the target histogram bytes per aggregation task and track each task's actual bytes."""

    def track_task_bytes(limit: int) -> Accumulator:
        bytes_by_task = spark.sparkContext.accumulator(
            Counter(), AddingAccumulatorParam(Counter())
        )
        add_parts = trees._add_parts

        def add_parts_spy(parts):
            bytes_by_task.add(
                Counter({TaskContext.get().taskAttemptId(): parts["sums"].nbytes})
            )
            return add_parts(parts)

        monkeypatch.setattr(trees, "_ADDED_BYTES", limit, raising=False)
        monkeypatch.setattr(trees, "_add_parts", add_parts_spy)
        return bytes_by_task

    return track_task_bytes


def predict_tree(model, tree, features) -> float:
    """Return a tree's prediction for one row by traversing it from root to leaf."""
    splits, node = model.grove.questions, 0
    thresholds = np.concatenate(splits.thresholds)
    while (split_idx := tree.question[node]) >= 0:
        node = tree.child[node] + (
            features[splits.feature[split_idx]] > thresholds[split_idx]
        )
    return tree.value[node]


def test_every_split_maximises_gain_on_its_bootstrap_sample(study):
    model = fit_forest(study, TreeParams(max_depth=10, max_bins=8), trees=2)
    row_hash = F.xxhash64(F.lit(forest.SEED), "market_id", "date").alias("lot")
    rows = (
        model.scaler.transform(study.train_rows)
        .select(row_hash, "zhvi", "features")
        .toPandas()
    )
    x = np.stack(rows["features"])
    y = rows["zhvi"].to_numpy()
    splits = model.grove.questions
    split_masks = x.T[splits.feature] > np.concatenate(splits.thresholds)[:, None]

    def weighted_sse(weights: np.ndarray) -> float:
        return (
            weights @ (y - np.average(y, weights=weights)) ** 2 if weights.any() else 0
        )

    samples = compute_resample_weights(rows["lot"].to_numpy(), 2).T
    feature_gains = np.zeros((2, x.shape[1]))
    for tree, sample, tree_gains in zip(
        model.grove.trees, samples, feature_gains, strict=True
    ):
        assert tree.depth == 10
        stack = [(0, 0, sample)]
        while stack:
            node, depth, weights = stack.pop()
            assert tree.value[node] == pytest.approx(np.average(y, weights=weights))
            split_sse = [
                weighted_sse(weights * mask) + weighted_sse(weights * ~mask)
                for mask in split_masks
            ]
            gains = weighted_sse(weights) - np.array(split_sse)
            split_idx = tree.question[node]
            if split_idx < 0:
                assert depth == 10 or gains.max() < 1e-9
                continue
            assert gains[split_idx] == pytest.approx(gains.max())
            tree_gains[splits.feature[split_idx]] += gains[split_idx]
            children = enumerate(
                [weights * ~split_masks[split_idx], weights * split_masks[split_idx]]
            )
            stack += [
                (tree.child[node] + side, depth + 1, child_weights)
                for side, child_weights in children
            ]
    expected = (feature_gains / feature_gains.sum(axis=1, keepdims=True)).mean(axis=0)
    assert list(model.influence.values()) == pytest.approx(expected)
    for row in model.scaler.transform(model.predict(study.test_rows)).collect():
        tree_predictions = [
            predict_tree(model, tree, row.features) for tree in model.grove.trees
        ]
        assert row.predicted_zhvi == pytest.approx(np.mean(tree_predictions))


def test_importances_rank_informative_features_highest(spark, panel_dir):
    result = influence.forest_importances(spark, panel_dir, max_depth=4).toPandas()
    importances = result.sort_values("rank").set_index("feature")["value"]
    assert set(importances.index[:3]) == {
        "median_income",
        "rental_vacancy_rate",
        "division_B",
    }
    assert (
        importances.sum() == pytest.approx(1)
        and importances.min() == importances["bachelors_pct"] == 0
    )


def test_forecasts_do_not_require_division_dummies(spark, panel_dir):
    result = forecasting.forecast_model_comparison(
        spark, panel_dir, max_depth=2
    ).collect()
    scores = {row.model: row for row in result}
    assert (
        scores["Random_Forest"].test_rows == scores["Ridge_Regression"].test_rows == 210
    )
    assert scores["Random_Forest"].rmse < 1.1 * scores["Ridge_Regression"].rmse


def test_predictions_do_not_depend_on_partitioning_batch_size_or_histogram_memory(
    study, configure
):
    params = TreeParams(max_depth=2, max_bins=300)
    expected = fit_forest(study, params, trees=30).predict(study.test_rows).toArrow()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    configure("spark.sql.shuffle.partitions", 3)
    repartitioned = replace(study, rows=study.rows.repartition(5))
    model = fit_forest(repartitioned, replace(params, histogram_mb=1), trees=30)
    assert_same_rows(model.predict(repartitioned.test_rows), expected, tolerance=0)


def test_constant_label_gives_zero_importances(study):
    constant_study = Study.of_rows(
        study.rows.withColumn("zhvi", F.lit(0.1)), "market_id"
    )
    model = fit_forest(constant_study, trees=3)
    assert set(model.influence.values()) == {0}
    assert {
        row.predicted_zhvi for row in model.predict(constant_study.test_rows).collect()
    } == {0.1}


def test_batched_permutation_scores_match_unbatched(study, monkeypatch):
    model = fit_forest(study, TreeParams(max_depth=4), trees=5)
    batched_scores = permutation_scores(model, study, seed=1).toArrow()
    monkeypatch.setattr(
        forest.BinnedForest, "predict_variants", ForestModel.predict_variants
    )
    assert_same_rows(batched_scores, permutation_scores(model, study, seed=1))


def test_partial_dependence_equals_mean_prediction_at_each_grid_point(study):
    model = fit_forest(study, TreeParams(max_depth=3), trees=5)
    grid = {"rental_vacancy_rate": [0.1, 0.9], "median_income": [0.2, 0.8]}
    cells = partial_dependence(model, study, grid).collect()
    assert sorted(cell[:2] for cell in cells) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    for cell in cells:
        assert all(cell[name] == grid[name][cell[f"{name}_step"] - 1] for name in grid)
        modified_df = study.test_rows.withColumns(
            {name: F.lit(cell[name]) for name in grid}
        )
        expected = (
            model.predict(modified_df)
            .agg(F.count("*"), F.avg("predicted_zhvi"))
            .first()
        )
        assert cell[-2:] == pytest.approx(tuple(expected))


def test_identical_trees_are_traversed_once_with_separate_bootstrap_samples(
    study, monkeypatch
):
    traversals = study.rows.sparkSession.sparkContext.accumulator(0)
    original_count = trees._count

    def count_spy(splits, requests, *args):
        traversals.add(len(requests))
        return original_count(splits, requests, *args)

    monkeypatch.setattr(trees, "_TASK_ROWS", (1000, 1000))
    monkeypatch.setattr(trees, "_count", count_spy)
    model = fit_forest(study, TreeParams(max_depth=1), trees=20)
    assert traversals.value == 1
    assert len({tree.value[0] for tree in model.grove.trees}) == 20


@pytest.mark.parametrize("cuts", [3, 300])
def test_spark_bins_values_at_and_near_thresholds(spark, cuts):
    thresholds = [*[np.arange(cuts) - 1.0] * 8, np.empty(0), *np.full((3, 1), 0.5)]
    splits = SplitCandidates(thresholds, [1] * 9 + [3])
    values = np.array([-2, -1, -0.0, 0, 1e-300, 1, np.nextafter(1, 2), 1000])
    numeric_features = [np.roll(values, n) for n in range(9)]
    level = np.arange(8) % 4
    columns = {"lot": range(8), "label": values} | {
        f"x{n}": x for n, x in enumerate(numeric_features)
    }
    examples = spark.createDataFrame(pa.table(columns | {"level": level}))
    binned = (
        trees._bin_features(examples, splits).toArrow().sort_by("lot").combine_chunks()
    )
    (block,) = trees._pack_blocks(iter(binned.to_batches()))
    bins = np.frombuffer(block["bins"][0].as_py(), splits.bin_type).reshape(8, -1).T
    features = [*numeric_features, level == 1, level == 2, level == 3]
    assert np.array_equal(splits.answers_of_bins(bins), splits.answers(features))


def test_forecast_comparison_computes_history_once(spark, panel_dir, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)
    with_history = forecast.with_history

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    def with_history_spy(*args):
        history = with_history(*args)
        return history.mapInArrow(count_rows, history.schema)

    monkeypatch.setattr(forecast, "with_history", with_history_spy)
    assert (
        forecasting.forecast_model_comparison(spark, panel_dir, max_depth=1).count()
        == 3
    )
    assert row_count.value == 1200


def test_forest_predictions_limit_histogram_bytes_per_task(
    spark, panel_dir, watch_adding
):
    expected = modelling.forest_predictions(spark, panel_dir, max_depth=4)
    bytes_by_task = watch_adding(200_000)
    result = modelling.forest_predictions(spark, panel_dir, max_depth=4)
    assert max(bytes_by_task.value.values()) < 400_000
    assert_same_rows(result, expected, tolerance=0)


def test_top_drivers_limit_histogram_bytes_per_task(spark, panel_dir, watch_adding):
    expected = influence.top_drivers(spark, panel_dir, max_depth=3)
    bytes_by_task = watch_adding(150_000)
    result = influence.top_drivers(spark, panel_dir, max_depth=3)
    assert max(bytes_by_task.value.values()) < 300_000
    assert_same_rows(result, expected)
