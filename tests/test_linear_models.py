"""Test the linear model jobs against reference fits on the full design matrix."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from hearthline.plans import (
    forecasting,
    influence,
    metro_forecasts,
    modelling,
    preparation,
)
from hearthline.plans.metros_sql import METRO_ENRICHED_PANEL
from hearthline.schema import INDICATORS
from hearthline.streaming.scoring import stream_model_scoring
from tests import brute_force
from tests.brute_force import (
    Design,
    Fit,
    cut,
    first_rows,
    build_forecast_examples,
    compute_holdout_forecasts,
    shift_by_months,
    compute_metrics,
)
from tests.support import assert_same_rows, read_csv_rows, read_input, run_sql

PENALTIES = {"Linear_Regression": 0.0, "Ridge_Regression": 1.0}
PREDICTION_COLUMNS = [
    "market_id",
    "date",
    "division_name",
    "actual_zhvi",
    "predicted_zhvi",
]
TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def design(data_dir) -> Design:
    return Design.of(first_rows(data_dir))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (modelling.linear_predictions, "Linear_Regression"),
        (modelling.ridge_predictions, "Ridge_Regression"),
    ],
)
def test_holdout_predictions(spark, data_dir, design, tmp_path, job, name):
    expected = design.holdout(PENALTIES[name])[PREDICTION_COLUMNS]
    assert_same_rows(job(spark, data_dir, tmp_path), expected, TOLERANCE)
    assert len(read_csv_rows(tmp_path / f"{name}_predictions")) == len(expected)


def test_ridge_weights_match_mllib(spark, delivered_dir):
    study = preparation.build_market_study(spark, delivered_dir)
    moments = study.training.moments
    examples = study.training.scaler.transform(study.train_rows)
    # Rescale the penalty: MLlib adds it to the mean squared error of a label scaled to unit variance.
    penalty = 500.0 * moments.deviation[-1] / moments.rows
    estimator = LinearRegression(
        labelCol="zhvi", regParam=penalty, standardization=False
    )
    fitted = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    np.testing.assert_allclose(
        study.training.ridge(500.0).weights, fitted.coefficients, rtol=TOLERANCE
    )


def test_coefficient_ranking(spark, data_dir, design, tmp_path):
    result = influence.coefficient_ranking(spark, data_dir, tmp_path)
    rankings = []
    for name, alpha in PENALTIES.items():
        fit = design.fit(alpha)
        ranking = fit.ranking()
        per_unit = ranking["value"] / ranking["feature"].map(fit.scale)
        rankings.append(ranking.assign(model=name, per_unit=per_unit))
        written = [
            row["feature"] for row in read_csv_rows(tmp_path / f"{name}_coefficients")
        ]
        assert written == list(ranking["feature"])
    assert_same_rows(result, pd.concat(rankings)[result.columns], TOLERANCE)


def test_holdout_errors_by_division(spark, data_dir, design):
    metric_names = ("test_rows", "bias", "mae", "rmse", "r2")
    expected = [
        {"model": model, "division": division, "year": year}
        | compute_metrics(rows["actual_zhvi"], rows["predicted_zhvi"], *metric_names)
        for model, alpha in PENALTIES.items()
        for (division, year), rows in design.holdout(alpha).groupby(
            ["division", "year"]
        )
    ]
    result = modelling.holdout_errors_by_division(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected), TOLERANCE)


def test_saved_model_scoring_includes_unlabelled_rows(spark, data_dir, design):
    rows = design.rows
    expected = rows[["market_id", "date"]].assign(
        subset=np.where(rows["date"] < cut(rows["date"]), "train", "test"),
        actual_zhvi=rows["zhvi"],
        predicted_zhvi=design.fit(1.0).predict(design.features),
    )
    assert expected["actual_zhvi"].isna().any()
    assert_same_rows(
        modelling.saved_model_scoring(spark, data_dir), expected, TOLERANCE
    )


def test_stream_scoring_includes_duplicate_keys(spark, data_dir, design):
    panel = (
        read_input(data_dir, "market_panel")
        .to_pandas()
        .rename(columns={"obs_date": "date"})
    )
    holdout = panel[panel["date"] >= cut(design.rows["date"])]
    rows = brute_force.with_calendar(holdout.dropna(subset=list(INDICATORS)))
    predicted = design.fit(1.0).predict(brute_force.encode(rows, design.rows))
    expected = rows[["row_id", "market_id", "date"]].assign(
        actual_zhvi=rows["zhvi"], predicted_zhvi=predicted
    )
    assert_same_rows(
        stream_model_scoring(spark, data_dir, files_per_batch=1), expected, TOLERANCE
    )


def test_lagged_value_model(spark, data_dir):
    rows = first_rows(data_dir)
    lagged = rows.assign(zhvi_lag1=rows.groupby("market_id")["zhvi"].shift())
    expected = Design.of(lagged, (*INDICATORS, "zhvi_lag1")).holdout(1.0)
    result = modelling.lagged_value_model(spark, data_dir)
    assert_same_rows(result, expected[result.columns], TOLERANCE)


def test_rolling_origin_backtest(spark, data_dir, design):
    rows = design.rows
    labelled = design.train | design.test
    expected = []
    for year in range(2015, 2025):
        train = labelled & (rows["year"] < year)
        test = labelled & (rows["year"] == year)
        for model, alpha in PENALTIES.items():
            predicted = design.fit(alpha, train).predict(design.features[test])
            metrics = compute_metrics(
                rows["zhvi"][test], predicted, "test_rows", "mae", "rmse", "r2"
            )
            expected.append(
                {"model": model, "test_year": year, "train_rows": train.sum()} | metrics
            )
    result = modelling.rolling_origin_backtest(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected), TOLERANCE)


def test_ridge_alpha_search(spark, data_dir, design):
    before_cutoff = design.rows["date"] < cut(design.rows["date"][design.train])
    train = design.train & before_cutoff
    validation = design.train & ~before_cutoff
    trials = []
    for exponent in range(-2, 7):
        predicted = design.fit(10.0**exponent, train).predict(
            design.features[validation]
        )
        metrics = compute_metrics(
            design.rows["zhvi"][validation], predicted, "mae", "rmse"
        )
        trials.append({"exponent": exponent, "alpha": 10.0**exponent} | metrics)
    expected = pd.DataFrame(trials).assign(
        chosen=lambda df: df["rmse"] == df["rmse"].min()
    )
    assert_same_rows(modelling.ridge_alpha_search(spark, data_dir), expected, TOLERANCE)


def test_per_market_models_across_batch_boundaries(spark, data_dir, design, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    features = design.features.loc[
        :, ~design.features.columns.str.startswith("division_")
    ]
    expected = []
    for market in design.rows["market_id"].unique():
        in_market = design.rows["market_id"] == market
        train = in_market & design.train
        test = in_market & design.test
        if train.sum() >= 24:
            fit = Fit.of(features[train], design.rows["zhvi"][train], 1.0)
            rows = design.rows[test].rename(columns={"zhvi": "actual_zhvi"})
            predicted = fit.predict(features[test])
            expected.append(
                rows.assign(train_rows=train.sum(), predicted_zhvi=predicted)
            )
    result = modelling.per_market_models(spark, data_dir)
    assert_same_rows(result, pd.concat(expected)[result.columns], TOLERANCE)


def assert_lasso_optimality(
    fit: pd.DataFrame, features: pd.DataFrame, label: pd.Series, strength: float
):
    """Check the KKT optimality conditions, which identify the solution regardless of solver."""
    mean, scale = brute_force.fit_scaler(features)
    scaled = (features - mean) / scale
    fit = fit.set_index("feature").loc[features.columns]
    alpha = strength * (scaled.T @ (label - label.mean())).abs().max() / len(label)
    neg_gradient = (
        scaled.T @ (label - label.mean() - scaled @ fit["weight"]) / len(label)
    )
    selected = fit["weight"] != 0
    np.testing.assert_allclose(fit["alpha"], alpha)
    np.testing.assert_allclose(
        neg_gradient[selected], alpha * np.sign(fit["weight"][selected]), rtol=1e-4
    )
    assert (neg_gradient[~selected].abs() <= alpha * 1.0001).all()
    assert fit["selected"].equals(selected)


def test_lasso_selection(spark, data_dir, design):
    result = influence.lasso_driver_selection(spark, data_dir).toPandas()
    features = design.features[design.train]
    label = design.rows["zhvi"][design.train]
    assert len(result) == 4 * features.shape[1]
    for step, strength in enumerate([0.3, 0.1, 0.03, 0.01], start=1):
        assert_lasso_optimality(
            result[result["step"] == step], features, label, strength
        )


def test_lasso_stability(spark, data_dir, design):
    result = influence.lasso_driver_stability(spark, data_dir).toPandas()
    assert sorted(set(result["end_year"])) == list(range(2014, 2025))
    for year, fit in result.groupby("end_year"):
        in_period = (design.train | design.test) & design.rows["year"].between(
            year - 4, year
        )
        assert (fit["period_rows"] == in_period.sum()).all()
        assert_lasso_optimality(
            fit, design.features[in_period], design.rows["zhvi"][in_period], 0.03
        )
    selection_rates = result.groupby("feature")["selected"].transform("mean")
    np.testing.assert_allclose(result["selected_share"], selection_rates)


def test_feature_group_ablation(spark, data_dir, design):
    def fit_and_evaluate(features: pd.DataFrame) -> dict[str, float]:
        fit = Fit.of(features[design.train], design.rows["zhvi"][design.train], 1.0)
        predicted = fit.predict(features[design.test])
        return compute_metrics(
            design.rows["zhvi"][design.test], predicted, "mae", "rmse"
        )

    feature_names = design.features.columns
    expected = pd.DataFrame(
        {"driver": group}
        | fit_and_evaluate(design.features.loc[:, ~feature_names.str.startswith(group)])
        for group in (*INDICATORS, "time_index", "division", "month")
    )
    expected["rmse_ratio"] = (
        expected["rmse"] / fit_and_evaluate(design.features)["rmse"]
    )
    assert_same_rows(
        influence.drop_one_driver_gain(spark, data_dir), expected, TOLERANCE
    )


def test_growth_ranking(spark, data_dir, design):
    rows = design.rows
    next_year = shift_by_months(
        rows.assign(early=rows["date"] < cut(rows["date"])), ["zhvi", "early"], 12
    )
    train = next_year["early"].eq(True) & (rows["zhvi"] > 0) & (next_year["zhvi"] > 0)
    fit = Fit.of(
        design.features[train], (next_year["zhvi"] / rows["zhvi"] - 1)[train], 1.0
    )
    assert_same_rows(influence.growth_driver_ranking(spark, data_dir), fit.ranking())


def test_feature_collinearity(spark, data_dir, design):
    features = design.features[design.train]
    expected = []
    for name in (*INDICATORS, "time_index"):
        others = features.drop(columns=name)
        r2 = compute_metrics(
            features[name], Fit.of(others, features[name], 0.0).predict(others), "r2"
        )["r2"]
        expected.append({"feature": name, "r2": r2, "vif": 1 / (1 - r2)})
    assert_same_rows(
        influence.feature_collinearity(spark, data_dir),
        pd.DataFrame(expected),
        TOLERANCE,
    )


def test_market_fixed_effects_match_dummy_variable_regression(
    spark, data_dir, design, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rows = design.rows[design.train | design.test]
    dummies = [
        pd.get_dummies(rows[key], prefix=key, dtype=float)
        for key in ("market_id", "month")
    ]
    fit = Fit.of(
        pd.concat([rows[list(INDICATORS)], *dummies], axis=1), rows["zhvi"], 0.0
    )
    expected = pd.DataFrame({"indicator": INDICATORS}).assign(
        slope=(fit.weights / fit.scale)[list(INDICATORS)].to_numpy(),
        panel_rows=len(rows),
        markets=rows["market_id"].nunique(),
        months=rows["month"].nunique(),
    )
    assert_same_rows(
        influence.market_effects_regression(spark, data_dir), expected, TOLERANCE
    )


def assert_scores_match_forecasts(result, forecasts: pd.DataFrame):
    expected = []
    for (horizon, division), rows in forecasts.groupby(["horizon", "division"]):
        metrics = compute_metrics(
            rows["actual_zhvi"], rows["predicted_zhvi"], "test_rows", "mae", "rmse"
        )
        naive_metrics = compute_metrics(
            rows["actual_zhvi"], rows["zhvi"], "mae", "rmse"
        )
        relative_mae = metrics["mae"] / naive_metrics["mae"]
        expected.append(
            (
                horizon,
                division,
                *metrics.values(),
                *naive_metrics.values(),
                relative_mae,
            )
        )
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns), TOLERANCE)


def test_value_forecasts(spark, data_dir):
    result = forecasting.value_forecasts(spark, data_dir)
    assert_same_rows(
        result,
        compute_holdout_forecasts(first_rows(data_dir))[result.columns],
        TOLERANCE,
    )


def test_forecast_vs_naive(spark, data_dir):
    result = forecasting.forecast_vs_naive(spark, data_dir)
    assert_scores_match_forecasts(
        result, compute_holdout_forecasts(first_rows(data_dir))
    )


def test_metro_forecast_scores(spark, data_dir):
    metros = run_sql(data_dir, METRO_ENRICHED_PANEL).to_pandas()
    panel = brute_force.with_calendar(metros.rename(columns={"regionid": "market_id"}))
    result = metro_forecasts.metro_forecast_scores(spark, data_dir)
    assert_scores_match_forecasts(result, compute_holdout_forecasts(panel))


def test_future_value_outlook(spark, data_dir):
    parts = []
    for horizon in (1, 3):
        rows, features = build_forecast_examples(first_rows(data_dir), horizon)
        labelled = rows["actual_zhvi"].notna()
        fit = Fit.of(features[labelled], rows["actual_zhvi"][labelled], 1.0)
        latest = rows.groupby("market_id")["month"].idxmax()
        parts.append(
            rows.loc[latest].assign(predicted_zhvi=fit.predict(features.loc[latest]))
        )
    result = forecasting.future_value_outlook(spark, data_dir)
    assert_same_rows(result, pd.concat(parts)[result.columns], TOLERANCE)


def test_value_change_attribution(spark, data_dir):
    design = Design.of(first_rows(data_dir))
    fit = design.fit(0.0)
    drivers = [*INDICATORS, "time_index"]
    rows = design.rows.assign(time_index=design.features["time_index"]).dropna(
        subset="zhvi"
    )
    yoy_change = (
        rows[["zhvi", *drivers]] - shift_by_months(rows, ["zhvi", *drivers], -12)
    ).dropna()
    effects = yoy_change[drivers] * (fit.weights / fit.scale)[drivers]
    abs_effects = effects[sorted(INDICATORS)].abs()
    expected = rows.join(effects.add_suffix("_effect"), how="inner").assign(
        zhvi_change=yoy_change["zhvi"],
        unexplained=yoy_change["zhvi"] - effects.sum(axis=1),
        top_driver=abs_effects.idxmax(axis=1).where(abs_effects.max(axis=1) > 0, None),
    )
    result = influence.value_change_attribution(spark, data_dir)
    assert_same_rows(result, expected[result.columns], 1e-5)
