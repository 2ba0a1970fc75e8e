"""Test splitting, encoding, scaling and fitting on panels small enough to verify by hand."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hearthline.models.features import split_date
from hearthline.operators import moments
from hearthline.plans import (
    audits,
    exploration,
    forecasting,
    influence,
    modelling,
    preparation,
)
from hearthline.plans.rebuild import model_stored_panel
from hearthline.schema import ENRICHED_PANEL_SCHEMA, INDICATORS
from tests.brute_force import Design, Fit, encode, first_rows, with_calendar
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    month,
    read_input,
    collect_sorted_rows,
    write_inputs,
)


def write_market_panel(directory, rows) -> str:
    """Write a panel from (market, date, home value, indicator) tuples, with all eight indicators equal."""
    records = [
        (n, market, "A", date, y, *[x] * 8)
        for n, (market, date, y, x) in enumerate(rows)
    ]
    return write_inputs(directory, market_panel=records)


@pytest.fixture
def two_divisions(tmp_path) -> str:
    """Write a six-month CSV panel for two divisions, with every indicator linear in time."""
    intercepts = np.array([50, 4.0, 1_000_000, 60_000, 35.0, 400_000, 10_000, 6.0])
    slopes = np.array([1, 0.1, 1, 1, 0.1, 1, 1, 0.1])
    rows = [
        (division, month(2020, n + 1), base_value + 10 * n, *(intercepts + n * slopes))
        for division, base_value in (("Pacific", 100), ("New England", 200))
        for n in range(6)
    ]
    duplicate_row = (*rows[0][:2], 9999, *rows[0][3:])
    panel = pd.DataFrame([*rows, duplicate_row], columns=list(ENRICHED_PANEL_SCHEMA))
    panel.assign(note=range(13)).to_csv(tmp_path / "panel.csv", index=False)
    return str(tmp_path / "panel.csv")


def test_ridge_on_collinear_division_panel(spark, two_divisions, tmp_path):
    scores = model_stored_panel(
        spark, two_divisions, tmp_path, models=["ridge"], train_share=0.5
    )
    expected_metrics = [
        pytest.approx(value) for value in (7.142857, 7.777204, 0.976434)
    ]
    assert collect_sorted_rows(scores) == [
        ("Ridge_Regression", month(2020, 4), 6, 6, *expected_metrics)
    ]
    written = pd.DataFrame(read_csv_rows(tmp_path / "Ridge_Regression_predictions"))
    assert list(written.columns) == [
        "date",
        "division_name",
        "actual_zhvi",
        "predicted_zhvi",
    ]
    predicted = written.sort_values(["division_name", "date"])["predicted_zhvi"].astype(
        float
    )
    expected = [220.652734, 229.851131, 239.049528, 134.938448, 144.136845, 153.335242]
    assert list(predicted) == pytest.approx(expected)


def test_least_squares_splits_weight_evenly_across_collinear_features(
    spark, two_divisions, tmp_path
):
    model_stored_panel(
        spark, two_divisions, tmp_path, models=["linear"], train_share=0.5
    )
    ranking = read_csv_rows(tmp_path / "Linear_Regression_coefficients")
    weights = {row["feature"]: float(row["value"]) for row in ranking}
    rows = with_calendar(pd.read_csv(two_divisions).head(12))
    train = rows[rows["date"] < "2020-04"]
    min_norm_fit = Fit.of(encode(train, rows), train["zhvi"], 0.0)
    assert len(weights) == 15 and weights == pytest.approx(
        min_norm_fit.weights.to_dict()
    )
    assert [weights[name] for name in INDICATORS] == pytest.approx(
        [weights["time_index"]] * 8
    )
    assert weights["month_4"] == 0


def test_unknown_model_type_is_rejected(spark, small_dir):
    with pytest.raises(ValueError, match="Unknown model type.*boosting"):
        modelling.model_comparison(spark, small_dir, models=["linear", "boosting"])


@pytest.mark.parametrize("share", [0, 1, -0.2, 1.5, float("nan")])
def test_train_share_must_be_strictly_between_zero_and_one(spark, small_dir, share):
    with pytest.raises(ValueError, match="strictly between"):
        preparation.chronological_split(spark, small_dir, train_share=share)


def test_split_uses_distinct_dates_not_row_counts():
    dates = [month(2010, n) for n in range(1, 181)] + [month(2010)] * 1000
    assert split_date(dates) == month(2022)


def test_key_is_dropped_when_its_first_row_is_incomplete(spark, tmp_path):
    rows = [
        (1, month(2020), 5, float("nan")),
        (1, month(2020), 5, 1),
        (2, month(2020), None, 1),
    ]
    split = preparation.chronological_split(spark, write_market_panel(tmp_path, rows))
    assert collect_sorted_rows(split, "market_id", "subset", "labelled") == [
        (2, "test", False)
    ]


@pytest.mark.parametrize("offset", [0, 1e9])
def test_scaler_is_fitted_on_training_rows_only(spark, tmp_path, offset):
    rows = [(1, month(2020, n), 1, offset + x) for n, x in ((1, 1), (2, 3), (3, 5))]
    input_dir = write_market_panel(tmp_path, rows)
    vectors = collect_sorted_rows(
        preparation.standardised_features(spark, input_dir), "date", "features"
    )
    assert [(vector[0], vector[-1]) for _, vector in vectors] == [
        (-1, 0),
        (1, 0),
        (3, 1),
    ]


def test_written_table_has_one_column_per_dummy(spark, rough_dir, tmp_path):
    preparation.model_ready_table(spark, rough_dir, tmp_path)
    design = Design.of(first_rows(rough_dir))
    written = pq.read_table(tmp_path / "model_ready_table").to_pandas()
    written = written.sort_values(["market_id", "date"]).iloc[:, 4:]
    assert list(written.columns) == list(design.features.columns)
    assert {"division_Pacific", "division_pacific"} <= set(written.columns)
    np.testing.assert_array_equal(written, design.features)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_saved_model_scores_on_subset_match_full_panel(spark, small_dir, tmp_path):
    all_scores = modelling.saved_model_scoring(
        spark, small_dir, tmp_path / "first"
    ).toPandas()
    panel = read_input(small_dir, "market_panel")
    subset = panel.filter(
        [date == month(2024, 6) for date in panel["obs_date"].to_pylist()]
    )
    scores = modelling.score_with_saved_model(
        spark,
        write_inputs(tmp_path, market_panel=subset),
        model_dir=f"{tmp_path}/first/ridge_model",
    )
    assert scores.count() > 0
    assert_same_rows(scores, all_scores[all_scores["date"] == month(2024, 6)])


def test_scoring_without_saved_model_fails(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="ridge_model"):
        modelling.score_with_saved_model(spark, small_dir, tmp_path)


def test_slopes_are_null_when_indicator_is_collinear_with_month_effects(
    spark, small_dir, tmp_path
):
    panel = read_input(small_dir, "market_panel")
    national_rate = [
        [date.toordinal() % 17 / 10 for date in panel["obs_date"].to_pylist()]
    ]
    panel = panel.drop_columns("unemployment_rate").append_column(
        "unemployment_rate", national_rate
    )
    result = influence.market_effects_regression(
        spark, write_inputs(tmp_path, market_panel=panel)
    )
    assert collect_sorted_rows(result, "slope") == [(None,)] * 8


def test_perfectly_collinear_features_share_weight_and_have_null_vif(
    spark, delivered_dir, tmp_path
):
    panel = read_input(delivered_dir, "market_panel")
    collinear_column = [0.37 * panel["median_income"].to_numpy() + 300_000]
    panel = panel.drop_columns("total_households").append_column(
        "total_households", collinear_column
    )
    input_dir = write_inputs(tmp_path, market_panel=panel)
    weights = (
        preparation.build_market_study(spark, input_dir)
        .training.least_squares()
        .influence
    )
    assert weights == pytest.approx(
        Design.of(first_rows(input_dir)).fit(0.0).weights.to_dict()
    )
    vifs = dict(
        collect_sorted_rows(
            influence.feature_collinearity(spark, input_dir), "feature", "vif"
        )
    )
    null_vif_features = [name for name, vif in vifs.items() if vif is None]
    assert null_vif_features == ["median_income", "total_households"]


def test_panel_with_too_many_levels_is_rejected(spark, small_dir, monkeypatch):
    monkeypatch.setattr(moments, "MAX_CELLS", 10)
    with pytest.raises(ValueError, match="Too many levels"):
        preparation.feature_scaler(spark, small_dir)


def test_extrapolation_report_does_not_require_per_division_moments(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(moments, "MAX_CELLS", 200)
    assert audits.extrapolation_report(spark, small_dir).count() > 0
    with pytest.raises(ValueError, match="Too many levels"):
        preparation.feature_scaler(spark, small_dir)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (preparation.model_ready_table, 0),
        (preparation.chronological_split, 0),
        (preparation.division_dummy_decode, 0),
        (audits.model_row_attrition, 0),
        (audits.extrapolation_report, 0),
        (exploration.feature_correlations, 49),
        (exploration.value_trend_lines, 4),
        (exploration.bootstrap_trend_bands, 0),
        (modelling.rolling_origin_backtest, 0),
        (modelling.per_market_models, 0),
        (influence.lasso_driver_stability, 0),
        (influence.market_effects_regression, 8),
        (exploration.permit_trend_bands, 0),
        (forecasting.forecast_model_comparison, 0),
        (forecasting.value_forecasts, 0),
        (forecasting.future_value_outlook, 0),
    ],
)
def test_reports_handle_empty_panel(spark, tmp_path, job, rows):
    assert len(job(spark, write_market_panel(tmp_path, [])).collect()) == rows


def test_fitting_without_training_rows_raises_clear_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no labelled training rows"):
        modelling.ridge_predictions(
            spark, write_market_panel(tmp_path, [(1, month(2020), 5, 1)])
        )
