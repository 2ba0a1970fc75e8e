"""Test report output tables for the market and division panels."""

import pandas as pd
import pytest

from hearthline.plans import exploration, exploration_sql, rebuild
from tests.brute_force import Design, compute_metrics, with_calendar
from tests.support import assert_same_rows, run_sql

REPORT_TABLES = (
    "permit_trend_by_division",
    "value_trend_lines",
    "division_trend_series",
    "feature_correlations",
)


def read_report_table(table_dir) -> pd.DataFrame:
    parts = [
        pd.read_csv(part, converters={"division": str})
        for part in sorted(table_dir.glob("p*"))
    ]
    table = pd.concat(parts, ignore_index=True)
    return (
        table.assign(date=pd.to_datetime(table["date"]).dt.date)
        if "date" in table
        else table
    )


@pytest.fixture(scope="module")
def market_report(spark, rough_dir, tmp_path_factory):
    report_dir = tmp_path_factory.mktemp("report")
    exploration.exploration_report(spark, rough_dir, report_dir)
    return report_dir


@pytest.mark.parametrize("name", REPORT_TABLES)
def test_report_table_matches_reference_sql(rough_dir, market_report, name):
    expected = run_sql(rough_dir, getattr(exploration_sql, name.upper()))
    assert_same_rows(read_report_table(market_report / name), expected)


def test_division_exploration_report_matches_pandas(spark, rough_dir, tmp_path):
    result = rebuild.division_exploration_report(spark, rough_dir, tmp_path)
    panel = read_report_table(tmp_path / "enriched_panel")
    lagged = panel.groupby("division").shift()
    expected = panel[["division", "date", "zhvi"]].assign(
        permits_lag1=lagged["construction_permits"],
        unemp_lag1=lagged["unemployment_rate"],
        permits_per_household=panel.eval("construction_permits / total_households"),
        price_to_income=panel.eval("zhvi / median_income"),
    )
    assert_same_rows(result, expected)
    corr_matrix = (
        panel[list(exploration.CORRELATION_COLUMNS)]
        .corr()
        .rename_axis(index="x", columns="y")
    )
    actual_corr = read_report_table(tmp_path / "feature_correlations").drop(
        columns="pairs"
    )
    assert_same_rows(actual_corr, corr_matrix.stack().reset_index(name="correlation"))


def test_division_model_comparison_metrics(spark, delivered_dir, tmp_path):
    result = rebuild.division_model_comparison(
        spark, delivered_dir, tmp_path
    ).toPandas()
    metrics = result.set_index("model")[["test_rows", "mae", "rmse", "r2"]]
    design = Design.of(with_calendar(read_report_table(tmp_path / "enriched_panel")))
    for model, alpha in (("Linear_Regression", 0.0), ("Ridge_Regression", 1.0)):
        holdout = design.holdout(alpha)
        expected = compute_metrics(
            holdout["zhvi"], holdout["predicted_zhvi"], *metrics.columns
        )
        assert metrics.loc[model].to_dict() == pytest.approx(expected)
    y_train = design.rows["zhvi"][design.train]
    y_test = design.rows["zhvi"][design.test]
    assert (
        metrics.at["Random_Forest", "rmse"]
        < 0.6 * compute_metrics(y_test, y_train.mean(), "rmse")["rmse"]
    )
