"""Test batch, replayed and streaming metro forecasts against reference fits on full design matrices."""

import datetime as dt
import shutil

import numpy as np
import pandas as pd
import pytest

from hearthline.io.paths import get_commit_time
from hearthline.plans import metro_forecasts, metros_sql, revisions_sql
from hearthline.schema import ANNUAL_COLUMNS, HOUSING_FEATURES, MONTHLY_INDICATORS
from hearthline.streaming.forecasts import stream_metro_forecasts
from tests.brute_force import (
    Design,
    Fit,
    cut,
    build_forecast_examples,
    compute_holdout_forecasts,
    shift_by_months,
    compute_metrics,
    with_calendar,
)
from tests.interruptions import add_file, inject_write_failure, copy_without_last_files
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    month,
    collect_sorted_rows,
    run_sql,
)

TOLERANCE = 1e-7


def table(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a SQL query and add the calendar and ``market_id`` columns that the helpers expect."""
    rows = run_sql(data_dir, sql).to_pandas()
    return with_calendar(rows.assign(market_id=rows["regionid"]))


def outlook(panel: pd.DataFrame, current: pd.DataFrame) -> pd.DataFrame:
    """Fit on the full ``panel`` and forecast from each metro's latest origin in ``current``."""
    parts = []
    for horizon in (1, 3):
        rows, features = build_forecast_examples(panel, horizon)
        labelled = rows["actual_zhvi"].notna()
        fit = Fit.of(features[labelled], rows["actual_zhvi"][labelled], 1.0)
        rows, features = build_forecast_examples(current, horizon)
        latest = rows.groupby("regionid")["month"].idxmax()
        parts.append(
            rows.loc[latest].assign(predicted_zhvi=fit.predict(features.loc[latest]))
        )
    return pd.concat(parts)


def test_outlook_includes_per_metro_holdout_error(spark, data_dir, tmp_path):
    panel = table(data_dir, metros_sql.METRO_ENRICHED_PANEL)
    holdout = compute_holdout_forecasts(panel)
    errors = holdout.assign(
        mae=(holdout["predicted_zhvi"] - holdout["actual_zhvi"]).abs(),
        naive_mae=(holdout["zhvi"] - holdout["actual_zhvi"]).abs(),
    ).groupby(["regionid", "horizon"])
    metro_metrics = (
        errors[["mae", "naive_mae"]]
        .mean()
        .assign(test_rows=errors.size())
        .reset_index()
    )
    metro_names = run_sql(
        data_dir, "SELECT regionid, regionname FROM home_values"
    ).to_pandas()
    expected = (
        outlook(panel, panel)
        .merge(metro_names)
        .merge(metro_metrics, "left")
        .fillna({"test_rows": 0})
    )
    result = metro_forecasts.metro_value_outlook(spark, data_dir, tmp_path)
    assert_same_rows(result, expected[result.columns], TOLERANCE)
    written = spark.read.parquet(f"{tmp_path}/metro_holdout")
    assert_same_rows(written, holdout[written.columns], TOLERANCE)


def test_growth_drivers_satisfy_lasso_optimality_conditions(spark, data_dir, tmp_path):
    panel = table(data_dir, metros_sql.METRO_ENRICHED_PANEL)
    design = Design.of(panel)
    rows = design.rows
    cutoff = cut(design.rows["month"])
    result = metro_forecasts.metro_growth_drivers(spark, data_dir, tmp_path).toPandas()
    assert set(result["horizon"]) == {1, 3}
    for horizon, ranking in (
        result.sort_values("rank").set_index("feature").groupby("horizon")
    ):
        future_zhvi = shift_by_months(panel, ["zhvi"], horizon)["zhvi"][rows.index]
        label = future_zhvi / rows["zhvi"] - 1
        valid = (future_zhvi > 0) & (rows["zhvi"] > 0)
        train = valid & (rows["month"] + horizon < cutoff)
        test = valid & (rows["month"] >= cutoff)
        fit = Fit.of(design.features[train], label[train], 1.0)
        x = (design.features - fit.mean) / fit.scale
        y = label - fit.intercept
        weights = ranking["weight"]
        alpha = 0.03 * (x[train].T @ y[train]).abs().max() / train.sum()
        neg_gradient = (x[train].T @ (y - x @ weights)[train] / train.sum())[
            weights.index
        ]
        np.testing.assert_allclose(ranking["alpha"], alpha)
        assert (neg_gradient.abs() <= 1.001 * alpha).all() and (weights != 0).any()
        assert (
            (neg_gradient - alpha * np.sign(weights))[weights != 0].abs()
            <= 0.001 * alpha
        ).all()
        residual = (y - x @ weights)[test]
        ablated_residuals = x[test][weights.index].mul(weights).add(residual, axis=0)
        ratios = np.sqrt((ablated_residuals**2).mean() / (residual**2).mean())
        np.testing.assert_allclose(ranking["rmse_ratio"], ratios, rtol=TOLERANCE)
        written = read_csv_rows(tmp_path / f"metro_growth_drivers_{horizon}m")
        expected_order = sorted(
            weights.index, key=lambda name: (-abs(weights[name]), name)
        )
        assert (
            [row["feature"] for row in written] == list(weights.index) == expected_order
        )


def test_replay_uses_only_data_published_before_each_run(spark, data_dir, tmp_path):
    panel = table(data_dir, metros_sql.POINT_IN_TIME_FEATURES)
    versions = (
        run_sql(data_dir, revisions_sql.VALUE_VINTAGES)
        .to_pandas()
        .sort_values("version")
    )

    def get_values_as_of(
        cutoff: dt.date, regions: pd.Series, dates: pd.Series
    ) -> np.ndarray:
        published = versions[versions["valid_from"] < pd.Timestamp(cutoff)]
        latest = published.groupby(["regionid", "date"]).last(skipna=False)
        return latest["zhvi"].reindex(list(zip(regions, dates))).to_numpy()

    parts = []
    for step in range(24):
        run_date = month(2023, 3 + step)
        newest = month(2023, 1 + step)
        rows = panel[panel["date"] <= newest]
        feed_zhvi = get_values_as_of(run_date, rows["regionid"], rows["date"])
        rows = rows.assign(
            run_date=run_date,
            known_zhvi=rows["zhvi"].where(rows.year < 2023, feed_zhvi),
        )
        month_dummies = {
            f"month_{n + 1}": rows["month"] % 12 == n for n in range(1, 12)
        }
        year_ago = shift_by_months(rows, ["known_zhvi"], -12)
        features = rows[["known_zhvi", *HOUSING_FEATURES]].assign(
            year_ago=year_ago, **month_dummies
        )
        features = features.astype(float).dropna()
        origins = rows.loc[features.index].query("date == @newest")
        for horizon in (1, 3):
            label = (
                shift_by_months(rows, ["known_zhvi"], horizon)
                .squeeze()[features.index]
                .dropna()
            )
            fit = Fit.of(features.loc[label.index], label, 1.0)
            part = origins.assign(
                horizon=horizon, target_date=month(2023, 1 + step + horizon)
            )
            part["predicted_zhvi"] = fit.predict(features.loc[origins.index])
            part["actual_zhvi"] = get_values_as_of(
                month(2200), part["regionid"], part["target_date"]
            )
            parts += [part] if len(part) else []
    result = metro_forecasts.realtime_forecast_replay(spark, data_dir, tmp_path)
    expected = pd.concat(parts)[result.columns]
    assert_same_rows(result, expected, TOLERANCE)
    scored_runs = expected.dropna().groupby(["run_date", "horizon"])
    for row, (_, run) in zip(
        read_csv_rows(tmp_path / "replay_scores"), scored_runs, strict=True
    ):
        metrics = compute_metrics(
            run["actual_zhvi"], run["predicted_zhvi"], "mae", "rmse"
        )
        assert {name: float(row[name]) for name in metrics} == pytest.approx(
            metrics, rel=1e-5
        )


def test_streaming_forecasts_apply_updates_after_restart(spark, rough_dir, tmp_path):
    input_dir = copy_without_last_files(rough_dir, tmp_path / "data")
    output_dir = tmp_path / "out"
    stream_metro_forecasts(spark, input_dir, output_dir, files_per_batch=1)
    trained_at = get_commit_time(spark, f"{output_dir}/forecast_model_1m")
    shutil.copytree(rough_dir, input_dir, dirs_exist_ok=True)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        inject_write_failure(patch, writes_before=1)
        stream_metro_forecasts(spark, input_dir, output_dir)
    before = collect_sorted_rows(
        stream_metro_forecasts(spark, input_dir, output_dir), "regionid", "date"
    )

    # Delete the latest month for one metro and every month for another.
    (updated_id, latest_date), (deleted_id, _), deleted_at = (
        before[0],
        before[-1],
        dt.datetime(2030, 1, 1),
    )
    keys = [
        (updated_id, latest_date),
        *[(deleted_id, month(2008, n)) for n in range(1, 220)],
    ]
    tombstones = [
        (-1 - n, *key, None, deleted_at, deleted_at) for n, key in enumerate(keys)
    ]
    add_file(input_dir, "value_updates", "withdrawals", tombstones)
    result = stream_metro_forecasts(spark, input_dir, output_dir)

    panel = table(input_dir, metros_sql.METRO_ENRICHED_PANEL)
    key = ["regionid", "date"]
    base = table(input_dir, metros_sql.METRO_BASE_PANEL)[
        [*key, "division", *MONTHLY_INDICATORS]
    ]
    current = (
        table(input_dir, revisions_sql.VALUE_UPDATES_UPSERT)
        .merge(base, "left")
        .sort_values(key)
    )
    ffill_columns = ["division", *MONTHLY_INDICATORS]
    current[ffill_columns] = current.groupby("regionid")[ffill_columns].ffill()
    current = current.merge(panel[[*key, *ANNUAL_COLUMNS]], "left")
    assert_same_rows(result, outlook(panel, current)[result.columns], TOLERANCE)
    after = dict(collect_sorted_rows(result, "regionid", "date"))
    assert after[updated_id] < latest_date and deleted_id not in after
    assert get_commit_time(spark, f"{output_dir}/forecast_model_1m") == trained_at
