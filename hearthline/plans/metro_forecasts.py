"""End-to-end jobs that forecast metro home values and rank growth drivers from the raw sources."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.months import month_number, month_number_of, add_months
from hearthline.functions.numbers import all_not_null, growth
from hearthline.io.csv_tables import write_csv
from hearthline.io.tables import (
    checkpoint_table,
    read_table,
    create_local_dataframe,
    write_table,
)
from hearthline.models import forecast
from hearthline.models.features import FeatureSpace
from hearthline.models.forecast import ACTUAL, HORIZONS, Forecaster
from hearthline.models.linear import PREDICTION_COLUMN, LinearModel, LinearProblem
from hearthline.models.metrics import rank_features, score
from hearthline.models.study import Study
from hearthline.operators.moments import CellSummary
from hearthline.operators.timeline import with_month_offsets
from hearthline.plans.metros import metro_enriched_panel, point_in_time_features
from hearthline.schema import HOUSING_FEATURES, LABEL
from hearthline.session import resolve_output_dir
from hearthline.sources.feed import VALUE_KEY, select_valid_updates
from hearthline.sources.panels import Panel

# Values come from the feed from FEED_START onward. A run sees values up to
# PUBLICATION_LAG_MONTHS before its run month.
FEED_START = dt.date(2023, 1, 1)
PUBLICATION_LAG_MONTHS = 2

_REPLAY_INPUTS = ("known_zhvi", "known_year_ago", *HOUSING_FEATURES)
_REPLAY_FEATURE_SPACE = FeatureSpace(
    _REPLAY_INPUTS, FEED_START, divisions=(), months=tuple(range(2, 13))
)
# Runs are identified by month number. This sentinel marks data shared by all runs.
_ALL_RUNS = 0
_DRIVER_SCHEMA = "horizon int, feature string, alpha double, weight double, rank int, rmse_ratio double"


def build_metro_panel(spark: SparkSession, data_dir: str, out_dir: str | None) -> Panel:
    """Build and write the enriched panel of all metros."""
    return Panel.of(metro_enriched_panel(spark, data_dir, out_dir), entity="regionid")


def metro_forecast_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Build the metro panel from raw sources and score its forecasts against a naive baseline."""
    holdout_df = Forecaster(
        build_metro_panel(spark, data_dir, out_dir), horizons
    ).holdout()
    return forecast.compare_to_naive_baseline(holdout_df, ["horizon", "division"])


def metro_value_outlook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Write each metro's forecasts from its latest complete month, along with its holdout error.

    Forecasts use models trained on all months; errors use models trained without the holdout.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    forecaster = Forecaster(build_metro_panel(spark, data_dir, out_dir), horizons)
    keys = ["regionid", "horizon"]
    value_columns = ["date", "target_date", LABEL, PREDICTION_COLUMN]
    holdout_df = forecaster.holdout().select(*keys, *value_columns, ACTUAL)
    errors_df = forecast.compare_to_naive_baseline(
        write_table(holdout_df, f"{out_dir}/metro_holdout"), keys
    )
    names_df = read_table(spark, data_dir, "home_values").select(
        "regionid", "regionname"
    )
    outlook_df = (
        forecaster.outlook().join(names_df, "regionid").join(errors_df, keys, "left")
    )
    columns = [
        *keys,
        "regionname",
        "division",
        *value_columns,
        "test_rows",
        "mae",
        "naive_mae",
    ]
    return write_table(
        outlook_df.select(columns).fillna({"test_rows": 0}), f"{out_dir}/metro_outlook"
    )


def metro_growth_drivers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizons: Sequence[int] = HORIZONS,
    strength: float = 0.03,
) -> DataFrame:
    """Use lasso to select and rank the features that predict metro growth at each horizon.

    The default horizons are one month and one quarter. ``rmse_ratio`` exceeds 1 when zeroing a
    feature's weight increases the holdout error.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    panel = build_metro_panel(spark, data_dir, out_dir)
    history_df = forecast.with_history(
        panel.first_rows(), panel.entity, horizons
    ).where("complete")
    label = F.when((F.col(LABEL) > 0) & (F.col(ACTUAL) > 0), growth(ACTUAL, LABEL))
    examples_df = forecast.expand_horizons(history_df, horizons).withColumn(
        "growth", label
    )
    study = Study.of_rows(examples_df, panel.entity, label="growth", apart=["horizon"])
    rows = []
    for horizon in horizons:
        horizon_study = replace(
            study,
            summary=study.summary.where(study.summary.cells["horizon"] == horizon),
        )
        ranking = [
            (horizon, *driver)
            for driver in _rank_growth_drivers(horizon_study, horizon, strength)
        ]
        ranking_df = create_local_dataframe(spark, ranking, _DRIVER_SCHEMA).coalesce(1)
        write_csv(ranking_df, f"{out_dir}/metro_growth_drivers_{horizon}m")
        rows += ranking
    return create_local_dataframe(spark, rows, _DRIVER_SCHEMA)


def realtime_forecast_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    runs: int = 24,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Replay the monthly forecast runs, refitting each on only the data published by its run date.

    The replay starts at the first run for which feed data can be available. Pre-feed months are
    identical across runs, so they are aggregated once; only later months are aggregated per run.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    first_run = month_number_of(FEED_START) + PUBLICATION_LAG_MONTHS
    run_months = range(first_run, first_run + runs)
    updates_df = select_valid_updates(read_table(spark, data_dir, "value_updates"))
    versions_df = checkpoint_table(
        _collect_versions_by_run(updates_df, run_months), out_dir, "value_versions"
    )
    monthly_df = point_in_time_features(spark, data_dir).join(
        versions_df, list(VALUE_KEY), "left"
    )
    examples_df = checkpoint_table(
        _build_point_in_time_rows(monthly_df, run_months, horizons),
        out_dir,
        "replay_examples",
    )

    summary = CellSummary.collect(
        examples_df, ["run", "horizon", "date"], [*_REPLAY_INPUTS, "label"]
    )
    models = {
        _encode_model_id(run, horizon): model
        for run in run_months
        for horizon in horizons
        if (model := _fit_run(summary, run, horizon))
    }
    latest_df = examples_df.where(
        F.col("run") == month_number("date") + PUBLICATION_LAG_MONTHS
    )
    latest_df = latest_df.withColumn(
        "model", _encode_model_id(F.col("run"), F.col("horizon"))
    )
    actuals_df = versions_df.select(*VALUE_KEY, F.element_at("versions", -1)[LABEL])
    forecasts_df = forecast.predict(latest_df, models, "model").join(
        actuals_df.toDF("regionid", "target_date", ACTUAL),
        ["regionid", "target_date"],
        "left",
    )
    run_date = F.add_months("date", PUBLICATION_LAG_MONTHS).alias("run_date")
    columns = [
        "horizon",
        "date",
        "target_date",
        "known_zhvi",
        PREDICTION_COLUMN,
        ACTUAL,
    ]
    replay_df = write_table(
        forecasts_df.select("regionid", run_date, *columns), f"{out_dir}/replay"
    )
    keys = ["run_date", "horizon"]
    scores_df = score(replay_df.where(F.isnotnull(ACTUAL)), keys, ACTUAL)
    write_csv(
        scores_df.select(*keys, "test_rows", "mae", "rmse"),
        f"{out_dir}/replay_scores",
        keys,
    )
    return replay_df


def _rank_growth_drivers(study: Study, horizon: int, strength: float) -> list[tuple]:
    """Return the ranked features, or an empty list if no target month precedes the holdout."""
    train_summary = study.period(before=add_months(study.split_date, -horizon))
    if not train_summary.rows:
        return []
    train_problem = study.problem(train_summary)
    holdout = study.period(since=study.split_date)
    alpha = strength * train_problem.strongest_pull
    model = train_problem.lasso(alpha)
    test_problem = study.problem(holdout) if holdout.rows else None
    baseline_rmse = test_problem.rmse(model) if test_problem else 0

    def compute_rmse_ratio(feature: str) -> float | None:
        ablated_weights = model.weights * (np.array(study.space.names) != feature)
        return (
            test_problem.rmse(replace(model, weights=ablated_weights)) / baseline_rmse
            if baseline_rmse
            else None
        )

    return [
        (name, alpha, *stats, compute_rmse_ratio(name))
        for name, *stats in rank_features(model.influence)
    ]


def _collect_versions_by_run(updates_df: DataFrame, run_months: range) -> DataFrame:
    """Collect the latest value published before each run into ``versions`` per region and month."""
    first_visible_run = F.least(
        F.greatest(month_number("published_at") + 1, F.lit(run_months.start)),
        F.lit(run_months.stop),
    )
    latest_value = F.max_by(LABEL, F.struct("published_at", "update_id")).alias(LABEL)
    feed_df = updates_df.where(F.col("date") >= FEED_START)
    by_run_df = feed_df.groupBy(*VALUE_KEY, first_visible_run.alias("run")).agg(
        latest_value
    )
    sorted_versions = F.sort_array(F.collect_list(F.struct("run", LABEL)))
    return by_run_df.groupBy(*VALUE_KEY).agg(sorted_versions.alias("versions"))


def _build_point_in_time_rows(
    monthly_df: DataFrame, run_months: range, horizons: Sequence[int]
) -> DataFrame:
    """Build one row per region, month, ``horizon`` and ``run``, dropping rows with null inputs.

    The label is null unless it was available at the time of the run.
    """
    pre_feed_versions = F.array(F.struct(F.lit(_ALL_RUNS).alias("run"), LABEL))
    versions = F.when(F.col("date") < FEED_START, pre_feed_versions).otherwise(
        F.col("versions")
    )
    lead_offsets = {f"ahead_{horizon}": ("versions", horizon) for horizon in horizons}
    history_df = with_month_offsets(
        monthly_df.withColumn("versions", versions),
        "regionid",
        year_ago=("versions", -12),
        **lead_offsets,
    )
    first_run = F.greatest(
        month_number("date") + PUBLICATION_LAG_MONTHS, F.lit(run_months.start)
    )
    eligible_runs = F.when(F.col("target_date") < FEED_START, F.lit([_ALL_RUNS])).when(
        first_run < run_months.stop, F.sequence(first_run, F.lit(run_months.stop - 1))
    )
    examples_df = forecast.expand_horizons(history_df, horizons).withColumn(
        "run", F.explode(eligible_runs)
    )
    run = F.col("run")
    is_label_available = (run == _ALL_RUNS) | (
        month_number("target_date") + PUBLICATION_LAG_MONTHS <= run
    )
    return examples_df.select(
        *VALUE_KEY,
        "run",
        "horizon",
        "target_date",
        _latest_published_value("versions").alias("known_zhvi"),
        _latest_published_value("year_ago").alias("known_year_ago"),
        *HOUSING_FEATURES,
        F.when(is_label_available, _latest_published_value(ACTUAL)).alias("label"),
    ).where(all_not_null(_REPLAY_INPUTS))


def _latest_published_value(versions_column: str) -> Column:
    published = F.filter(
        versions_column, lambda version: version["run"] <= F.col("run")
    )
    return F.try_element_at(published, F.lit(-1))[LABEL]


def _encode_model_id(run: int | Column, horizon: int | Column) -> int | Column:
    return run * 1000 + horizon


def _fit_run(summary: CellSummary, run: int, horizon: int) -> LinearModel | None:
    cells = summary.cells
    train_summary = summary.where(
        cells["run"].isin([_ALL_RUNS, run]) & (cells["horizon"] == horizon)
    )
    if not train_summary.rows:
        return None
    return LinearProblem.of(_REPLAY_FEATURE_SPACE, train_summary).ridge(
        without=["time_index"]
    )
