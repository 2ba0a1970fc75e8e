"""Home value forecasts for each market at one-month and one-quarter horizons."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.io.csv_tables import write_csv
from hearthline.io.tables import cached, create_local_dataframe, write_table
from hearthline.models import experiment
from hearthline.models.forecast import (
    ACTUAL,
    HORIZONS,
    Forecaster,
    compare_to_naive_baseline,
    naive_errors,
)
from hearthline.models.forest import HISTOGRAM_MB, MAX_BINS, MAX_DEPTH, TreeParams
from hearthline.models.linear import PREDICTION_COLUMN
from hearthline.models.metrics import score
from hearthline.schema import LABEL
from hearthline.session import run_concurrently, resolve_output_dir
from hearthline.sources.panels import read_market_panel

_COMPARISON_SCHEMA = (
    "model string, split_date date, train_rows bigint, test_rows bigint, "
    "mae double, rmse double, r2 double, naive_mae double, naive_rmse double"
)


def value_forecasts(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Forecast each market's home value from prior data only, and return forecasts with actuals."""
    holdout_df = Forecaster(read_market_panel(spark, data_dir), horizons).holdout()
    return holdout_df.select(
        "market_id",
        "date",
        "horizon",
        "target_date",
        "division",
        ACTUAL,
        PREDICTION_COLUMN,
    )


def forecast_vs_naive(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compare forecasts to the naive last-value baseline; ``relative_mae`` < 1 outperforms it."""
    holdout_df = Forecaster(read_market_panel(spark, data_dir), horizons).holdout()
    return compare_to_naive_baseline(holdout_df, ["horizon", "division"])


def future_value_outlook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Write each market's forecasts from its latest complete month, with no holdout set."""
    outlook_df = Forecaster(read_market_panel(spark, data_dir), horizons).outlook()
    columns = [
        "market_id",
        "horizon",
        "date",
        "target_date",
        "division",
        LABEL,
        PREDICTION_COLUMN,
    ]
    return write_table(
        outlook_df.select(columns),
        f"{resolve_output_dir(spark, out_dir)}/value_outlook",
    )


def forecast_model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizon: int = 1,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    histogram_mb: int = HISTOGRAM_MB,
) -> DataFrame:
    """Compare the three models at the given horizon and write their forecasts and feature rankings.

    Return an empty DataFrame if the training or test set has no forecast origins.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    study = Forecaster(read_market_panel(spark, data_dir), [horizon], out_dir).study(
        horizon
    )
    if not (study.test_count and study.period(before=study.split_date).rows):
        return create_local_dataframe(spark, [], _COMPARISON_SCHEMA)
    models = experiment.fit_models(
        study, growth=TreeParams(max_depth, max_bins, histogram_mb)
    )
    forecasts_df = study.test_rows
    for name, model in models.items():
        forecasts_df = model.predict(forecasts_df, name)
    output_columns = ["market_id", "date", "target_date", "division", ACTUAL]
    forecast_dir = f"{out_dir}/forecasts"

    def write_model_outputs(holdout_df: DataFrame, name: str) -> None:
        experiment.write_predictions(holdout_df.drop(LABEL), name, forecast_dir)
        experiment.write_ranking(spark, name, models[name], forecast_dir)

    with cached(forecasts_df.select(*output_columns, LABEL, *models)) as holdout_df:
        metrics_df = score(
            experiment.unpivot_predictions(holdout_df, models),
            ["model"],
            ACTUAL,
            *naive_errors(),
        )
        write_jobs = [partial(write_model_outputs, holdout_df, name) for name in models]
        scores, *_ = run_concurrently(
            spark, metrics_df.drop("bias").collect, *write_jobs
        )
    split_info = (study.split_date, study.training.moments.rows)
    rows = [(name, *split_info, *metrics) for name, *metrics in sorted(scores)]
    comparison_df = create_local_dataframe(spark, rows, _COMPARISON_SCHEMA)
    write_csv(comparison_df.coalesce(1), f"{forecast_dir}/model_comparison")
    return comparison_df
