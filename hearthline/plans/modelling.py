"""Regression models of home value on same-month indicators, evaluated on a chronological holdout.

These explain the level of home values rather than forecast it; see ``forecasting`` for that.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.io.tables import create_local_dataframe, write_table
from hearthline.models import experiment
from hearthline.models.experiment import (
    ALL_MODEL_TYPES,
    LINEAR_MODEL_TYPES,
    MODEL_NAMES,
)
from hearthline.models.features import (
    TRAIN_FRACTION,
    FeatureSpace,
    collect_distinct_keys,
    split_date,
)
from hearthline.models.forest import HISTOGRAM_MB, MAX_BINS, MAX_DEPTH, TreeParams
from hearthline.models.linear import (
    PREDICTION_COLUMN,
    RIDGE_ALPHA,
    LinearModel,
    predict_by_key,
    predict_with_each_model,
)
from hearthline.models.metrics import score
from hearthline.models.per_market import predict_per_entity
from hearthline.models.study import Study
from hearthline.operators.timeline import previous_value
from hearthline.plans.preparation import (
    build_market_study,
    build_materialised_market_study,
    subset,
)
from hearthline.schema import INDICATORS, LABEL
from hearthline.session import resolve_output_dir
from hearthline.sources.panels import read_market_panel

BACKTEST_YEARS = range(2015, 2025)
_BACKTEST_SCHEMA = (
    "model string, test_year int, train_rows bigint, test_rows bigint, "
    "mae double, rmse double, r2 double"
)


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: Sequence[str] = ALL_MODEL_TYPES,
    train_share: float = TRAIN_FRACTION,
    alpha: float = RIDGE_ALPHA,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    histogram_mb: int = HISTOGRAM_MB,
) -> DataFrame:
    """Fit the models on one split, write predictions and feature rankings, and compare scores."""
    experiment.validate_model_types(models)
    study = build_materialised_market_study(spark, data_dir, out_dir, train_share)
    fitted_models = experiment.fit_models(
        study, models, alpha, TreeParams(max_depth, max_bins, histogram_mb)
    )
    return experiment.write_model_reports(
        study, fitted_models, resolve_output_dir(spark, out_dir)
    )


def linear_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the least-squares baseline and write its predictions for the holdout months."""
    return _write_holdout_predictions(
        build_market_study(spark, data_dir), "linear", out_dir
    )


def ridge_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = RIDGE_ALPHA,
) -> DataFrame:
    """Fit the ridge model and write its predictions for the holdout months."""
    return _write_holdout_predictions(
        build_market_study(spark, data_dir), "ridge", out_dir, alpha=alpha
    )


def forest_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    histogram_mb: int = HISTOGRAM_MB,
) -> DataFrame:
    """Fit the random forest and write its predictions for the holdout months."""
    study = build_materialised_market_study(spark, data_dir, out_dir)
    tree_params = TreeParams(max_depth, max_bins, histogram_mb)
    return _write_holdout_predictions(study, "forest", out_dir, growth=tree_params)


def holdout_errors_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear and ridge holdout errors by division and year."""
    study = build_market_study(spark, data_dir)
    models = experiment.fit_models(study, LINEAR_MODEL_TYPES)
    predictions_df = experiment.unpivot_predictions(
        experiment.predict_holdout(study, models), models
    )
    keys = [
        "model",
        F.col("division_name").alias("division"),
        F.year("date").alias("year"),
    ]
    return score(predictions_df, keys, "actual_zhvi")


def train_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = RIDGE_ALPHA,
) -> DataFrame:
    """Fit and save ``ridge_model``, including its category levels, time origin and scaling."""
    study = build_market_study(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/ridge_model"
    return study.training.ridge(alpha).save(spark, path, study.split_date)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str = "",
) -> DataFrame:
    """Score every complete panel row, labelled or not, with a model saved by an earlier run.

    ``model_dir`` defaults to ``ridge_model`` in the output directory.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    model, first_test_date = LinearModel.load(
        spark, model_dir or f"{out_dir}/ridge_model"
    )
    scores_df = model.predict(
        read_market_panel(spark, data_dir).complete_rows()
    ).select(
        "market_id",
        "date",
        subset(first_test_date),
        F.col(LABEL).alias("actual_zhvi"),
        PREDICTION_COLUMN,
    )
    return write_table(scores_df, f"{out_dir}/scores")


def saved_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the ridge model, then reload it to score the whole panel."""
    out_dir = resolve_output_dir(spark, out_dir)
    train_saved_model(spark, data_dir, out_dir)
    return score_with_saved_model(spark, data_dir, out_dir)


def lagged_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout with a ridge model that adds the lagged home value as a feature."""
    panel = read_market_panel(spark, data_dir)
    df = panel.first_rows().withColumn("zhvi_lag1", previous_value(LABEL, panel.entity))
    df = df.where("complete AND zhvi_lag1 IS NOT NULL")
    study = Study.of_rows(df, panel.entity, [*INDICATORS, "zhvi_lag1"])
    holdout_df = study.training.ridge().predict(study.test_rows)
    df = holdout_df.withColumnsRenamed(
        {"division": "division_name", LABEL: "actual_zhvi"}
    )
    return df.select(
        "market_id",
        "date",
        "division_name",
        "zhvi_lag1",
        "actual_zhvi",
        PREDICTION_COLUMN,
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, *, test_years: range = BACKTEST_YEARS
) -> DataFrame:
    """Backtest the linear and ridge models on each test year, training on all preceding years.

    All models are fitted in one pass over the panel and scored in a second.
    """
    study = build_market_study(spark, data_dir)
    train_summaries = {
        year: study.period(before=dt.date(year, 1, 1)) for year in test_years
    }
    problems = {
        year: study.problem(summary)
        for year, summary in train_summaries.items()
        if summary.rows
    }
    if not problems:
        return create_local_dataframe(spark, [], _BACKTEST_SCHEMA)

    test_df = study.labelled_rows(
        dt.date(min(problems), 1, 1), dt.date(max(problems) + 1, 1, 1)
    )
    test_df = test_df.withColumn("test_year", F.year("date"))
    penalties = {MODEL_NAMES["linear"]: 0.0, MODEL_NAMES["ridge"]: RIDGE_ALPHA}
    for name, alpha in penalties.items():
        models = {year: problem.ridge(alpha) for year, problem in problems.items()}
        test_df = predict_by_key(test_df, "test_year", models, name)
    predictions_df = test_df.unpivot(
        ["test_year", LABEL], list(penalties), "model", PREDICTION_COLUMN
    )
    row_counts_sql = ", ".join(
        f"{year}, {problem.moments.rows}L" for year, problem in problems.items()
    )
    train_rows = F.expr(f"map({row_counts_sql})[test_year] AS train_rows")
    scores_df = score(predictions_df, ["model", "test_year"])
    return scores_df.select(
        "model", "test_year", train_rows, "test_rows", "mae", "rmse", "r2"
    )


def ridge_alpha_search(
    spark: SparkSession, data_dir: str, *, exponents: range = range(-2, 7)
) -> DataFrame:
    """Grid-search the ridge penalty over powers of ten.

    Validation uses the last training months, not the holdout.
    """
    study = build_market_study(spark, data_dir)
    train_dates = study.period(before=study.split_date).cells["date"]
    validation_start = split_date(train_dates) or dt.date.min
    problem = study.problem(study.period(before=validation_start))
    models = {exponent: problem.ridge(10.0**exponent) for exponent in exponents}
    validation_df = study.labelled_rows(validation_start, study.split_date)
    scores = sorted(
        score(
            predict_with_each_model(validation_df, "exponent", models), ["exponent"]
        ).collect()
    )
    best = min(scores, key=lambda row: (row.rmse, -row.exponent))
    return create_local_dataframe(
        spark,
        [
            (row.exponent, 10.0**row.exponent, row.mae, row.rmse, row is best)
            for row in scores
        ],
        "exponent int, alpha double, mae double, rmse double, chosen boolean",
    )


def per_market_models(
    spark: SparkSession,
    data_dir: str,
    *,
    min_train_rows: int = 24,
    alpha: float = RIDGE_ALPHA,
) -> DataFrame:
    """Fit a separate ridge model for every market with enough history, and predict its holdout."""
    complete_df = read_market_panel(spark, data_dir).complete_rows()
    calendar = collect_distinct_keys(complete_df, ["date"])
    feature_space = FeatureSpace.fit(calendar)
    first_test_date = split_date(calendar["date"]) or dt.date.max
    labelled_df = complete_df.where("labelled")
    return predict_per_entity(
        labelled_df, "market_id", feature_space, first_test_date, min_train_rows, alpha
    )


def _write_holdout_predictions(
    study: Study, model_type: str, out_dir: str | None, **fit_kwargs: object
) -> DataFrame:
    holdout_df = experiment.predict_holdout(
        study, experiment.fit_models(study, [model_type], **fit_kwargs)
    )
    out_dir = resolve_output_dir(holdout_df.sparkSession, out_dir)
    return experiment.write_predictions(holdout_df, MODEL_NAMES[model_type], out_dir)
