"""Fit several model types on one train/test split and write a report for each."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.io.csv_tables import write_csv
from hearthline.io.tables import cached, create_local_dataframe
from hearthline.models.forest import ForestModel, TreeParams, fit_forest
from hearthline.models.linear import PREDICTION_COLUMN, RIDGE_ALPHA, LinearModel
from hearthline.models.metrics import rank_features, score
from hearthline.models.study import Study
from hearthline.session import run_concurrently

Model = LinearModel | ForestModel

# The name used for each model type in reports.
MODEL_NAMES = {
    "linear": "Linear_Regression",
    "ridge": "Ridge_Regression",
    "forest": "Random_Forest",
}
ALL_MODEL_TYPES = tuple(MODEL_NAMES)
LINEAR_MODEL_TYPES = ("linear", "ridge")
# Output folders written by a report on all models.
REPORT_FOLDERS = (
    *[f"{name}_predictions" for name in MODEL_NAMES.values()],
    *[f"{name}_coefficients" for name in MODEL_NAMES.values()],
    "model_comparison",
)
_COMPARISON_SCHEMA = (
    "model string, split_date date, train_rows bigint, test_rows bigint, "
    "mae double, rmse double, r2 double"
)


def validate_model_types(model_types: Sequence[str]) -> None:
    """Reject unknown model types before any work is done."""
    if not model_types or not set(model_types) <= MODEL_NAMES.keys():
        raise ValueError(
            f"Unknown model type in {list(model_types)}; choose from {list(ALL_MODEL_TYPES)}"
        )


def fit_models(
    study: Study,
    model_types: Sequence[str] = ALL_MODEL_TYPES,
    alpha: float = RIDGE_ALPHA,
    growth: TreeParams = TreeParams(),
) -> dict[str, Model]:
    """Fit each model type on the study's training rows and return the models by report name."""
    validate_model_types(model_types)
    fitters = {
        "linear": study.training.least_squares,
        "ridge": partial(study.training.ridge, alpha),
        "forest": partial(fit_forest, study, growth),
    }
    return {
        MODEL_NAMES[model_type]: fitters[model_type]() for model_type in model_types
    }


def predict_holdout(study: Study, models: Mapping[str, Model]) -> DataFrame:
    """Return test rows with ``division_name``, ``actual_zhvi`` and a prediction column per model."""
    df = study.test_rows
    for name, model in models.items():
        df = model.predict(df, name)
    entity_columns = [] if study.entity == "division" else [study.entity]
    return df.selectExpr(
        *entity_columns,
        "date",
        "division AS division_name",
        f"{study.label} AS actual_zhvi",
        *models,
    )


def unpivot_predictions(holdout: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Unpivot the model columns of :func:`predict_holdout` into (model, predicted_zhvi) rows."""
    id_columns = [name for name in holdout.columns if name not in models]
    return holdout.unpivot(id_columns, list(models), "model", PREDICTION_COLUMN)


def write_predictions(holdout: DataFrame, name: str, folder: str) -> DataFrame:
    """Write one model's predictions from :func:`predict_holdout` as CSV under the model's name."""
    predictions = holdout.withColumnRenamed(name, PREDICTION_COLUMN).drop(
        *MODEL_NAMES.values()
    )
    return write_csv(predictions, f"{folder}/{name}_predictions")


def write_ranking(spark: SparkSession, name: str, model: Model, folder: str) -> None:
    """Write a model's features and their weights or importances as CSV, largest magnitude first."""
    rows = [(feature, value) for feature, value, _ in rank_features(model.influence)]
    ranking = create_local_dataframe(spark, rows, "feature string, value double")
    write_csv(ranking.coalesce(1), f"{folder}/{name}_coefficients")


def write_model_reports(
    study: Study, models: Mapping[str, Model], folder: str
) -> DataFrame:
    """Write each model's predictions and feature ranking, then a comparison of their metrics.

    The test rows are scored once for all models.
    """
    spark = study.rows.sparkSession
    with cached(predict_holdout(study, models)) as holdout:
        scores, *_ = run_concurrently(
            spark,
            score(
                unpivot_predictions(holdout, models), ["model"], "actual_zhvi"
            ).collect,
            *[partial(write_predictions, holdout, name, folder) for name in models],
            *[
                partial(write_ranking, spark, name, model, folder)
                for name, model in models.items()
            ],
        )
    metrics_by_model = {row.model: (row.mae, row.rmse, row.r2) for row in scores}
    split_summary = (study.split_date, study.training.moments.rows, study.test_count)
    rows = [
        (name, *split_summary, *metrics_by_model.get(name, (None, None, None)))
        for name in models
    ]
    comparison = create_local_dataframe(spark, rows, _COMPARISON_SCHEMA)
    write_csv(comparison.coalesce(1), f"{folder}/model_comparison")
    return comparison
