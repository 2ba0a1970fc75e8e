"""End-to-end division panel pipeline, from raw sources to models, with resumable stages."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hearthline.io import paths
from hearthline.io.csv_tables import read_csv
from hearthline.models import experiment
from hearthline.models.experiment import ALL_MODEL_TYPES, MODEL_NAMES
from hearthline.models.features import TRAIN_FRACTION
from hearthline.models.forest import TreeParams
from hearthline.models.linear import PREDICTION_COLUMN, RIDGE_ALPHA
from hearthline.models.study import Study
from hearthline.plans import divisions, exploration
from hearthline.schema import STUDY_YEARS
from hearthline.session import run_concurrently, resolve_output_dir
from hearthline.sources.panels import read_division_panel

# The division panel's size is bounded by the number of months, so deeper trees are affordable.
DIVISION_TREE_PARAMS = TreeParams(max_depth=12)

_HOLDOUT_SCHEMA = {"division_name": "string", "date": "date", "actual_zhvi": "double"}


def model_stored_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: Sequence[str] = ALL_MODEL_TYPES,
    train_share: float = TRAIN_FRACTION,
    alpha: float = RIDGE_ALPHA,
    max_depth: int = DIVISION_TREE_PARAMS.max_depth,
    max_bins: int = DIVISION_TREE_PARAMS.max_bins,
    histogram_mb: int = DIVISION_TREE_PARAMS.histogram_mb,
) -> DataFrame:
    """Compare models on an enriched division panel; ``data_dir`` is its CSV file or directory."""
    experiment.validate_model_types(models)
    study = Study.of(read_division_panel(spark, data_dir), train_share)
    fitted_models = experiment.fit_models(
        study, models, alpha, TreeParams(max_depth, max_bins, histogram_mb)
    )
    return experiment.write_model_reports(
        study, fitted_models, resolve_output_dir(spark, out_dir)
    )


def explore_stored_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Write the exploratory report for an enriched division panel in a CSV file or directory."""
    panel = read_division_panel(spark, data_dir)
    return exploration.write_report(panel, resolve_output_dir(spark, out_dir), years)


def division_model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
    max_depth: int = DIVISION_TREE_PARAMS.max_depth,
    max_bins: int = DIVISION_TREE_PARAMS.max_bins,
    histogram_mb: int = DIVISION_TREE_PARAMS.histogram_mb,
) -> DataFrame:
    """Build the enriched division panel from the raw sources and compare the three models on it."""
    out_dir = resolve_output_dir(spark, out_dir)
    divisions.enriched_panel(spark, data_dir, out_dir, years=years)
    tree_params = {
        "max_depth": max_depth,
        "max_bins": max_bins,
        "histogram_mb": histogram_mb,
    }
    return model_stored_panel(
        spark, f"{out_dir}/enriched_panel", out_dir, **tree_params
    )


def division_exploration_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Build the enriched division panel from the raw sources and write its exploratory report."""
    out_dir = resolve_output_dir(spark, out_dir)
    divisions.enriched_panel(spark, data_dir, out_dir, years=years)
    return explore_stored_panel(
        spark, f"{out_dir}/enriched_panel", out_dir, years=years
    )


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
    resume: bool = False,
    max_depth: int = DIVISION_TREE_PARAMS.max_depth,
    max_bins: int = DIVISION_TREE_PARAMS.max_bins,
    histogram_mb: int = DIVISION_TREE_PARAMS.histogram_mb,
) -> DataFrame:
    """Rebuild the annual tables, both division panels and the three models' holdout predictions.

    By default, every stage runs and overwrites its output. ``resume`` continues the previous run:
    a stage is skipped if its outputs were committed after that run began and after all its inputs,
    so partial or stale outputs are never reused.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    start_marker = f"{out_dir}/progress/rebuild_started"
    if not (resume and paths.exists(spark, start_marker)):
        paths.touch(spark, start_marker)

    def get_commit_times(folders: Iterable[str]) -> list[int]:
        return [
            paths.get_commit_time(spark, f"{out_dir}/{folder}") or 0
            for folder in folders
        ]

    def needs_rebuild(outputs: Iterable[str], inputs: Iterable[str] = ()) -> bool:
        latest_input_time = max(
            [
                paths.get_modification_time(spark, start_marker),
                *get_commit_times(inputs),
            ]
        )
        return not resume or min(get_commit_times(outputs)) < latest_input_time

    input_jobs = divisions.build_panel_input_jobs(spark, data_dir, out_dir, years)
    run_concurrently(
        spark, *[job for output, job in input_jobs.items() if needs_rebuild([output])]
    )
    if needs_rebuild(["enriched_panel"], input_jobs):
        divisions.enrich_stored_panel(spark, out_dir, out_dir, years=years)
    if needs_rebuild(experiment.REPORT_FOLDERS, ["enriched_panel"]):
        tree_params = {
            "max_depth": max_depth,
            "max_bins": max_bins,
            "histogram_mb": histogram_mb,
        }
        model_stored_panel(spark, f"{out_dir}/enriched_panel", out_dir, **tree_params)
    return _read_predictions_wide(spark, out_dir)


def _read_predictions_wide(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the saved predictions and join them into a table with one column per model."""

    def read_predictions(model_type: str) -> DataFrame:
        path = f"{out_dir}/{MODEL_NAMES[model_type]}_predictions"
        predictions = read_csv(
            spark,
            path,
            _HOLDOUT_SCHEMA | {PREDICTION_COLUMN: "double"},
            line_breaks=True,
        )
        return predictions.withColumnRenamed(PREDICTION_COLUMN, f"{model_type}_zhvi")

    tables = map(read_predictions, ALL_MODEL_TYPES)
    return reduce(lambda left, right: left.join(right, list(_HOLDOUT_SCHEMA)), tables)
