"""Update metro forecasts incrementally from the feed of new, revised and withdrawn home values."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.months import list_month_starts
from hearthline.io import paths
from hearthline.io.partitioned import PartitionedTable
from hearthline.io.tables import cached, write_table
from hearthline.models import forecast
from hearthline.models.forecast import HORIZONS, Forecaster
from hearthline.models.linear import LinearModel
from hearthline.operators.layout import broadcast_if_small
from hearthline.operators.lookup import broadcast_if_fits
from hearthline.operators.ranking import first_per_key
from hearthline.operators.timeline import forward_fill
from hearthline.plans.metro_forecasts import build_metro_panel
from hearthline.plans.metros import read_monthly_indicators
from hearthline.schema import ANNUAL_COLUMNS, LABEL, MONTHLY_INDICATORS, STUDY_YEARS
from hearthline.session import resolve_output_dir
from hearthline.sources.feed import (
    VALUE_LOG_SCHEMA,
    VALUE_KEY,
    select_valid_updates,
    latest_values,
)
from hearthline.sources.home_values import is_metro, read_metros, read_regions
from hearthline.streaming.runner import run_stream, stream_table

_NUM_BUCKETS = 8
_FORECAST_SCHEMA = (
    "regionid bigint, horizon int, division string, date date, target_date date, zhvi double, "
    "predicted_zhvi double, batch bigint, bucket int"
)


def stream_metro_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_every: str = "",
) -> DataFrame:
    """Forecast from each metro's latest complete month as values are added, revised or withdrawn.

    The first run fits and saves the models; feed updates never retrain them. The first batch, even
    if empty, forecasts for every metro, and later batches only for the metros they update. An
    updated metro with no complete month left is stored as a tombstone row with a null date, which
    is excluded from the result.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    forecasts_table = PartitionedTable(
        spark, f"{out_dir}/metro_forecasts", _FORECAST_SCHEMA, "bucket"
    )
    revisions_table = PartitionedTable(
        spark, f"{out_dir}/metro_revisions", VALUE_LOG_SCHEMA, "date"
    )
    ready_marker = f"{out_dir}/progress/metro_forecasts_ready"
    if not paths.exists(spark, ready_marker):
        _save_models_and_inputs(spark, data_dir, out_dir)
        # Truncate the table so that forecasts from previous models are not merged in.
        forecasts_table.replace_all(forecasts_table.read([]))
        paths.touch(spark, ready_marker)
    models = _load_saved_models(spark, out_dir)
    inputs = spark.read.parquet(f"{out_dir}/forecast_inputs")
    metros = read_regions(spark, data_dir).where(is_metro())

    def get_latest_forecasts(df: DataFrame) -> DataFrame:
        return first_per_key(
            df, ["regionid", "horizon"], [F.desc("batch"), F.desc("date")]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = latest_values(select_valid_updates(batch))
        with cached(updates.join(metros, "regionid", "semi")) as metro_updates:
            revisions_table.compact(
                batch_id, revisions_table.touched_by(metro_updates), latest_values
            )
            revisions_table.append_batch(batch_id, metro_updates)
            updated_metros = metro_updates.select("regionid").distinct()
            metro_lookup = broadcast_if_fits(updated_metros)
            if batch_id == 0:
                batch_inputs, buckets = inputs, range(_NUM_BUCKETS)
            else:
                batch_inputs = inputs.join(metro_lookup, "regionid", "semi")
                buckets = forecasts_table.touched_by(
                    _with_batch_and_bucket(updated_metros, batch_id)
                )
            # Compaction leaves few versions per metro and month, so one shuffle by metro is not skewed.
            versions = (
                revisions_table.read()
                .repartition("regionid")
                .join(metro_lookup, "regionid", "semi")
            )
            revised_inputs = _apply_revisions(batch_inputs, latest_values(versions))
            forecasts = forecast.from_latest(revised_inputs, "regionid", models)
            tombstones = updated_metros.withColumn(
                "horizon", F.explode(F.lit(list(HORIZONS)))
            )
            changes = _with_batch_and_bucket(
                forecasts.unionByName(tombstones, allowMissingColumns=True), batch_id
            )
            forecasts_table.merge(batch_id, changes, buckets, get_latest_forecasts)

    feed = stream_table(spark, data_dir, "value_updates", files_per_batch)
    run_stream(
        feed.writeStream.foreachBatch(process_batch),
        out_dir,
        "metro_forecasts",
        poll_every,
    )
    return forecasts_table.read().where("date IS NOT NULL").drop("batch", "bucket")


def _model_path(out_dir: str, horizon: int) -> str:
    return f"{out_dir}/forecast_model_{horizon}m"


def _load_saved_models(spark: SparkSession, out_dir: str) -> dict[int, LinearModel]:
    model_paths = {horizon: _model_path(out_dir, horizon) for horizon in HORIZONS}
    committed_paths = {
        horizon: path
        for horizon, path in model_paths.items()
        if paths.get_commit_time(spark, path)
    }
    return {
        horizon: LinearModel.load(spark, path)[0]
        for horizon, path in committed_paths.items()
    }


def _save_models_and_inputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Fit and save the models, and write the unrevised inputs for the month a year after each panel row."""
    panel = build_metro_panel(spark, data_dir, out_dir)
    for horizon, model in Forecaster(panel).models().items():
        model.save(spark, _model_path(out_dir, horizon), dt.date.max)
    lagged_features = panel.rows.select(
        "regionid",
        "division",
        F.add_months("date", 12).alias("date"),
        *[F.col(name).alias(f"{name}_year_ago") for name in (LABEL, *ANNUAL_COLUMNS)],
    )
    metros = read_metros(spark, data_dir)
    home_values = metros.melt(LABEL).select(*VALUE_KEY, LABEL)
    indicators = broadcast_if_small(
        _get_latest_indicators(spark, data_dir, metros.months)
    )
    inputs = lagged_features.join(home_values, list(VALUE_KEY), "left").join(
        indicators, ["division", "date"]
    )
    write_table(inputs, f"{out_dir}/forecast_inputs")


def _get_latest_indicators(
    spark: SparkSession, data_dir: str, months: list[dt.date]
) -> DataFrame:
    """Forward-fill each division's monthly price index and unemployment rate from the given months."""
    indexes, rates = read_monthly_indicators(spark, data_dir)
    observations = indexes.where(F.col("date").isin(months)).join(rates, "date", "left")
    first_month, *_, last_month = list_month_starts(
        range(STUDY_YEARS.start + 1, STUDY_YEARS.stop + 1)
    )
    all_months = F.explode(
        F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    )
    date_spine = (
        observations.select("division").distinct().withColumn("date", all_months)
    )
    timeline = date_spine.join(observations, ["division", "date"], "full")
    return forward_fill(timeline, "division", MONTHLY_INDICATORS)


def _apply_revisions(inputs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply each revision, even if null, to its own month and to the lag feature 12 months later."""
    exploded = revisions.withColumn("months_on", F.explode(F.lit([0, 12])))
    is_same_month = F.col("months_on") == 0
    updates = exploded.groupBy(
        "regionid", F.add_months("date", "months_on").alias("date")
    ).agg(
        F.bool_or(is_same_month).alias("revised"),
        F.max(F.when(is_same_month, F.col(LABEL))).alias("value"),
        F.bool_or(~is_same_month).alias("revised_year_ago"),
        F.max(F.when(~is_same_month, F.col(LABEL))).alias("value_year_ago"),
    )
    revised_columns = {
        LABEL: F.expr(f"if(revised, value, {LABEL})"),
        f"{LABEL}_year_ago": F.expr(
            f"if(revised_year_ago, value_year_ago, {LABEL}_year_ago)"
        ),
    }
    return (
        inputs.join(updates, list(VALUE_KEY), "left")
        .withColumns(revised_columns)
        .select(inputs.columns)
    )


def _with_batch_and_bucket(df: DataFrame, batch_id: int) -> DataFrame:
    bucket = F.pmod(F.hash("regionid"), F.lit(_NUM_BUCKETS))
    return df.withColumns({"batch": F.lit(batch_id).cast("bigint"), "bucket": bucket})
