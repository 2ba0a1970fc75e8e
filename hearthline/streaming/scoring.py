"""Score panel rows as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.numbers import all_not_null
from hearthline.io.paths import get_commit_time
from hearthline.models.linear import PREDICTION_COLUMN, LinearModel
from hearthline.plans.modelling import train_saved_model
from hearthline.schema import INDICATORS, LABEL
from hearthline.session import resolve_output_dir
from hearthline.sources.panels import market_panel
from hearthline.streaming.runner import run_stream, stream_table


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_every: str = "",
) -> DataFrame:
    """Score each complete panel row on or after the split date once, using the saved ridge model.

    The model is trained only if none exists in ``out_dir``, so a resumed stream reuses its model.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if not get_commit_time(spark, f"{out_dir}/ridge_model"):
        train_saved_model(spark, data_dir, out_dir)
    model, first_test_date = LinearModel.load(spark, f"{out_dir}/ridge_model")

    panel_rows = market_panel(
        stream_table(spark, data_dir, "market_panel", files_per_batch)
    ).rows
    test_rows = panel_rows.where(
        (F.col("date") >= first_test_date) & all_not_null(INDICATORS)
    )
    scores = model.predict(test_rows).select(
        "row_id",
        "market_id",
        "date",
        F.col(LABEL).alias("actual_zhvi"),
        PREDICTION_COLUMN,
    )
    path = f"{out_dir}/streamed_scores"
    writer = scores.writeStream.format("parquet").option("path", path)
    run_stream(writer, out_dir, "streamed_scores", poll_every)
    return spark.read.schema(scores.schema).parquet(path)
