"""Feature preparation steps for the market panel, each exposed as its own table."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.io.tables import cached, checkpoint_table, create_local_dataframe
from hearthline.models import features
from hearthline.models.features import TRAIN_FRACTION, FeatureSpace
from hearthline.models.study import Study
from hearthline.schema import LABEL, MEASURES
from hearthline.session import resolve_output_dir, setting
from hearthline.sources.panels import read_market_panel

# Reference level used in prediction reports for rows with no division dummy set.
BASELINE_DIVISION = "East_North_Central"


def build_market_study(
    spark: SparkSession, data_dir: str, train_share: float = TRAIN_FRACTION
) -> Study:
    """Summarise the market panel and split it into training and test periods."""
    return Study.of(read_market_panel(spark, data_dir), train_share)


def build_materialised_market_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    train_share: float = TRAIN_FRACTION,
) -> Study:
    """Like :func:`build_market_study`, but checkpoint the complete rows for reuse across passes."""
    panel = read_market_panel(spark, data_dir)
    complete_df = checkpoint_table(panel.complete_rows(), out_dir, "usable_rows")
    return Study.of_rows(complete_df, panel.entity, train_share=train_share)


def subset(split_date: dt.date | None) -> Column:
    """Return the ``subset`` column: ``train`` before the split date, ``test`` otherwise."""
    return F.when(F.col("date") < split_date, "train").otherwise("test").alias("subset")


def model_ready_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the model input: complete, deduplicated rows with a time index and 0/1 dummy columns.

    The dummy columns depend on the data, so the returned DataFrame holds the names of each row's
    active dummies instead.
    """
    keys = ["market_id", "date", "division"]
    complete_df = (
        read_market_panel(spark, data_dir).complete_rows().select(*keys, *MEASURES)
    )
    path = f"{resolve_output_dir(spark, out_dir)}/model_ready_table"
    # Division names, and therefore dummy column names, may differ only by case.
    with cached(complete_df), setting(spark, "spark.sql.caseSensitive", True):
        feature_space = FeatureSpace.fit(features.collect_distinct_keys(complete_df))
        feature_space.encode(complete_df, [*keys, LABEL]).write.parquet(
            path, mode="overwrite"
        )

    def get_dummy_name(category: str) -> Column:
        names = F.lit([None, *feature_space.families[category]]).cast("array<string>")
        return F.get(names, f"{category}_no").alias(f"{category}_dummy")

    indexed_df = feature_space.indexed(
        spark.read.schema(complete_df.schema).parquet(path)
    )
    return indexed_df.select(
        *complete_df.columns,
        "time_index",
        get_dummy_name("division"),
        get_dummy_name("month"),
    )


def chronological_split(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Split the complete panel rows into earlier months for training and later ones for testing."""
    features.validate_train_fraction(train_share)
    complete_df = read_market_panel(spark, data_dir).complete_rows()
    split_date = features.split_date(
        features.collect_distinct_keys(complete_df, ["date"])["date"], train_share
    )
    split_date_column = F.lit(split_date).cast("date").alias("split_date")
    return complete_df.select(
        "market_id", "date", subset(split_date), split_date_column, "labelled"
    )


def feature_scaler(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Return the mean and scale that standardise each feature, fitted on the training rows only."""
    scaler = build_market_study(spark, data_dir, train_share).training.scaler
    names = scaler.space.names
    rows = zip(names, range(1, len(names) + 1), scaler.mean, scaler.scale, strict=True)
    return create_local_dataframe(
        spark, rows, "feature string, position int, mean double, scale double"
    )


def standardised_features(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Assemble the standardised feature vector of every labelled training and test row."""
    study = build_market_study(spark, data_dir, train_share)
    scaled_df = study.training.scaler.transform(study.labelled_rows())
    return scaled_df.select(
        "market_id", "date", subset(study.split_date), LABEL, "features"
    )


def division_dummy_decode(
    spark: SparkSession, data_dir: str, *, baseline: str = BASELINE_DIVISION
) -> DataFrame:
    """Dummy-encode the divisions, then decode the labels using only the dummy columns.

    The reference level has no dummy column to decode, so its rows are labelled ``baseline``.
    """
    panel = read_market_panel(spark, data_dir)
    complete_df = panel.complete_rows().select("market_id", "date", "division")
    levels = features.dummy_levels(
        features.collect_distinct_keys(complete_df, ["division"])["division"]
    )
    encoded_df = features.encode_dummies(complete_df, "division", levels)
    return features.decode_dummies(
        encoded_df, features.DIVISION_PREFIX, baseline, "division_name"
    )
