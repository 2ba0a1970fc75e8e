"""Parsing and validation of annual feature tables, whose years and values arrive as strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.numbers import parse_number
from hearthline.io.csv_tables import read_csv
from hearthline.io.tables import read_table
from hearthline.operators.layout import (
    repartition_unless_skewed,
    with_columns_evaluated_once,
)
from hearthline.schema import HOUSING_FEATURES, STUDY_YEARS


def validate_lines(lines: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Parse ``year`` and ``value`` in regional feature lines and set ``reason`` on invalid ones."""
    key_error = F.when(F.col("regionid").isNull(), "missing_region").when(
        ~F.col("feature").isin(*HOUSING_FEATURES), "unknown_feature"
    )
    return _cast_and_validate(lines, key_error, years)


def filter_valid_lines(lines: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Return the lines that pass :func:`validate_lines`."""
    valid_lines = validate_lines(lines, years).where("reason IS NULL")
    return valid_lines.drop("year_text", "value_text", "reason")


def read_region_lines(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Read the valid lines of all regions, repartitioned by region unless the key is skewed."""
    lines = read_table(spark, data_dir, "region_annuals").where("regionid IS NOT NULL")
    return filter_valid_lines(repartition_unless_skewed(lines, "regionid"), years)


def read_annual_csv(
    spark: SparkSession, path: str, measure: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Read (division, year, measure) from CSV, keeping complete rows within the study years."""
    schema = dict.fromkeys(("division", "year", measure), "string")
    raw = read_csv(spark, path, schema, line_breaks=True)
    lines = raw.toDF("division", "year_text", "value_text")
    validated = _cast_and_validate(
        lines, F.when(F.col("division").isNull(), "missing_division"), years
    )
    return validated.where("reason IS NULL").select(
        "division", "year", F.col("value").alias(measure)
    )


def _cast_and_validate(lines: DataFrame, key_error: Column, years: range) -> DataFrame:
    parsed = with_columns_evaluated_once(
        lines,
        year=parse_number(F.col("year_text")).try_cast("int"),
        value=parse_number(F.col("value_text")),
    )
    numeric_error = (
        F.when(F.col("year").isNull(), "unreadable_year")
        .when(~F.col("year").between(years[0], years[-1]), "outside_study_years")
        .when(F.col("value").isNull(), "unreadable_value")
    )
    return parsed.withColumn("reason", F.coalesce(key_error, numeric_error))
