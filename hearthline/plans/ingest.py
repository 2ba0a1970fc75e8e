"""Ingestion jobs that load raw sources as typed long-format tables and quarantine invalid data."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.io.tables import (
    read_table,
    write_rejects,
    write_and_split_rejects,
    write_table,
)
from hearthline.operators.layout import repartition_small_input
from hearthline.schema import STUDY_YEARS
from hearthline.session import resolve_output_dir
from hearthline.sources import annuals, counties, releases, sheets, surveys
from hearthline.sources.geography import read_states
from hearthline.sources.home_values import read_series, with_division
from hearthline.sources.permits import read_permit_lines


def home_values_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide home value table and write one row per region and month, including nulls."""
    series = read_series(spark, data_dir)
    series_with_division = series.with_rows(
        with_division(series.rows, read_states(spark, data_dir))
    )
    values_df = series_with_division.melt("zhvi").select(
        "regionid",
        "date",
        "sizerank",
        "regionname",
        "regiontype",
        "statename",
        "division",
        "zhvi",
    )
    return write_table(
        values_df, f"{resolve_output_dir(spark, out_dir)}/home_values_long"
    )


def value_files_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each release file using its own header and write a single long-format table.

    Files with a missing identifier column or a malformed date header are quarantined.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    files_df = read_table(spark, data_dir, "value_files").select("file_id", "csv_text")
    write_rejects(
        releases.filter_rejected_files(releases.with_header_metadata(files_df)),
        out_dir,
        "value_files",
    )
    values_df = releases.unpivot_release_values(
        releases.with_header_metadata(repartition_small_input(files_df, "file_id"))
    )
    return write_table(values_df, f"{out_dir}/value_files_long")


def price_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the price index sheet to one row per month and series, labelled by division."""
    return sheets.parse_price_indexes(read_table(spark, data_dir, "price_index_sheet"))


def unemployment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the year-by-month unemployment sheet into a monthly national series."""
    return sheets.parse_unemployment_rates(read_table(spark, data_dir, "jobless_sheet"))


def permit_sheet_rows(
    spark: SparkSession, data_dir: str, *, years: range = STUDY_YEARS
) -> DataFrame:
    """Extract annual permitted housing units from every state sheet of every workbook."""
    return read_permit_lines(spark, data_dir, years)


def survey_response_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten stored survey responses into typed area rows and quarantine invalid responses."""
    out_dir = resolve_output_dir(spark, out_dir)
    responses_df = read_table(spark, data_dir, "survey_responses")
    parsed_df = surveys.parse_responses(
        surveys.deduplicate_responses(responses_df, *surveys.TOPIC_CODES)
    )
    valid_df, rejected_df = write_and_split_rejects(
        parsed_df, f"{out_dir}/survey_response_rows"
    )
    write_rejects(
        surveys.filter_rejected_responses(rejected_df), out_dir, "survey_responses"
    )
    joined_df = surveys.filter_valid_areas(valid_df).join(
        read_states(spark, data_dir), "state_fips", "left"
    )
    return joined_df.select(
        "response_id",
        "area_no",
        "topic",
        "year",
        "area_name",
        "state_fips",
        "division",
        "total_households",
        "rental_vacancy_rate",
        "total_housing_units",
    )


def county_archive_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract all county archives into one typed table and quarantine invalid files."""
    out_dir = resolve_output_dir(spark, out_dir)
    parsed_df = counties.parse_archives(read_table(spark, data_dir, "county_archives"))
    valid_df, rejected_df = write_and_split_rejects(
        parsed_df, f"{out_dir}/county_archive_rows"
    )
    write_rejects(
        counties.filter_rejected_members(rejected_df), out_dir, "county_archives"
    )
    return counties.filter_valid_counties(valid_df)


def annual_feature_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Parse annual regional features and quarantine rows that are invalid or outside ``years``."""
    out_dir = resolve_output_dir(spark, out_dir)
    parsed_df = annuals.validate_lines(
        read_table(spark, data_dir, "region_annuals"), years
    )
    valid_df, rejected_df = write_and_split_rejects(
        parsed_df, f"{out_dir}/annual_feature_lines"
    )
    write_rejects(rejected_df.drop("year", "value"), out_dir, "region_annuals")
    return valid_df.select("line_id", "regionid", "feature", "year", "value")
