"""Readers for downloaded files. Each returns rows in the schema of one of the input tables.

A path may be a file, directory or glob. Except for the wide table, each file is read whole by one
task. IDs are hashes of the path, so they remain stable when new files arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import csv_text
from hearthline.functions.numbers import parse_number
from hearthline.functions.text import normalise_name, quoted
from hearthline.io.csv_tables import read_csv_text, cast_columns
from hearthline.io.tables import expecting, require_columns
from hearthline.operators.layout import with_columns_evaluated_once
from hearthline.operators.reshape import find_month_columns
from hearthline.schema import TABLE_SCHEMAS
from hearthline.sources import counties
from hearthline.sources.releases import explode_csv_records


def read_wide_values(spark: SparkSession, path: str, *, line_breaks: bool) -> DataFrame:
    """Read the home value CSV, with one row per region and one ``yyyy-MM-dd`` column per month."""
    raw = read_csv_text(spark, path, line_breaks=line_breaks)
    raw = raw.toDF(*map(normalise_name, raw.columns))
    require_columns(raw, TABLE_SCHEMAS["home_values"], path)
    month_columns = [
        parse_number(F.col(quoted(name))).alias(f"m_{name[-10:].replace('-', '_')}")
        for name in find_month_columns(raw.columns).values()
    ]
    return raw.select(*cast_columns(TABLE_SCHEMAS["home_values"]), *month_columns)


def read_release_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each release file as a single string, to be parsed later using its own header."""
    files = _read_whole_files(spark, path, "*.csv")
    return files.selectExpr("xxhash64(path) AS file_id", "string(content) AS csv_text")


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read spreadsheets exported as one CSV file per sheet and one directory per workbook.

    Every line becomes a row of string cells, so title rows can be skipped by row number.
    """
    lines = _read_whole_files(spark, path, "*.csv").select(
        F.xxhash64(F.regexp_extract("path", "(.*)/", 1)).alias("workbook_id"),
        F.regexp_extract("path", r"([^/]*)\.csv\z", 1).alias("sheet_name"),
        F.posexplode(csv_text.split_records(F.col("content").cast("string"))).alias(
            "at", "line"
        ),
    )
    cells = F.transform(
        csv_text.split_fields(F.col("line")),
        lambda cell: F.when(cell != "", csv_text.unquote(cell)),
    )
    row_no = F.col("at").cast("bigint") + 1
    return lines.select(
        "workbook_id", "sheet_name", row_no.alias("row_no"), cells.alias("cells")
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read survey responses saved as ``<topic>/<year>.json`` or ``<topic>/<year>-<part>.json``."""
    path_pattern = r"([^/]+)/([0-9]{4})[^/]*\z"
    files = _read_whole_files(spark, path, "[0-9][0-9][0-9][0-9]*.json")
    return files.select(
        F.xxhash64("path").alias("response_id"),
        F.regexp_extract("path", path_pattern, 1).alias("topic"),
        F.regexp_extract("path", path_pattern, 2).cast("int").alias("survey_year"),
        F.col("content").cast("string").alias("body"),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ZIP archives of county profiles. Each archive is limited to 2 GB."""
    files = _read_whole_files(spark, path, "*.zip")
    return files.selectExpr(
        "xxhash64(path) AS archive_id", "path AS file_name", "content AS zip_bytes"
    )


def read_county_files(spark: SparkSession, path: str) -> DataFrame:
    """Read extracted county profiles, resolving each measure's column code per file."""
    files = _read_whole_files(spark, path, "*.csv").where(
        F.col("path").rlike(counties.PROFILE_NAME)
    )
    contents = files.selectExpr("path AS file_name", "string(content) AS text")
    header_fields = csv_text.split_fields(csv_text.extract_first_record(F.col("text")))
    with_header = with_columns_evaluated_once(
        contents, header=F.transform(header_fields, csv_text.unquote)
    )
    resolved_codes = {
        measure: F.get(F.array_intersect(F.lit(list(codes)), "header"), 0)
        for measure, codes in counties.MEASURE_CODES.items()
    }
    records = explode_csv_records(
        with_columns_evaluated_once(with_header, **resolved_codes), "text"
    )
    required_codes = [*counties.ID_CODES, *map(F.col, resolved_codes)]
    fields = [
        csv_text.get_field_by_name(code, "header", "cells") for code in required_codes
    ]
    return records.select("file_name", *fields).toDF(*TABLE_SCHEMAS["county_rows"])


def _read_whole_files(spark: SparkSession, path: str, file_glob: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    with expecting(path):
        return reader.load(path)
