"""Parse monthly release files: wide-format CSVs whose headers and month columns vary by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions import csv_text
from hearthline.functions.months import parse_month
from hearthline.functions.numbers import parse_number
from hearthline.functions.text import missing_columns_reason, normalise_header
from hearthline.operators.layout import with_columns_evaluated_once

ID_COLUMNS = ("regionid", "regionname", "regiontype", "statename")


def with_header_metadata(files: DataFrame) -> DataFrame:
    """Add each file's normalised ``header``, its ``months`` and a rejection ``reason`` if invalid."""

    def parse_month_header(name: Column, index: Column) -> Column:
        month_struct = F.struct(index.alias("at"), parse_month(name).alias("date"))
        return F.when(name.rlike(r"\A[0-9]{4}"), month_struct)

    raw_header = csv_text.split_fields(csv_text.extract_first_record(F.col("csv_text")))
    column_names = F.transform(
        raw_header, lambda cell: normalise_header(csv_text.unquote(cell))
    )
    with_header = with_columns_evaluated_once(files, header=column_names)
    with_months = with_columns_evaluated_once(
        with_header, months=F.array_compact(F.transform("header", parse_month_header))
    )
    has_invalid_date = F.exists("months", lambda month: month["date"].isNull())
    reason = F.coalesce(
        missing_columns_reason(F.lit(list(ID_COLUMNS)), F.col("header")),
        F.when(has_invalid_date, "invalid_date_header"),
    )
    return with_months.withColumn("reason", reason)


def unpivot_release_values(files: DataFrame) -> DataFrame:
    """Unpivot the valid files from :func:`with_header_metadata` to one row per record and month column."""
    records = explode_csv_records(files.where("reason IS NULL"), "csv_text")
    id_fields = [
        csv_text.get_field_by_name(name, "header", "cells").alias(name)
        for name in ID_COLUMNS
    ]
    unpivoted = records.select("file_id", *id_fields, "cells", "months").select(
        "*", F.inline("months")
    )
    value = parse_number(csv_text.unquote(F.get("cells", "at")))
    return unpivoted.select("file_id", *ID_COLUMNS, "date", value.alias("zhvi"))


def filter_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files rejected by :func:`with_header_metadata`. Only their headers are parsed."""
    return files.where("reason IS NOT NULL").select("file_id", "header", "reason")


def explode_csv_records(files: DataFrame, text_column: str) -> DataFrame:
    """Explode a CSV text column into one row of ``cells`` per non-empty record, skipping the header."""
    lines = F.array_remove(csv_text.split_records(F.col(text_column)), "")
    records = files.select("*", F.posexplode(lines).alias("record_no", "record")).drop(
        text_column
    )
    parsed = with_columns_evaluated_once(
        records.where("record_no > 0"), cells=csv_text.split_fields(F.col("record"))
    )
    return parsed.drop("record_no", "record")
