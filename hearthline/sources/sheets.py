"""Parse report sheets, stored as rows of text cells with banner rows above the header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.months import MONTH_ABBREVIATIONS, parse_month
from hearthline.functions.numbers import parse_number
from hearthline.functions.text import first_line, normalize_label
from hearthline.schema import NATION_CODE

# Number of title and note rows to skip before each sheet's header.
PRICE_INDEX_BANNER_ROWS = 3
JOBLESS_BANNER_ROWS = 11


def melt_sheet(sheet: DataFrame, id_column: str, banner_rows: int | None) -> DataFrame:
    """Unpivot a sheet to one row per numeric cell: ``stub`` (row label), ``heading`` and ``value``.

    The header is the first row after the banner. If ``banner_rows`` is ``None``, it is the first
    row that contains ``id_column``, the name of the row label column.
    """
    candidates = (
        sheet.where(F.array_contains("cells", id_column))
        if banner_rows is None
        else sheet
    )
    header_row = candidates.orderBy("row_no").offset(banner_rows or 0).first()
    header = header_row.cells if header_row else []
    if id_column not in header:
        raise ValueError(f"The sheet's header has no {id_column} column: {header}")
    data_rows = sheet.where(F.col("row_no") > header_row.row_no)
    id_index = header.index(id_column)
    headings = F.lit(header)
    cells = data_rows.selectExpr(
        f"get(cells, {id_index}) AS stub", "posexplode(cells) AS (at, cell)"
    )
    melted = cells.where(F.col("at") != id_index).select(
        "stub",
        F.get(headings, "at").alias("heading"),
        parse_number(F.col("cell")).alias("value"),
    )
    return melted.dropna()


def parse_price_indexes(
    sheet: DataFrame, banner_rows: int | None = PRICE_INDEX_BANNER_ROWS
) -> DataFrame:
    """Parse a sheet with a row per month and a column per series into (date, division, hpi).

    The division comes from the first line of each column heading, so a division with both a raw
    and an adjusted series has two rows per month.
    """
    cells = melt_sheet(sheet, "Month", banner_rows)
    series = cells.select(
        parse_month(F.col("stub")).alias("date"),
        normalize_label(first_line(F.col("heading")), NATION_CODE).alias("division"),
        F.col("value").alias("hpi"),
    )
    return series.where("date IS NOT NULL")


def parse_unemployment_rates(
    sheet: DataFrame, banner_rows: int | None = JOBLESS_BANNER_ROWS
) -> DataFrame:
    """Parse a sheet with a row per year and a column per month into (date, unemployment_rate)."""
    cells = melt_sheet(sheet, "Year", banner_rows)
    year = F.when(F.col("stub").rlike(r"\A[0-9]{4}\z"), F.col("stub").cast("int"))
    month = F.nullifzero(
        F.array_position(F.lit(list(MONTH_ABBREVIATIONS)), F.col("heading"))
    )
    rates = cells.select(
        F.make_date(year, month, F.lit(1)).alias("date"),
        F.col("value").alias("unemployment_rate"),
    )
    return rates.where("date IS NOT NULL")
