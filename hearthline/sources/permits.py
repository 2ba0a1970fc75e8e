"""Parse building permit workbooks, which have one headerless sheet per state and one row per year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.numbers import parse_number
from hearthline.io.tables import read_table
from hearthline.operators.layout import with_columns_evaluated_once
from hearthline.schema import STUDY_YEARS
from hearthline.sources.geography import read_states

# Zero-based cell indexes within a row.
YEAR_CELL_INDEX = 1
UNITS_CELL_INDEX = 3


def parse_permit_lines(
    sheets: DataFrame, states: DataFrame, years: range = STUDY_YEARS
) -> DataFrame:
    """Parse the state sheet rows that contain a study year and a housing unit count.

    Titles and footnotes are filtered out because they are not numeric. Raises ``ValueError`` if no
    sheet name matches a state, which indicates the wrong type of workbook.
    """
    state_rows = sheets.join(states, F.col("sheet_name") == F.col("state_abbr"))
    if state_rows.isEmpty():
        raise ValueError("No sheet of the permit workbooks is named for a state")
    parsed = with_columns_evaluated_once(
        state_rows,
        year=parse_number(F.get("cells", YEAR_CELL_INDEX)),
        construction_permits=parse_number(F.get("cells", UNITS_CELL_INDEX)),
    )
    is_valid = (
        F.col("year").between(years[0], years[-1])
        & F.col("construction_permits").isNotNull()
    )
    return parsed.where(is_valid).select(
        "workbook_id",
        "state_abbr",
        "row_no",
        "division",
        F.col("year").try_cast("int").alias("year"),
        "construction_permits",
    )


def read_permit_lines(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Read all stored workbooks and parse them with :func:`parse_permit_lines`."""
    sheets = read_table(spark, data_dir, "permit_sheets")
    return parse_permit_lines(sheets, read_states(spark, data_dir), years)
