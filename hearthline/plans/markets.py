"""Market panel maintenance: deduplication, gap detection, forward fill, previews and CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.months import is_date_in_years
from hearthline.functions.numbers import count_nulls
from hearthline.io.csv_tables import read_csv, write_csv
from hearthline.operators.layout import repartition_small_input
from hearthline.operators.ranking import top_and_bottom_n
from hearthline.operators.timeline import (
    find_calendar_gaps,
    average_duplicates,
    forward_fill,
)
from hearthline.schema import (
    ANNUAL_COLUMNS,
    MEASURES,
    MONTHLY_MEASURES,
    STUDY_YEARS,
    TABLE_SCHEMAS,
)
from hearthline.session import resolve_output_dir
from hearthline.sources.panels import Panel, market_panel, read_market_panel


def panel_duplicate_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate panel keys by averaging their monthly measures, and flag conflicting values."""
    panel_df = read_market_panel(spark, data_dir).rows
    return average_duplicates(
        panel_df, ["market_id", "division", "date"], MONTHLY_MEASURES
    )


def panel_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each market's monthly series, where a one-row lag is not a one-month lag."""
    return find_calendar_gaps(read_market_panel(spark, data_dir).by_entity, "market_id")


def panel_forward_fill(
    spark: SparkSession, data_dir: str, *, years: range = STUDY_YEARS
) -> DataFrame:
    """Forward-fill the annual columns within each market and drop rows where any is still null."""
    filled_df = _forward_fill_with_counts(
        read_market_panel(spark, data_dir), years, max_months=None
    )
    return filled_df.where("open_cells = 0").drop("open_cells")


def panel_limited_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    years: range = STUDY_YEARS,
    max_months: int = 12,
) -> DataFrame:
    """Forward-fill annual columns for at most ``max_months``, so stale values surface as nulls."""
    return _forward_fill_with_counts(
        read_market_panel(spark, data_dir), years, max_months
    )


def panel_head_tail(
    spark: SparkSession, data_dir: str, *, count: int = 12
) -> DataFrame:
    """Preview the first and last rows of the panel, ordered by division, month and market."""
    panel_df = read_market_panel(spark, data_dir).rows
    preview_df = panel_df.selectExpr(
        "row_id", "division", "date AS obs_date", "market_id", "zhvi"
    )
    return top_and_bottom_n(
        preview_df, ["division", "obs_date", "market_id", "row_id"], count
    )


def panel_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the panel as CSV and read it back with the model job's column validation."""
    path = f"{resolve_output_dir(spark, out_dir)}/market_panel_csv"
    panel_df = read_market_panel(spark, data_dir).rows.withColumnRenamed(
        "date", "obs_date"
    )
    write_csv(repartition_small_input(panel_df, "row_id"), path)
    return read_csv(spark, path, TABLE_SCHEMAS["market_panel"], line_breaks=True)


def profile_panel_files(
    spark: SparkSession, data_dir: str, *, quoted_line_breaks: bool = False
) -> DataFrame:
    """Profile each measure by year for the market panel CSV files in ``data_dir``.

    Column order and null markers may vary between files. Large files are split across tasks
    unless ``quoted_line_breaks`` is set to allow multiline fields.
    """
    raw_df = read_csv(
        spark,
        str(data_dir),
        TABLE_SCHEMAS["market_panel"],
        line_breaks=quoted_line_breaks,
    )
    profile_sql = ", ".join(
        f"struct('{name}' AS measure, count(*) AS panel_rows, count_if({name} IS NULL) AS missing, "
        f"min({name}) AS minimum, max({name}) AS maximum, avg({name}) AS mean)"
        for name in MEASURES
    )
    by_year = market_panel(raw_df).rows.groupBy(F.year("date").alias("year"))
    return by_year.agg(F.expr(f"array({profile_sql}) AS measures")).select(
        "year", F.inline("measures")
    )


def _forward_fill_with_counts(
    panel: Panel, years: range, max_months: int | None
) -> DataFrame:
    null_count = count_nulls(ANNUAL_COLUMNS)
    df = (
        panel.first_rows()
        .where(is_date_in_years(years))
        .withColumn("missing_before", null_count)
    )
    return forward_fill(df, panel.entity, ANNUAL_COLUMNS, max_months).select(
        panel.entity,
        "date",
        *ANNUAL_COLUMNS,
        (F.col("missing_before") - null_count).alias("filled_cells"),
        null_count.alias("open_cells"),
    )
