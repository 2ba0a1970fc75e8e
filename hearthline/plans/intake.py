"""Ingest raw downloads into the data directory that all other jobs read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.io.csv_tables import read_csv
from hearthline.io.paths import exists
from hearthline.io.tables import create_local_dataframe, table_path, write_table
from hearthline.schema import TABLE_SCHEMAS
from hearthline.session import run_concurrently, resolve_output_dir
from hearthline.sources import files
from hearthline.sources.geography import build_standard_states

# Maps each input table to its path within the download directory and its reader function.
DOWNLOAD_SOURCES = {
    "home_values": ("home_values.csv", files.read_wide_values),
    "value_files": ("releases", files.read_release_files),
    "price_index_sheet": ("price_index.csv", files.read_sheets),
    "jobless_sheet": ("unemployment.csv", files.read_sheets),
    "permit_sheets": ("permits", files.read_sheets),
    "survey_responses": ("responses", files.read_responses),
    "county_archives": ("county_archives", files.read_archives),
    "county_rows": ("county_profiles", files.read_county_files),
    "region_annuals": (
        "region_annuals.csv",
        partial(read_csv, columns=TABLE_SCHEMAS["region_annuals"]),
    ),
    "value_updates": (
        "value_updates.csv",
        partial(read_csv, columns=TABLE_SCHEMAS["value_updates"]),
    ),
    "market_panel": (
        "market_panel.csv",
        partial(read_csv, columns=TABLE_SCHEMAS["market_panel"]),
    ),
}
INCREMENTAL_TABLES = ("home_values", "region_annuals", "value_updates", "market_panel")


def land_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    line_breaks_in: str = "",
) -> DataFrame:
    """Write the downloads in ``data_dir`` as input tables, along with the standard geography table.

    Skips sources that were not downloaded and returns the row count of each table written.
    The four incremental CSV tables are split across tasks. Use ``line_breaks_in`` to give a
    comma-separated list of those with multiline quoted fields; their files are read unsplit.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    multiline_tables = set(filter(None, line_breaks_in.split(",")))
    if not multiline_tables <= set(INCREMENTAL_TABLES):
        raise ValueError(
            f"line_breaks_in may name only {', '.join(INCREMENTAL_TABLES)}"
        )
    options = {
        name: {"line_breaks": name in multiline_tables} for name in INCREMENTAL_TABLES
    }
    tables = {
        name: reader(spark, f"{data_dir}/{relative_path}", **options.get(name, {}))
        for name, (relative_path, reader) in DOWNLOAD_SOURCES.items()
        if exists(spark, f"{data_dir}/{relative_path}")
    }
    if not tables:
        expected = ", ".join(
            relative_path for relative_path, _ in DOWNLOAD_SOURCES.values()
        )
        raise FileNotFoundError(f"{data_dir} holds none of: {expected}")
    tables["state_divisions"] = build_standard_states(spark).coalesce(1)

    def write_and_count(name: str) -> tuple[str, int]:
        return name, write_table(tables[name], table_path(out_dir, name)).count()

    row_counts = run_concurrently(
        spark, *[partial(write_and_count, name) for name in tables]
    )
    return create_local_dataframe(spark, row_counts, "table string, rows bigint")
