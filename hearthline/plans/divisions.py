"""Monthly division-level panel: base measures enriched with annual features."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.months import is_date_in_years, list_month_starts
from hearthline.functions.numbers import all_not_null
from hearthline.io.csv_tables import read_csv, write_csv
from hearthline.io.paths import require_committed
from hearthline.operators.layout import broadcast_if_small
from hearthline.operators.reshape import MonthlySeries
from hearthline.operators.timeline import (
    join_annual_tables,
    average_duplicates,
    forward_fill,
)
from hearthline.plans import annual
from hearthline.plans.ingest import price_index_series, unemployment_series
from hearthline.schema import (
    ANNUAL_COLUMNS,
    BASE_PANEL_SCHEMA,
    ENRICHED_PANEL_SCHEMA,
    HOUSING_FEATURES,
    MONTHLY_MEASURES,
    NATION_CODE,
    NATION_NAME,
    STUDY_YEARS,
)
from hearthline.session import run_concurrently, resolve_output_dir
from hearthline.sources.annuals import read_annual_csv
from hearthline.sources.geography import read_states
from hearthline.sources.home_values import (
    is_metro,
    read_metros,
    read_series,
    with_division,
)

PANEL_KEY = ("division", "date")


def aggregate_division_values(series: MonthlySeries, states_df: DataFrame) -> DataFrame:
    """Compute the metro count, non-null value count and mean ``zhvi`` per division and month.

    Each published national series is included in the same scan as division ``USA``, with its
    region ID in ``national_id``. Its values are passed through, not derived from the metros.
    """
    metro_key = F.struct("division", F.lit(None).cast("bigint").alias("national_id"))
    national_key = F.struct(
        F.lit(NATION_CODE).alias("division"), F.col("regionid").alias("national_id")
    )
    is_national = F.col("regionname") == NATION_NAME
    group_keys = F.array(
        F.when(is_metro(), metro_key), F.when(is_national, national_key)
    )
    keyed_df = with_division(series.rows, states_df).select(
        "series", F.inline(group_keys)
    )
    values_df = series.with_rows(keyed_df.where("division IS NOT NULL")).melt("zhvi")
    return values_df.groupBy("division", "national_id", "date").agg(
        F.count("*").alias("metros"),
        F.count("zhvi").alias("reporting"),
        F.avg("zhvi").alias("zhvi"),
    )


def join_monthly_sources(
    values_df: DataFrame, hpi_df: DataFrame, unemployment_df: DataFrame
) -> DataFrame:
    """Join home values to price indexes on division and month, then left join unemployment."""
    joined_df = values_df.join(broadcast_if_small(hpi_df), list(PANEL_KEY))
    return joined_df.join(broadcast_if_small(unemployment_df), "date", "left")


def fill_annual_columns(panel_df: DataFrame, entity_col: str) -> DataFrame:
    """Forward-fill the six annual columns, then drop rows where any is still null."""
    return forward_fill(panel_df, entity_col, ANNUAL_COLUMNS).where(
        all_not_null(ANNUAL_COLUMNS)
    )


def enrich_base_panel(
    base_df: DataFrame, annual_tables: Sequence[DataFrame], years: range = STUDY_YEARS
) -> DataFrame:
    """Filter to the study years, deduplicate by averaging, and join and fill annual features."""
    monthly_df = average_duplicates(
        base_df.where(is_date_in_years(years)), PANEL_KEY, MONTHLY_MEASURES
    )
    joined_df = join_annual_tables(monthly_df, "division", annual_tables)
    return fill_annual_columns(joined_df, "division").select(*ENRICHED_PANEL_SCHEMA)


def base_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monthly panel of mean home value, price index and unemployment by division.

    A division with two index series has two rows per month; the enriched panel averages them.
    """
    panel_df = join_monthly_sources(
        aggregate_division_values(
            read_series(spark, data_dir), read_states(spark, data_dir)
        ),
        price_index_series(spark, data_dir),
        unemployment_series(spark, data_dir),
    )
    path = f"{resolve_output_dir(spark, out_dir)}/base_panel"
    return write_csv(panel_df.select(*BASE_PANEL_SCHEMA), path, PANEL_KEY)


def build_panel_input_jobs(
    spark: SparkSession, data_dir: str, out_dir: str, years: range
) -> dict[str, Callable[[], DataFrame]]:
    """Return the enriched panel's independent upstream jobs, keyed by output directory name."""
    job_args = (spark, data_dir, out_dir)
    return {
        "base_panel": partial(base_panel, *job_args),
        "construction_permits": partial(
            annual.permits_by_division, *job_args, years=years
        ),
        "total_households": partial(
            annual.households_by_division, *job_args, years=years
        ),
        "rental_vacancy_rate": partial(
            annual.vacancy_by_division, *job_args, years=years
        ),
        "demographics": partial(annual.demographics_by_division, *job_args),
    }


def enrich_stored_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Write the enriched panel from the base panel and annual tables stored in ``data_dir``."""

    def get_committed_path(name: str) -> str:
        return require_committed(spark, f"{data_dir}/{name}")

    base_df, *annual_tables = run_concurrently(
        spark,
        partial(
            read_csv,
            spark,
            get_committed_path("base_panel"),
            BASE_PANEL_SCHEMA,
            line_breaks=True,
        ),
        partial(spark.read.parquet, get_committed_path("demographics")),
        *[
            partial(read_annual_csv, spark, get_committed_path(name), name, years)
            for name in HOUSING_FEATURES
        ],
    )
    path = f"{resolve_output_dir(spark, out_dir)}/enriched_panel"
    return write_csv(enrich_base_panel(base_df, annual_tables, years), path, PANEL_KEY)


def enriched_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Build the eleven-column division panel used as model input from the raw sources."""
    out_dir = resolve_output_dir(spark, out_dir)
    run_concurrently(
        spark, *build_panel_input_jobs(spark, data_dir, out_dir, years).values()
    )
    return enrich_stored_panel(spark, out_dir, out_dir, years=years)


def division_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each division's mean metro home value with the published national series."""
    values_df = aggregate_division_values(
        read_series(spark, data_dir), read_states(spark, data_dir)
    )
    aggregated_df = values_df.groupBy(
        "division", "date", F.isnotnull("national_id").alias("national")
    ).agg(
        F.sum("metros").alias("metros"),
        F.sum("reporting").alias("reporting"),
        F.avg("zhvi").alias("zhvi"),
    )
    national_zhvi = F.max(F.when(F.col("national"), F.col("zhvi"))).over(
        Window.partitionBy("date")
    )
    comparison_df = (
        aggregated_df.withColumn("national_zhvi", national_zhvi)
        .where("NOT national")
        .drop("national")
    )
    return comparison_df.withColumn("ratio", F.try_divide("zhvi", "national_zhvi"))


def division_affordability(
    spark: SparkSession, data_dir: str, *, years: range = STUDY_YEARS
) -> DataFrame:
    """Compute the ratio of mean metro home value to annual income per division and month.

    Income is the population-weighted mean over the division's counties, forward-filled for years
    without a county profile. Months before a division's first income observation are dropped.
    """
    values_df = read_metros(spark, data_dir, list_month_starts(years)).melt("zhvi")
    means_df = values_df.groupBy(*PANEL_KEY).agg(F.avg("zhvi").alias("zhvi"))
    demographics_df = annual.aggregate_county_demographics(
        spark, data_dir, ["division", "year"]
    )
    income_df = demographics_df.select("division", "year", "median_income")
    joined_df = join_annual_tables(means_df, "division", [income_df])
    filled_df = forward_fill(joined_df, "division", ["median_income"])
    ratio = F.try_divide("zhvi", "median_income")
    return filled_df.where("median_income IS NOT NULL").withColumn(
        "price_to_income", ratio
    )
