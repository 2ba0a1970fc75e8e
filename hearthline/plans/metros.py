"""Region-level panels and metrics, whose output is as large as the home-value table.

Each region's monthly series stays in a single row for as long as possible, so growth and
seasonality need no shuffle of the values, and joins move one row per region instead of per month.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.months import list_month_starts
from hearthline.functions.numbers import growth
from hearthline.io.tables import write_table
from hearthline.operators.layout import broadcast_if_small
from hearthline.operators.ranking import top_per_group
from hearthline.operators.timeline import melt_as_of
from hearthline.plans.annual import demographics_by_state
from hearthline.plans.divisions import fill_annual_columns, join_monthly_sources
from hearthline.plans.ingest import price_index_series, unemployment_series
from hearthline.schema import (
    DEMOGRAPHIC_COLUMNS,
    HOUSING_FEATURES,
    MEASURES,
    MONTHLY_MEASURES,
    STUDY_YEARS,
)
from hearthline.session import resolve_output_dir
from hearthline.sources.annuals import read_region_lines
from hearthline.sources.geography import read_states
from hearthline.sources.home_values import read_metros, read_series

# Maps each point-in-time feature to the column that holds its reference year.
_VINTAGE_COLUMNS = {
    "total_households": "households_year",
    "construction_permits": "permits_year",
    "rental_vacancy_rate": "vacancy_year",
}


def metro_base_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly metro values to the division price index and the national unemployment rate."""
    values_df = read_metros(spark, data_dir).melt("zhvi")
    panel_df = join_monthly_sources(
        values_df, *read_monthly_indicators(spark, data_dir)
    )
    return panel_df.select(
        "regionid", "date", "state_abbr", "division", *MONTHLY_MEASURES
    )


def metro_enriched_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Write the metro panel, enriched with annual metro features and state demographics.

    Annual columns are joined and forward-filled once per metro and year, then exploded to months.
    Home values are shuffled once, before the explode; the join and fill share that partitioning.
    """
    metros = read_metros(spark, data_dir, list_month_starts(years))
    hpi_df, unemployment_df = read_monthly_indicators(spark, data_dir)
    metro_features_df = _aggregate_features_by_year(
        read_region_lines(spark, data_dir, years)
    )
    demographics_df = _filter_to_study_years(
        demographics_by_state(spark, data_dir), data_dir, years
    )
    # Exclude years with no panel months so their values are not forward-filled into later years.
    panel_months_df = hpi_df.where(F.col("date").isin(metros.months))
    panel_years_df = panel_months_df.select(
        "division", F.trunc("date", "year").alias("date")
    ).distinct()

    year_bounds = (F.col("january"), F.add_months("january", 12))
    yearly_df = (
        metros.rows.repartition("regionid")
        .join(metro_features_df, "regionid", "left")
        .join(broadcast_if_small(panel_years_df), "division")
        .withColumns({"year": F.year("date"), "january": F.col("date")})
        .withColumn("values", metros.values_during(*year_bounds))
        .join(demographics_df, ["state_abbr", "division", "year"], "left")
        .withColumn("features", F.try_element_at("by_year", "year"))
        .select(
            "regionid",
            "division",
            "values",
            "date",
            "january",
            *DEMOGRAPHIC_COLUMNS,
            "features.*",
        )
    )
    filled_df = fill_annual_columns(yearly_df, "regionid").drop("date")
    monthly_df = metros.with_rows(filled_df).melt_part("values", "zhvi", *year_bounds)
    panel_df = join_monthly_sources(monthly_df, hpi_df, unemployment_df)
    path = f"{resolve_output_dir(spark, out_dir)}/metro_enriched_panel"
    return write_table(panel_df.select("regionid", "date", "division", *MEASURES), path)


def point_in_time_features(
    spark: SparkSession, data_dir: str, *, years: range = STUDY_YEARS
) -> DataFrame:
    """As-of join each metro month to the annual features published by its first day.

    This avoids look-ahead bias. Values are selected by latest reference year, then latest
    publication date, so restating an older year never overrides a newer one.
    """
    annuals_df = read_region_lines(spark, data_dir, years)
    known_from = F.date_add(F.last_day(F.date_sub("published_on", 1)), 1).alias(
        "known_from"
    )
    versioned_value = F.struct("year", "published_on", "line_id", "value")
    latest_exprs = [
        F.max(F.when(F.col("feature") == name, versioned_value)).alias(name)
        for name in HOUSING_FEATURES
    ]
    facts_df = (
        annuals_df.where("published_on IS NOT NULL")
        .groupBy("regionid", known_from)
        .agg(*latest_exprs)
    )
    monthly_df = melt_as_of(
        read_metros(spark, data_dir, list_month_starts(years)),
        "zhvi",
        facts_df,
        "regionid",
    )
    feature_exprs = [
        expr
        for name, year_column in _VINTAGE_COLUMNS.items()
        for expr in (f"{name}.value AS {name}", f"{name}.year AS {year_column}")
    ]
    return monthly_df.selectExpr("regionid", "date", "zhvi", *feature_exprs)


def home_value_growth(
    spark: SparkSession, data_dir: str, *, spans: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Compute every region's growth in home value over the last month, quarter and year."""
    lag_offsets = {f"before_{span}": -span for span in spans}
    values_df = (
        read_series(spark, data_dir).melt("zhvi", lag_offsets).where("zhvi IS NOT NULL")
    )
    growth_exprs = [
        growth("zhvi", f"before_{span}").alias(f"growth_{span}m") for span in spans
    ]
    return values_df.select("regionid", "date", "zhvi", *growth_exprs)


def top_growth_metros(
    spark: SparkSession, data_dir: str, *, years: range = STUDY_YEARS, count: int = 10
) -> DataFrame:
    """Rank the top metros in each division and year by December-to-December growth."""
    decembers = [dt.date(year, 12, 1) for year in (years[0] - 1, *years)]
    values_df = read_metros(spark, data_dir, decembers).melt("zhvi", {"before": -12})
    growth_df = values_df.where("zhvi > 0 AND before > 0").withColumns(
        {"year": F.year("date"), "growth": growth("zhvi", "before")}
    )
    top_df = top_per_group(
        growth_df, ["division", "year"], [F.desc("growth"), "regionid"], count
    )
    return top_df.select(
        "division", "year", "rank", "regionid", "regionname", "zhvi", "growth"
    )


def metro_affordability(
    spark: SparkSession, data_dir: str, *, years: range = STUDY_YEARS
) -> DataFrame:
    """Compute each metro's monthly price-to-income ratio from forward-filled state median income."""
    reported_income_df = demographics_by_state(spark, data_dir).where(
        F.isnotnull("median_income") & F.col("year").between(years[0], years[-1])
    )
    state_window = Window.partitionBy("state_abbr").orderBy("year")
    last_year = F.lead("year", default=years[-1] + 1).over(state_window) - 1
    income_df = reported_income_df.withColumn("last_year", last_year).select(
        "state_abbr",
        F.col("year").alias("income_year"),
        "median_income",
        F.explode(F.sequence("year", "last_year")).alias("year"),
    )
    values_df = (
        read_metros(spark, data_dir, list_month_starts(years))
        .melt("zhvi")
        .where("zhvi IS NOT NULL")
    )
    joined_df = values_df.withColumn("year", F.year("date")).join(
        _filter_to_study_years(income_df, data_dir, years), ["state_abbr", "year"]
    )
    ratio = F.try_divide("zhvi", "median_income").alias("price_to_income")
    return joined_df.select(
        "regionid", "date", "division", "zhvi", "income_year", "median_income", ratio
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal factor for each division and calendar month.

    The factor is the mean ratio of metro values to their centred 12-month moving average.
    """
    window_offsets = {f"near_{offset + 6}": offset for offset in range(-6, 7)}
    first, *inner, last = window_offsets
    trend_sql = f"({first} / 2 + {' + '.join(inner)} + {last} / 2) / 12"
    values_df = read_metros(spark, data_dir).melt("zhvi", window_offsets)
    valid_df = values_df.where(" AND ".join(f"{name} > 0" for name in window_offsets))
    return valid_df.groupBy("division", F.month("date").alias("month")).agg(
        F.count("*").alias("observations"),
        F.expr(f"avg(zhvi / ({trend_sql}))").alias("seasonal_factor"),
    )


def _aggregate_features_by_year(annuals_df: DataFrame) -> DataFrame:
    """Return one row per region, with a map from each study year to its mean feature values."""
    mean_exprs = [
        F.avg(F.when(F.col("feature") == name, F.col("value"))).alias(name)
        for name in HOUSING_FEATURES
    ]
    yearly_df = annuals_df.groupBy("regionid", "year").agg(
        F.struct(*mean_exprs).alias("features")
    )
    by_year = F.map_from_entries(F.collect_list(F.struct("year", "features")))
    return yearly_df.groupBy("regionid").agg(by_year.alias("by_year"))


def read_monthly_indicators(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read price indexes and unemployment rates, averaging duplicate keys to avoid join fan-out."""
    grouped_hpi = price_index_series(spark, data_dir).groupBy("division", "date")
    grouped_unemployment = unemployment_series(spark, data_dir).groupBy("date")
    return (
        grouped_hpi.agg(F.avg("hpi").alias("hpi")),
        grouped_unemployment.agg(F.avg("unemployment_rate").alias("unemployment_rate")),
    )


def _filter_to_study_years(df: DataFrame, data_dir: str, years: range) -> DataFrame:
    """Filter a state-year table to the study years to bound its size, and broadcast it if small."""
    filtered_df = df.where(F.col("year").between(years[0], years[-1]))
    return broadcast_if_small(
        filtered_df, bounded_by=read_states(df.sparkSession, data_dir)
    )
