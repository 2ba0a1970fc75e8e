"""Distribution statistics for large groups: quantiles, weighted medians and distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.io.tables import read_table, write_table
from hearthline.operators.statistics import weighted_median
from hearthline.session import resolve_output_dir
from hearthline.sources import counties
from hearthline.sources.feed import select_valid_updates
from hearthline.sources.geography import read_states
from hearthline.sources.home_values import read_metros

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 registers give a HyperLogLog sketch of a few kilobytes with a standard error of 0.8%.
SKETCH_PRECISION = 14


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of metro values in each division and month."""
    values = read_metros(spark, data_dir).melt("zhvi").where("zhvi IS NOT NULL")
    quantiles = values.groupBy("division", "date").agg(
        F.count("*").alias("reporting"),
        F.percentile_approx("zhvi", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("found"),
    )
    return quantiles.selectExpr(
        "division",
        "date",
        "reporting",
        "found[0] AS p10",
        "found[1] AS p50",
        "found[2] AS p90",
    )


def approx_region_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct regions in the feed per month, per year and overall.

    One HyperLogLog sketch is stored per month. Annual and overall estimates are unions of those
    sketches, so the feed is read only once.
    """
    updates = select_valid_updates(read_table(spark, data_dir, "value_updates")).where(
        "zhvi IS NOT NULL"
    )
    monthly_sketches = updates.groupBy("date").agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg("regionid", SKETCH_PRECISION).alias("sketch"),
    )
    path = f"{resolve_output_dir(spark, out_dir)}/region_sketches"
    return coverage_from_sketches(write_table(monthly_sketches, path))


def coverage_from_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into monthly, annual and overall distinct count estimates."""
    periods = monthly_sketches.withColumn(
        "day", F.col("date").cast("string")
    ).selectExpr(
        "stack(3, 'month', left(day, 7), 'year', left(day, 4), 'all', 'all') AS (level, period)",
        "deliveries",
        "sketch",
    )
    return periods.groupBy("level", "period").agg(
        F.sum("deliveries").alias("deliveries"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("regions"),
    )


def approx_weighted_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted median and mean of county incomes per division and year."""
    county_rows = counties.read_unpacked_counties(spark, data_dir)
    valid_rows = counties.with_state_name(
        county_rows.where("median_income IS NOT NULL AND population > 0")
    )
    joined = valid_rows.join(read_states(spark, data_dir), "state_name")
    return weighted_median(
        joined, ["division", "year"], "median_income", "population"
    ).selectExpr(
        "division",
        "year",
        "weight AS population",
        "mean AS mean_income",
        "median AS median_income",
    )
