"""The wide table of typical home values, with one row per region and one column per month."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.io.tables import read_table
from hearthline.operators.layout import repartition_small_input
from hearthline.operators.reshape import MonthlySeries
from hearthline.sources.geography import read_states

METRO_TYPE = "msa"


def read_series(
    spark: SparkSession, data_dir: str, months: Iterable[dt.date] | None = None
) -> MonthlySeries:
    """Read the monthly values of every region. Month columns outside ``months`` are pruned."""
    series = MonthlySeries.from_wide(read_table(spark, data_dir, "home_values"), months)
    return series.with_rows(repartition_small_input(series.rows, "regionid"))


def with_division(regions: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_abbr`` and ``division``, both null unless the region's state matches exactly."""
    division_lookup = states.select("state_abbr", "division")
    return regions.join(
        division_lookup, F.col("statename") == F.col("state_abbr"), "left"
    )


def is_metro() -> Column:
    """Return a predicate matching metro areas in a known state in :func:`with_division` output."""
    return (F.col("regiontype") == METRO_TYPE) & F.col("division").isNotNull()


def filter_metros(series: MonthlySeries, states: DataFrame) -> MonthlySeries:
    """Filter the regions to metros and add their state and division."""
    return series.with_rows(with_division(series.rows, states).where(is_metro()))


def read_metros(
    spark: SparkSession, data_dir: str, months: Iterable[dt.date] | None = None
) -> MonthlySeries:
    """Read every metro with its state, division and monthly values."""
    return filter_metros(
        read_series(spark, data_dir, months), read_states(spark, data_dir)
    )


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each region's ID, type and division without scanning the month columns."""
    home_values = read_table(spark, data_dir, "home_values")
    regions = home_values.select("regionid", "regiontype", "statename")
    return with_division(regions, read_states(spark, data_dir))
