"""Exploratory analysis of a panel: summary statistics and samples small enough to plot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.months import is_date_in_years
from hearthline.functions.numbers import all_not_null
from hearthline.io.csv_tables import write_csv
from hearthline.io.tables import write_table
from hearthline.operators import statistics
from hearthline.operators.bootstrap import NUM_RESAMPLES, bootstrap_confidence_bands
from hearthline.operators.ranking import sample_per_group
from hearthline.operators.timeline import previous_value, explode_lags
from hearthline.schema import INDICATORS, LABEL, STUDY_YEARS
from hearthline.session import run_concurrently, resolve_output_dir
from hearthline.sources.panels import Panel, read_market_panel

# Predictors plotted against home value, and the columns of the correlation matrix.
PREDICTORS = ("hpi", "bachelors_pct", "permits_per_household", "unemp_lag1")
CORRELATION_COLUMNS = (
    "zhvi",
    "median_income",
    "bachelors_pct",
    "total_households",
    "construction_permits",
    "rental_vacancy_rate",
    "unemployment_rate",
)
DERIVED_COLUMNS = (
    "permits_lag1",
    "unemp_lag1",
    "permits_per_household",
    "price_to_income",
)


def explored_rows(panel: Panel, years: range = STUDY_YEARS) -> DataFrame:
    """Filter ``panel.first_rows()`` to the study years and add one-row lags and two ratios.

    The window is optimized away in queries that use neither lag column.
    """
    derived_columns = {
        "permits_lag1": previous_value("construction_permits", panel.entity),
        "unemp_lag1": previous_value("unemployment_rate", panel.entity),
        "permits_per_household": F.try_divide(
            "construction_permits", "total_households"
        ),
        "price_to_income": F.try_divide(LABEL, "median_income"),
    }
    return (
        panel.first_rows().where(is_date_in_years(years)).withColumns(derived_columns)
    )


def fit_trend_lines(df: DataFrame) -> DataFrame:
    """Fit a simple linear regression of home value on each predictor over all rows."""
    padded_df = statistics.append_null_row(df.select(LABEL, *PREDICTORS))
    points_df = padded_df.unpivot(LABEL, list(PREDICTORS), "x", "value")
    return statistics.fit_lines(points_df, ["x"], "value", LABEL).drop("correlation")


def fit_permit_trends(df: DataFrame) -> DataFrame:
    """Fit a linear regression of home value on construction permits for each division."""
    trends_df = statistics.fit_lines(df, ["division"], "construction_permits", LABEL)
    return trends_df.drop("correlation")


def aggregate_division_series(df: DataFrame) -> DataFrame:
    """Average home values and row-level price-to-income ratios by division and month."""
    return df.groupBy("division", "date").agg(
        F.count("*").alias("markets"),
        F.avg(LABEL).alias("mean_zhvi"),
        F.avg("price_to_income").alias("mean_price_to_income"),
    )


def write_report(panel: Panel, out_dir: str, years: range = STUDY_YEARS) -> DataFrame:
    """Write the ``explored_rows`` table, then four summary tables computed from the stored data."""
    keys = list(dict.fromkeys((panel.entity, "date", "division")))
    columns = dict.fromkeys(
        (*keys, *CORRELATION_COLUMNS, *PREDICTORS, *DERIVED_COLUMNS)
    )
    df = write_table(
        explored_rows(panel, years).select(*columns), f"{out_dir}/explored_rows"
    )
    summaries = [
        ("permit_trend_by_division", fit_permit_trends(df), ["division"]),
        ("value_trend_lines", fit_trend_lines(df), ["x"]),
        ("division_trend_series", aggregate_division_series(df), ["division", "date"]),
        (
            "feature_correlations",
            statistics.correlation_matrix(df, CORRELATION_COLUMNS),
            ["x", "y"],
        ),
    ]
    run_concurrently(
        df.sparkSession,
        *[
            partial(write_csv, table, f"{out_dir}/{name}", key)
            for name, table, key in summaries
        ],
    )
    return df.select(*keys, LABEL, *DERIVED_COLUMNS)


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Derive lags and ratios per market-month, and write trend, series and correlation tables."""
    return write_report(
        read_market_panel(spark, data_dir), resolve_output_dir(spark, out_dir), years
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of home value and six economic measures."""
    return statistics.correlation_matrix(
        _read_exploration_rows(spark, data_dir), CORRELATION_COLUMNS
    )


def correlations_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's correlation with home value per market."""
    # Repartition by market first: partial aggregates for eight indicators would exceed the input size.
    df = _read_exploration_rows(spark, data_dir).repartition("market_id")
    indicator_structs = ", ".join(
        f"struct('{name}' AS indicator, {name} AS value)" for name in INDICATORS
    )
    points_df = df.selectExpr("market_id", LABEL, f"inline(array({indicator_structs}))")
    return statistics.correlations(
        points_df, ["market_id", "indicator"], "value", LABEL
    )


def value_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate linear regression of home value on each column in ``PREDICTORS``."""
    return fit_trend_lines(_read_exploration_rows(spark, data_dir))


def permit_trend_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of home value on construction permits for each division."""
    return fit_permit_trends(_read_exploration_rows(spark, data_dir))


def division_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each division's monthly mean home value and mean price-to-income ratio."""
    return aggregate_division_series(_read_exploration_rows(spark, data_dir))


def regional_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly max-min gap across divisions in home value and price-to-income ratio."""
    measures = [
        F.col(f"mean_{name}").alias(name) for name in (LABEL, "price_to_income")
    ]
    series_df = division_trend_series(spark, data_dir)
    means_df = series_df.unpivot(
        ["division", "date"], measures, "measure", "mean"
    ).dropna()
    extremes_df = means_df.groupBy("date", "measure").agg(
        F.count("*").alias("divisions"),
        F.expr("min_by(division, struct(-mean, division)) AS high_division"),
        F.max("mean").alias("high"),
        F.expr("min_by(division, struct(mean, division)) AS low_division"),
        F.min("mean").alias("low"),
    )
    return extremes_df.selectExpr(
        "*", "high - low AS gap", "try_divide(high, low) AS ratio"
    )


def unemployment_lag_correlations(
    spark: SparkSession, data_dir: str, *, max_lag: int = 12
) -> DataFrame:
    """Correlate home value with lagged unemployment to find the lead time in each division."""
    lagged_df = explode_lags(
        _read_exploration_rows(spark, data_dir),
        "market_id",
        "unemployment_rate",
        max_lag,
    )
    labelled_df = lagged_df.where(F.isnotnull(LABEL))
    return statistics.correlations(
        labelled_df, ["division", "lag_months"], "lagged", LABEL
    )


def scatter_density_grid(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute a 2D histogram of home value against each of the four predictors."""
    return statistics.density_grids(
        _read_exploration_rows(spark, data_dir), PREDICTORS, LABEL, bins
    )


def stratified_scatter_sample(
    spark: SparkSession, data_dir: str, *, size: int = 500, seed: int = 42
) -> DataFrame:
    """Sample up to ``size`` rows per division for plotting home value against permits."""
    plot_columns = [LABEL, "construction_permits"]
    df = _read_exploration_rows(spark, data_dir).where(all_not_null(plot_columns))
    df = df.select("division", "market_id", "date", *plot_columns)
    counts_df = df.groupBy("division").agg(F.count("*").alias("division_rows"))
    sample_df = sample_per_group(df, ["division"], ["market_id", "date"], size, seed)
    return sample_df.join(counts_df, "division").select(
        "division", "draw_no", "division_rows", "market_id", "date", *plot_columns
    )


def bootstrap_trend_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = NUM_RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Compute 95% bootstrap confidence bands for the four home value trend lines."""
    keys = ["market_id", "date"]
    points_df = _read_exploration_rows(spark, data_dir).unpivot(
        [*keys, LABEL], list(PREDICTORS), "x", "value"
    )
    return bootstrap_confidence_bands(
        points_df, keys, "x", "value", LABEL, resamples, seed=seed
    ).drop("points")


def permit_trend_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = NUM_RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Compute 95% bootstrap confidence bands for home value regressed on permits, by division."""
    df = _read_exploration_rows(spark, data_dir)
    keys = ["market_id", "date"]
    return bootstrap_confidence_bands(
        df, keys, "division", "construction_permits", LABEL, resamples, seed=seed
    )


def _read_exploration_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return explored_rows(read_market_panel(spark, data_dir))
