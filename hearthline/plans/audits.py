"""Audits of the data silently dropped during ingestion and model preparation."""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.months import month_number_of, months_since
from hearthline.functions.numbers import NUMBER_PATTERN
from hearthline.functions.text import last_piece, strip
from hearthline.io.tables import checkpoint_table, read_table, create_local_dataframe
from hearthline.models.features import TRAIN_FRACTION, collect_distinct_keys, split_date
from hearthline.operators.layout import repartition_unless_skewed
from hearthline.operators.moments import collect_cells
from hearthline.plans.preparation import subset
from hearthline.schema import INDICATORS, LABEL
from hearthline.sources import counties, surveys
from hearthline.sources.geography import read_states
from hearthline.sources.home_values import METRO_TYPE
from hearthline.sources.panels import read_market_panel
from hearthline.sources.permits import read_permit_lines

_EXTRAPOLATION_SCHEMA = (
    "division string, variable string, train_min double, train_max double, "
    "test_rows bigint, below bigint, above bigint, outside_share double"
)


def archive_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive member and its column codes to detect schema drift before loading."""
    archives = read_table(spark, data_dir, "county_archives")
    return counties.extract_archive_members(archives, with_lines=False).drop("lines")


def permit_undercount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the permits lost when equal counts from different states are treated as duplicates."""
    permits = read_permit_lines(spark, data_dir).withColumnRenamed(
        "construction_permits", "units"
    )
    counts = permits.groupBy("year", "division", "units").agg(
        F.count("*").alias("lines"), F.count_distinct("state_abbr").alias("states")
    )
    return counts.groupBy("year", "division").agg(
        F.expr("sum(units * lines) AS all_permits"),
        F.expr("sum(units * states) AS state_distinct_permits"),
        F.expr("sum(units) AS division_distinct_permits"),
        F.expr("sum(units * (states - 1)) AS lost_permits"),
    )


def unmapped_geography_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped from each source because the state code or name has no division."""
    states = read_states(spark, data_dir)

    def count_unmapped(
        source: str, df: DataFrame, code: Column, join_key: str
    ) -> DataFrame:
        counts = df.groupBy(code.alias("code")).agg(F.count("*").alias("lost_rows"))
        unmatched = counts.join(states, F.col("code") == F.col(join_key), "left_anti")
        return unmatched.select(F.lit(source).alias("source"), "code", "lost_rows")

    metros = read_table(spark, data_dir, "home_values").where(
        F.col("regiontype") == METRO_TYPE
    )
    sheets = read_table(spark, data_dir, "permit_sheets")
    county_rows = counties.drop_label_rows(read_table(spark, data_dir, "county_rows"))
    responses = read_table(spark, data_dir, "survey_responses")
    deduplicated = surveys.deduplicate_responses(responses, *surveys.TOPIC_CODES)
    areas = surveys.filter_valid_areas(surveys.parse_responses(deduplicated))
    reports = [
        count_unmapped("home_values", metros, F.col("statename"), "state_abbr"),
        count_unmapped("permit_sheets", sheets, F.col("sheet_name"), "state_abbr"),
        count_unmapped(
            "county_rows", county_rows, last_piece(F.col("geo_name")), "state_name"
        ),
        count_unmapped("survey_responses", areas, F.col("state_fips"), "state_fips"),
    ]
    return reduce(DataFrame.unionByName, reports)


def numeric_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which text patterns are coerced to null by numeric parsing, and how often."""

    def unpivot_cells(df: DataFrame, *columns: str) -> DataFrame:
        return df.unpivot([], list(columns), "column_name", "text")

    county_rows = counties.drop_label_rows(read_table(spark, data_dir, "county_rows"))
    cells = unpivot_cells(
        county_rows, "population_text", "bachelors_text", "income_text"
    ).unionByName(
        unpivot_cells(
            read_table(spark, data_dir, "region_annuals"), "year_text", "value_text"
        )
    )
    # Most cells are numeric, so match those first and skip normalization; their pattern is null.
    text = F.coalesce("text", F.lit(""))
    pattern = F.when(
        ~text.rlike(NUMBER_PATTERN), F.regexp_replace(strip(text), "[0-9]+", "9")
    )
    counts = cells.groupBy("column_name", pattern.alias("shape")).agg(
        F.count("*").alias("cells")
    )
    # Safe to broadcast: one row for each of the five columns.
    totals = F.broadcast(
        counts.groupBy("column_name").agg(F.sum("cells").alias("total"))
    )
    return counts.join(totals, "column_name").selectExpr(
        "column_name",
        "if(shape IS NULL, 'number', if(shape = '', 'missing', 'rejected')) AS outcome",
        "coalesce(shape, '') AS pattern",
        "cells",
        "cells / total AS share",
    )


def model_row_attrition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Count panel rows by outcome: train, test, or the reason they were dropped."""
    drop_reasons = [
        F.when(F.isnull(name), f"missing_{name}") for name in (*INDICATORS, LABEL)
    ]
    panel = read_market_panel(spark, data_dir).rows.withColumn(
        "gap", F.coalesce(*drop_reasons)
    )
    # Aggregate duplicates first, so each window partition has at most one row per division.
    keys = ["market_id", "date"]
    key_counts = (
        repartition_unless_skewed(panel, "market_id")
        .groupBy(*keys, "division")
        .agg(
            F.count("*").alias("copies"),
            F.min("row_id").alias("first_id"),
            F.min_by("gap", "row_id").alias("gap"),
        )
    )
    is_first = F.col("first_id") == F.min("first_id").over(Window.partitionBy(*keys))
    panel_keys = checkpoint_table(
        key_counts.withColumn("firsts", is_first.cast("bigint")), out_dir, "panel_keys"
    )

    complete = panel_keys.where(f"firsts = 1 AND nvl(gap = 'missing_{LABEL}', true)")
    first_test_date = split_date(
        collect_distinct_keys(complete, ["date"])["date"], train_share
    )
    outcomes = panel_keys.withColumn(
        "first_fate", F.coalesce("gap", subset(first_test_date))
    ).selectExpr(
        "division",
        "year(date) AS year",
        "market_id",
        "stack(2, first_fate, firsts, 'repeated_key', copies - firsts) AS (fate, rows)",
    )
    grouped = outcomes.where("rows > 0").groupBy("division", "year", "fate")
    return grouped.agg(
        F.sum("rows").alias("panel_rows"),
        F.count_distinct("market_id").alias("markets"),
    )


def extrapolation_report(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Measure the holdout share outside the training range, where tree models cannot extrapolate.

    Only monthly minima and maxima are collected, so this scales to any number of divisions.
    """
    panel = read_market_panel(spark, data_dir).complete_rows()
    measures = (*INDICATORS, LABEL)
    min_max_exprs = [
        F.expr(f"{agg_func}({name}) FILTER (WHERE labelled) AS {agg_func}_{name}")
        for name in measures
        for agg_func in ("min", "max")
    ]
    monthly_ranges = collect_cells(
        panel.groupBy("date").agg(*min_max_exprs), ["date"]
    ).to_pandas()
    first_test_date = split_date(monthly_ranges["date"], train_share) or dt.date.min
    train = monthly_ranges[monthly_ranges["date"] < first_test_date].dropna()
    if train.empty:
        return create_local_dataframe(spark, [], _EXTRAPOLATION_SCHEMA)
    origin = monthly_ranges["date"].min()
    time_index = train["date"].map(month_number_of) - month_number_of(origin)
    ranges = {
        name: (train[f"min_{name}"].min(), train[f"max_{name}"].max())
        for name in measures
    }
    ranges["time_index"] = (time_index.min(), time_index.max())
    variable_structs = ", ".join(
        f"struct('{name}' AS variable, {low}D AS train_min, {high}D AS train_max, "
        f"count(*) AS test_rows, count_if({name} < {low}D) AS below, "
        f"count_if({name} > {high}D) AS above)"
        for name, (low, high) in ranges.items()
    )
    holdout = panel.where(F.col("labelled") & (F.col("date") >= first_test_date))
    grouped = holdout.withColumn("time_index", months_since(origin, "date")).groupBy(
        "division"
    )
    counts = grouped.agg(F.expr(f"array({variable_structs}) AS variables"))
    report = counts.select("division", F.inline("variables"))
    return report.withColumn("outside_share", F.expr("(below + above) / test_rows"))
