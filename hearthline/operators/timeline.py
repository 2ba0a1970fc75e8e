"""Lags, forward fills and time-based joins for monthly panel data.

Every window here expects at most one row per entity and ``date``. Deduplicate first, so that
window size is bounded by the number of months, however many rows an entity had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.months import month_number
from hearthline.functions.numbers import varies
from hearthline.operators.reshape import MonthlySeries


def average_duplicates(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Average each measure per key, counting ``source_rows`` and flagging ``conflicting`` keys."""
    return rows.groupBy(*keys).agg(
        *[F.avg(name).alias(name) for name in measures],
        F.count("*").alias("source_rows"),
        F.array_contains(F.array(*map(varies, measures)), True).alias("conflicting"),
    )


def previous_value(column: Column | str, entity: str) -> Column:
    """Return the value from the entity's previous row by date, regardless of calendar gaps."""
    return F.lag(column).over(Window.partitionBy(entity).orderBy("date"))


def with_month_offsets(
    rows: DataFrame, entity: str, **offsets: tuple[str, int]
) -> DataFrame:
    """Add lag or lead columns at exact month offsets, specified as ``name=(column, months)``.

    Negative offsets are lags. A missing month yields null rather than the nearest row's value.
    """
    window = Window.partitionBy(entity).orderBy("_month")
    offset_cols = {
        name: F.first(column).over(window.rangeBetween(months, months))
        for name, (column, months) in offsets.items()
    }
    return (
        rows.withColumn("_month", month_number("date"))
        .withColumns(offset_cols)
        .drop("_month")
    )


def explode_lags(
    rows: DataFrame, entity: str, value_col: str, max_lag: int
) -> DataFrame:
    """Explode each row into one row per non-null lag from 0 to ``max_lag`` months.

    Adds ``lag_months`` and that month's value as ``lagged``.
    """
    lag_window = Window.partitionBy(entity).orderBy("_month").rangeBetween(-max_lag, 0)
    lag_struct = F.struct(
        F.col("_month").alias("_then"), F.col(value_col).alias("lagged")
    )
    lags = F.collect_list(F.when(F.isnotnull(value_col), lag_struct)).over(lag_window)
    with_lags = rows.withColumn("_month", month_number("date")).withColumn(
        "_recent", lags
    )
    exploded = with_lags.select("*", F.inline("_recent"))
    return exploded.selectExpr(
        "* EXCEPT (_month, _recent, _then)", "_month - _then AS lag_months"
    )


def forward_fill(
    rows: DataFrame, entity: str, columns: Sequence[str], max_months: int | None = None
) -> DataFrame:
    """Fill nulls with the entity's most recent non-null value in each column.

    If ``max_months`` is set, a value is carried forward at most that many calendar months.
    All columns share one window, so only one shuffle is needed.
    """
    window = (
        Window.partitionBy(entity)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def fill_column(name: str) -> Column:
        last_value = F.last(name, ignorenulls=True).over(window)
        if max_months is None:
            return last_value
        last_value_date = F.max(F.when(F.col(name).isNotNull(), F.col("date"))).over(
            window
        )
        return F.when(last_value_date >= F.add_months("date", -max_months), last_value)

    return rows.withColumns({name: fill_column(name) for name in columns})


def join_annual_tables(
    panel: DataFrame, entity: str, tables: Sequence[DataFrame]
) -> DataFrame:
    """Left-join annual tables to the monthly panel on (entity, year)."""
    joined = panel.withColumn("year", F.year("date"))
    for table in tables:
        joined = joined.join(table, [entity, "year"], "left")
    return joined.drop("year")


def find_calendar_gaps(rows: DataFrame, entity: str) -> DataFrame:
    """Return the ranges of missing months between each entity's first and last date."""
    months = rows.select(entity, "date").distinct()
    with_previous = months.withColumn("before", previous_value("date", entity))
    gaps = with_previous.select(
        entity,
        F.add_months("before", 1).alias("gap_start"),
        F.add_months("date", -1).alias("gap_end"),
        (month_number("date") - month_number("before") - 1).alias("missing_months"),
    )
    return gaps.where("missing_months > 0")


def melt_as_of(
    series: MonthlySeries, value_col: str, facts: DataFrame, entity: str
) -> DataFrame:
    """Melt a series and add the running maximum of each fact as of each month.

    ``facts`` has one row per entity and ``known_from`` (a month start date), and one column per
    fact, null where there is no update. The facts are converted to validity intervals and joined
    before the series is melted, so the monthly rows are never shuffled or sorted.
    """
    fact_cols = [name for name in facts.columns if name not in (entity, "known_from")]
    window = Window.partitionBy(entity).orderBy("known_from")
    intervals = facts.withColumns(
        {
            "since": F.when(F.row_number().over(window) > 1, F.col("known_from")),
            "until": F.lead("known_from").over(window),
            **{name: F.max(name).over(window) for name in fact_cols},
        }
    )
    # An entity's first interval has no lower bound, so months before its first fact are kept.
    joined = series.with_rows(series.rows.join(intervals, entity, "left"))
    monthly = joined.melt(value_col, during=(F.col("since"), F.col("until")))
    is_known = F.col("date") >= F.col("known_from")
    monthly = monthly.withColumns(
        {name: F.when(is_known, F.col(name)) for name in fact_cols}
    )
    return monthly.drop("known_from", "since", "until")
