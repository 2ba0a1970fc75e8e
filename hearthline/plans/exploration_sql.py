"""DuckDB SQL reference queries for the exploration jobs."""

from hearthline.plans.common_sql import (
    STUDY_ROWS,
    correlation,
    format_each,
    has_variation,
)
from hearthline.plans.exploration import CORRELATION_COLUMNS, PREDICTORS
from hearthline.schema import INDICATORS

EXPLORED_ROWS = f"""
SELECT *,
       lag(construction_permits) OVER history AS permits_lag1,
       lag(unemployment_rate) OVER history AS unemp_lag1,
       construction_permits / nullif(total_households, 0) AS permits_per_household,
       zhvi / nullif(median_income, 0) AS price_to_income
FROM ({STUDY_ROWS}) WINDOW history AS (PARTITION BY market_id ORDER BY date)
"""


def _unpivot_sql(names: tuple[str, ...], label: str) -> str:
    labels = format_each("'{0}'", names)
    values = format_each("{0}", names)
    return f"""
    SELECT *, unnest([{labels}]) AS {label}, unnest([{values}]) AS value FROM ({EXPLORED_ROWS})
    """


def _regression_sql(x: str) -> str:
    return f"""
    regr_count(zhvi, {x})::BIGINT AS points,
    CASE WHEN {has_variation(x, "zhvi")} THEN regr_slope(zhvi, {x}) END AS slope,
    CASE WHEN {has_variation(x, "zhvi")} THEN regr_intercept(zhvi, {x}) END AS intercept,
    pow({correlation(x, "zhvi")}, 2) AS r2
    """


def _bin(value: str) -> str:
    min_expr = f"min({value}) OVER (PARTITION BY x)"
    max_expr = f"max({value}) OVER (PARTITION BY x)"
    return f"least(coalesce(floor(50 * ({value} - {min_expr}) / nullif({max_expr} - {min_expr}, 0)), 0), 49)::INT"


EXPLORATION_REPORT = f"""
SELECT market_id, date, division, zhvi,
       permits_lag1, unemp_lag1, permits_per_household, price_to_income
FROM ({EXPLORED_ROWS})
"""

FEATURE_CORRELATIONS = f"""
SELECT x, y, count(value + other) AS pairs, {correlation("value", "other")} AS correlation
FROM (
    SELECT x, value, unnest([{format_each("'{0}'", CORRELATION_COLUMNS)}]) AS y,
           unnest([{format_each("{0}", CORRELATION_COLUMNS)}]) AS other
    FROM ({_unpivot_sql(CORRELATION_COLUMNS, "x")})
)
GROUP BY ALL
"""

CORRELATIONS_BY_MARKET = f"""
SELECT market_id, indicator, count(value + zhvi) AS pairs,
       {correlation("value", "zhvi")} AS correlation
FROM ({_unpivot_sql(INDICATORS, "indicator")}) GROUP BY ALL
"""

VALUE_TREND_LINES = f"SELECT x, {_regression_sql('value')} FROM ({_unpivot_sql(PREDICTORS, 'x')}) GROUP BY ALL"

PERMIT_TREND_BY_DIVISION = f"""
SELECT division, {_regression_sql("construction_permits")} FROM ({EXPLORED_ROWS}) GROUP BY ALL
"""

DIVISION_TREND_SERIES = f"""
SELECT division, date, count(*) AS markets, avg(zhvi) AS mean_zhvi,
       avg(price_to_income) AS mean_price_to_income
FROM ({EXPLORED_ROWS}) GROUP BY ALL
"""

REGIONAL_PRICE_GAP = f"""
SELECT date, measure, count(*) AS divisions,
       first(division ORDER BY mean DESC, division) AS high_division, max(mean) AS high,
       first(division ORDER BY mean, division) AS low_division, min(mean) AS low,
       high - low AS gap, high / nullif(low, 0) AS ratio
FROM (
    SELECT date, measure, division, avg(value) AS mean
    FROM ({_unpivot_sql(("zhvi", "price_to_income"), "measure")}) WHERE value IS NOT NULL GROUP BY ALL
)
GROUP BY date, measure
"""

UNEMPLOYMENT_LAG_CORRELATIONS = f"""
WITH kept AS ({STUDY_ROWS})
SELECT now.division, date_diff('month', past.date, now.date)::INT AS lag_months, count(*) AS pairs,
       {correlation("now.zhvi", "past.unemployment_rate")} AS correlation
FROM kept AS now JOIN kept AS past USING (market_id)
WHERE lag_months BETWEEN 0 AND 12 AND now.zhvi IS NOT NULL AND past.unemployment_rate IS NOT NULL
GROUP BY ALL
"""

SCATTER_DENSITY_GRID = f"""
SELECT x, x_bin, y_bin, count(*) AS points
FROM (
    SELECT x, {_bin("value")} AS x_bin, {_bin("zhvi")} AS y_bin
    FROM ({_unpivot_sql(PREDICTORS, "x")}) WHERE value IS NOT NULL AND zhvi IS NOT NULL
)
GROUP BY ALL
"""
