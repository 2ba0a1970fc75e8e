"""DuckDB reference queries for the region-level jobs."""

from hearthline.plans.annual_sql import DEMOGRAPHICS_BY_STATE
from hearthline.plans.common_sql import (
    HAS_ANNUAL_COLUMNS,
    IN_STUDY_PERIOD,
    METRO_MONTHS,
    REGION_MONTHS,
    format_each,
    forward_fill_annual_columns,
)
from hearthline.plans.ingest_sql import (
    ANNUAL_FEATURE_LOAD,
    PRICE_INDEX_SERIES,
    UNEMPLOYMENT_SERIES,
)
from hearthline.schema import HOUSING_FEATURES

_REGION_MONTH_WINDOW = "PARTITION BY regionid ORDER BY year(date) * 12 + month(date)"


def _lagged_value_sql(months: int) -> str:
    return f"max(zhvi) OVER ({_REGION_MONTH_WINDOW} RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"


def _latest_published_sql(column: str, feature: str) -> str:
    order_by = "year DESC, published_on DESC, line_id DESC"
    return f"first({column} ORDER BY {order_by}) FILTER (feature = '{feature}')"


METRO_BASE_PANEL = f"""
SELECT regionid, date, state_abbr, division, zhvi, hpi, unemployment_rate
FROM ({METRO_MONTHS})
JOIN (
    SELECT division, date, avg(hpi) AS hpi FROM ({PRICE_INDEX_SERIES}) GROUP BY ALL
) USING (division, date)
LEFT JOIN (
    SELECT date, avg(unemployment_rate) AS unemployment_rate
    FROM ({UNEMPLOYMENT_SERIES}) GROUP BY ALL
) USING (date)
"""

METRO_ENRICHED_PANEL = f"""
WITH own AS (
    SELECT regionid, year, {format_each("avg(value) FILTER (feature = '{0}') AS {0}", HOUSING_FEATURES)}
    FROM ({ANNUAL_FEATURE_LOAD}) GROUP BY ALL
),
filled AS (
    SELECT regionid, date, division, zhvi, hpi, unemployment_rate, {forward_fill_annual_columns("regionid")}
    FROM (SELECT *, year(date) AS year FROM ({METRO_BASE_PANEL}) WHERE {IN_STUDY_PERIOD})
    LEFT JOIN own USING (regionid, year)
    LEFT JOIN ({DEMOGRAPHICS_BY_STATE}) USING (state_abbr, division, year)
)
SELECT * FROM filled WHERE {HAS_ANNUAL_COLUMNS}
"""

POINT_IN_TIME_FEATURES = f"""
WITH lines AS (
    SELECT accepted.*, published_on
    FROM ({ANNUAL_FEATURE_LOAD}) AS accepted JOIN region_annuals USING (line_id)
)
SELECT months.regionid, date, zhvi,
       {_latest_published_sql("value", "total_households")} AS total_households,
       {_latest_published_sql("year", "total_households")} AS households_year,
       {_latest_published_sql("value", "construction_permits")} AS construction_permits,
       {_latest_published_sql("year", "construction_permits")} AS permits_year,
       {_latest_published_sql("value", "rental_vacancy_rate")} AS rental_vacancy_rate,
       {_latest_published_sql("year", "rental_vacancy_rate")} AS vacancy_year
FROM ({METRO_MONTHS}) AS months
LEFT JOIN lines ON lines.regionid = months.regionid AND published_on <= date
WHERE {IN_STUDY_PERIOD} GROUP BY ALL
"""

HOME_VALUE_GROWTH = f"""
SELECT regionid, date, zhvi,
       zhvi / nullif({_lagged_value_sql(1)}, 0) - 1 AS growth_1m,
       zhvi / nullif({_lagged_value_sql(3)}, 0) - 1 AS growth_3m,
       zhvi / nullif({_lagged_value_sql(12)}, 0) - 1 AS growth_12m
FROM ({REGION_MONTHS}) WHERE zhvi IS NOT NULL
"""

TOP_GROWTH_METROS = f"""
WITH decembers AS (
    SELECT *, year(date)::INT AS year, zhvi / {_lagged_value_sql(12)} - 1 AS growth
    FROM ({METRO_MONTHS}) WHERE month(date) = 12 AND zhvi > 0
)
SELECT division, year,
       row_number() OVER (PARTITION BY division, year ORDER BY growth DESC, regionid)::INT AS rank,
       regionid, regionname, zhvi, growth
FROM decembers WHERE growth IS NOT NULL AND {IN_STUDY_PERIOD} QUALIFY rank <= 10
"""

METRO_AFFORDABILITY = f"""
WITH incomes AS (
    SELECT state_abbr, year, median_income FROM ({DEMOGRAPHICS_BY_STATE})
    WHERE year >= 2010 AND median_income IS NOT NULL
)
SELECT regionid, date, division, zhvi, year AS income_year, median_income,
       zhvi / nullif(median_income, 0) AS price_to_income
FROM ({METRO_MONTHS}) AS months
ASOF JOIN incomes ON incomes.state_abbr = months.state_abbr AND year(date) >= year
WHERE {IN_STUDY_PERIOD} AND zhvi IS NOT NULL
"""

SEASONAL_PROFILE = f"""
WITH spans AS (
    SELECT division, date, zhvi, count(*) OVER thirteen AS months,
           (sum(zhvi) OVER thirteen + sum(zhvi) OVER eleven) / 24 AS trend
    FROM ({METRO_MONTHS}) WHERE zhvi > 0
    WINDOW thirteen AS ({_REGION_MONTH_WINDOW} RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING),
           eleven AS ({_REGION_MONTH_WINDOW} RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
SELECT division, month(date)::INT AS month, count(*) AS observations,
       avg(zhvi / trend) AS seasonal_factor
FROM spans WHERE months = 13 GROUP BY ALL
"""
