"""DuckDB SQL reference queries for the division jobs."""

from hearthline.plans.annual_sql import (
    COUNTY_LINES,
    HOUSEHOLDS_BY_DIVISION,
    PERMITS_BY_DIVISION,
    VACANCY_BY_DIVISION,
)
from hearthline.plans.common_sql import (
    HAS_ANNUAL_COLUMNS,
    IN_STUDY_PERIOD,
    METRO_MONTHS,
    REGION_MONTHS,
    format_each,
    forward_fill_annual_columns,
    weighted_mean,
)
from hearthline.plans.ingest_sql import PRICE_INDEX_SERIES, UNEMPLOYMENT_SERIES
from hearthline.schema import MONTHLY_MEASURES

_DIVISION_MEANS = f"""
SELECT division, date, count(*) AS metros, count(zhvi) AS reporting, avg(zhvi) AS zhvi
FROM ({METRO_MONTHS}) GROUP BY ALL
"""

_NATIONAL_MONTHS = f"SELECT * FROM ({REGION_MONTHS}) WHERE regionname = 'United States'"

BASE_PANEL = f"""
SELECT division, date, zhvi, hpi, unemployment_rate
FROM (
    SELECT division, date, zhvi FROM ({_DIVISION_MEANS})
    UNION ALL
    SELECT 'USA', date, zhvi FROM ({_NATIONAL_MONTHS})
)
JOIN ({PRICE_INDEX_SERIES}) USING (division, date)
LEFT JOIN ({UNEMPLOYMENT_SERIES}) USING (date)
"""

# SQL cannot read the county archives, so this query expects their aggregates in a demographics view.
ENRICHED_PANEL_FROM_DEMOGRAPHICS = f"""
WITH months AS (
    SELECT division, date, year(date) AS year, {format_each("avg({0}) AS {0}", MONTHLY_MEASURES)}
    FROM ({BASE_PANEL}) WHERE {IN_STUDY_PERIOD} GROUP BY ALL
),
filled AS (
    SELECT division, date, zhvi, hpi, unemployment_rate, {forward_fill_annual_columns("division")}
    FROM months
    LEFT JOIN demographics USING (division, year)
    LEFT JOIN ({HOUSEHOLDS_BY_DIVISION}) USING (division, year)
    LEFT JOIN ({PERMITS_BY_DIVISION}) USING (division, year)
    LEFT JOIN ({VACANCY_BY_DIVISION}) USING (division, year)
)
SELECT * FROM filled WHERE {HAS_ANNUAL_COLUMNS}
"""

DIVISION_VS_NATIONAL = f"""
SELECT *, zhvi / nullif(national_zhvi, 0) AS ratio
FROM ({_DIVISION_MEANS})
LEFT JOIN (
    SELECT date, avg(zhvi) AS national_zhvi FROM ({_NATIONAL_MONTHS}) GROUP BY ALL
) USING (date)
"""

DIVISION_AFFORDABILITY = f"""
WITH incomes AS (
    SELECT division, year, {weighted_mean("income", "population")} AS income
    FROM ({COUNTY_LINES}) GROUP BY ALL
),
filled AS (
    SELECT division, date, zhvi,
           last(income IGNORE NULLS) OVER (PARTITION BY division ORDER BY date) AS median_income
    FROM (SELECT *, year(date) AS year FROM ({_DIVISION_MEANS}) WHERE {IN_STUDY_PERIOD})
    LEFT JOIN incomes USING (division, year)
)
SELECT *, zhvi / nullif(median_income, 0) AS price_to_income
FROM filled WHERE median_income IS NOT NULL
"""
