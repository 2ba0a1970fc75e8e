"""DuckDB SQL reference queries for the ingestion jobs."""

from hearthline.plans.common_sql import (
    REGION_MONTHS,
    month_start,
    number,
    strip_whitespace,
)


def _unpivot_sheet_sql(sheet: str, skip_rows: int, id_col: str) -> str:
    return f"""
    WITH header AS (SELECT * FROM {sheet} ORDER BY row_no LIMIT 1 OFFSET {skip_rows})
    SELECT body.cells[list_position(header.cells, '{id_col}')] AS stub,
           unnest(header.cells) AS heading, unnest(body.cells) AS cell
    FROM {sheet} AS body JOIN header ON body.row_no > header.row_no
    """


def _survey_field_sql(field_code: str) -> str:
    return f"area[list_position(header, '{field_code}')]"


HOME_VALUES_LONG = REGION_MONTHS

PRICE_INDEX_SERIES = rf"""
SELECT date, if(contains(label, 'USA'), 'USA', label) AS division, hpi
FROM (
    SELECT {month_start("TRY_CAST(stub AS DATE)")} AS date, {number("cell")} AS hpi,
           {strip_whitespace("string_split(heading, chr(10))[1]")} AS label
    FROM ({_unpivot_sheet_sql("price_index_sheet", 3, "Month")})
    WHERE regexp_full_match(stub, '\d\d\d\d-\d\d-\d\d') AND heading IS NOT NULL
)
WHERE date IS NOT NULL AND hpi IS NOT NULL
"""

UNEMPLOYMENT_SERIES = rf"""
SELECT try_strptime(stub || ' ' || heading, '%Y %b')::DATE AS date,
       {number("cell")} AS unemployment_rate
FROM ({_unpivot_sheet_sql("jobless_sheet", 11, "Year")})
WHERE regexp_full_match(stub, '\d\d\d\d') AND strftime(date, '%b') = heading
  AND unemployment_rate IS NOT NULL
"""

PERMIT_SHEET_ROWS = f"""
SELECT workbook_id, state_abbr, row_no, division, trunc(stated_year)::INT AS year,
       construction_permits
FROM (
    SELECT *, {number("cells[2]")} AS stated_year, {number("cells[4]")} AS construction_permits
    FROM permit_sheets JOIN state_divisions ON sheet_name = state_abbr
)
WHERE stated_year BETWEEN 2010 AND 2024 AND construction_permits IS NOT NULL
"""

SURVEY_RESPONSE_ROWS = f"""
WITH grids AS (
    SELECT DISTINCT response_id, topic, survey_year,
           CASE WHEN json_valid(body) THEN from_json(body, '[["VARCHAR"]]') END AS grid
    FROM survey_responses
),
areas AS (
    SELECT response_id, topic, survey_year, grid[1] AS header,
           generate_subscripts(grid[2:], 1)::INT AS area_no, unnest(grid[2:]) AS area
    FROM grids
    WHERE list_has_all(grid[1], CASE topic
        WHEN 'households' THEN ['NAME', 'state', 'DP02_0001E']
        WHEN 'vacancy' THEN ['NAME', 'state', 'DP04_0005E', 'DP04_0001E'] END)
),
coded AS (
    SELECT *, repeat('0', 2 - length({_survey_field_sql("state")})) || {_survey_field_sql("state")} AS state_fips
    FROM areas
)
SELECT response_id, area_no, topic, survey_year AS year, {_survey_field_sql("NAME")} AS area_name,
       state_fips, division,
       if(topic = 'households', {number(_survey_field_sql("DP02_0001E"))}, NULL) AS total_households,
       if(topic = 'vacancy', {number(_survey_field_sql("DP04_0005E"))}, NULL) AS rental_vacancy_rate,
       if(topic = 'vacancy', {number(_survey_field_sql("DP04_0001E"))}, NULL) AS total_housing_units
FROM coded LEFT JOIN state_divisions USING (state_fips)
"""

ANNUAL_FEATURE_LOAD = f"""
SELECT line_id, regionid, feature, TRY_CAST(trunc({number("year_text")}) AS INT) AS year,
       {number("value_text")} AS value
FROM region_annuals
WHERE regionid IS NOT NULL AND year BETWEEN 2010 AND 2024 AND value IS NOT NULL
  AND feature IN ('total_households', 'construction_permits', 'rental_vacancy_rate')
"""
