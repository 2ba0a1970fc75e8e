"""DuckDB reference queries for the audits."""

from hearthline.plans.common_sql import (
    MODEL_ROWS,
    PANEL_ROWS,
    format_each,
    is_number,
    extract_state,
    strip_whitespace,
)
from hearthline.plans.ingest_sql import PERMIT_SHEET_ROWS, SURVEY_RESPONSE_ROWS
from hearthline.schema import INDICATORS, MEASURES

_COUNTY_LINES = "SELECT * FROM county_rows WHERE geo_id IS DISTINCT FROM 'Geography'"

PERMIT_UNDERCOUNT_AUDIT = f"""
SELECT year, division, sum(units * lines) AS all_permits, sum(units) AS state_distinct_permits,
       sum(DISTINCT units) AS division_distinct_permits,
       sum(units) - sum(DISTINCT units) AS lost_permits
FROM (
    SELECT year, division, state_abbr, construction_permits AS units, count(*) AS lines
    FROM ({PERMIT_SHEET_ROWS}) GROUP BY ALL
)
GROUP BY ALL
"""

UNMAPPED_GEOGRAPHY_REPORT = f"""
SELECT source, code, count(*) AS lost_rows
FROM (
    SELECT 'home_values' AS source, statename AS code
    FROM home_values ANTI JOIN state_divisions ON statename = state_abbr WHERE regiontype = 'msa'
    UNION ALL
    SELECT 'permit_sheets', sheet_name
    FROM permit_sheets ANTI JOIN state_divisions ON sheet_name = state_abbr
    UNION ALL
    SELECT 'county_rows', {extract_state("geo_name")}
    FROM ({_COUNTY_LINES}) ANTI JOIN state_divisions ON {extract_state("geo_name")} = state_name
    UNION ALL
    SELECT 'survey_responses', state_fips FROM ({SURVEY_RESPONSE_ROWS}) WHERE division IS NULL
)
GROUP BY ALL
"""

NUMERIC_COERCION_REPORT = f"""
WITH cells AS (
    SELECT column_name, cell FROM ({_COUNTY_LINES})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (population_text, bachelors_text, income_text))
    UNION ALL
    SELECT column_name, cell FROM region_annuals
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (year_text, value_text))
),
judged AS (
    SELECT column_name, coalesce({strip_whitespace("cell")}, '') AS bare,
           CASE WHEN bare = '' THEN 'missing' WHEN {is_number("cell")} THEN 'number'
                ELSE 'rejected' END AS outcome,
           if(outcome = 'rejected', regexp_replace(bare, '[0-9]+', '9', 'g'), '') AS pattern
    FROM cells
)
SELECT column_name, outcome, pattern, count(*) AS cells,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM judged GROUP BY column_name, outcome, pattern
"""

MODEL_ROW_ATTRITION = f"""
SELECT division, year(date)::INT AS year, fate, count(*) AS panel_rows,
       count(DISTINCT market_id) AS markets
FROM (
    SELECT *, CASE
        WHEN row_id > min(row_id) OVER (PARTITION BY market_id, date) THEN 'repeated_key'
        {format_each("WHEN {0} IS NULL THEN 'missing_{0}'", (*INDICATORS, "zhvi"), " ")}
        WHEN date < (SELECT max(split_date) FROM ({MODEL_ROWS})) THEN 'train'
        ELSE 'test' END AS fate
    FROM ({PANEL_ROWS})
)
GROUP BY ALL
"""

EXTRAPOLATION_REPORT = f"""
WITH cells AS (
    SELECT division, subset, variable, value
    FROM (
        SELECT * REPLACE (time_index::DOUBLE AS time_index)
        FROM ({MODEL_ROWS}) WHERE zhvi IS NOT NULL
    )
    UNPIVOT (value FOR variable IN ({format_each("{0}", MEASURES)}, time_index))
),
ranges AS (
    SELECT variable, min(value) AS train_min, max(value) AS train_max
    FROM cells WHERE subset = 'train' GROUP BY ALL
)
SELECT division, variable, train_min, train_max, count(*) AS test_rows,
       count(*) FILTER (value < train_min) AS below, count(*) FILTER (value > train_max) AS above,
       (below + above) / test_rows AS outside_share
FROM cells JOIN ranges USING (variable) WHERE subset = 'test'
GROUP BY division, variable, train_min, train_max
"""
