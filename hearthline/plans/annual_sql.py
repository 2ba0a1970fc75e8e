"""DuckDB reference queries for the annual rollups."""

from hearthline.plans.common_sql import number, extract_state, weighted_mean
from hearthline.plans.ingest_sql import PERMIT_SHEET_ROWS, SURVEY_RESPONSE_ROWS

_STUDY_AREAS = f"""
SELECT * FROM ({SURVEY_RESPONSE_ROWS}) WHERE year BETWEEN 2010 AND 2024 AND division IS NOT NULL
"""

_PROFILE_FILENAME_PATTERN = r"ACSSPP1Y(\d{4})\.S0201-Data\.csv$"

COUNTY_LINES = f"""
SELECT state_abbr, division,
       TRY_CAST(regexp_extract(file_name, '{_PROFILE_FILENAME_PATTERN}', 1) AS INT) AS year,
       {number("population_text")} AS population,
       {number("income_text")} AS income,
       {number("bachelors_text")} AS bachelors
FROM county_rows JOIN state_divisions ON state_name = {extract_state("geo_name")}
WHERE geo_id IS DISTINCT FROM 'Geography' AND year IS NOT NULL AND population IS NOT NULL
"""

PERMITS_BY_DIVISION = f"""
SELECT year, division, sum(DISTINCT construction_permits) AS construction_permits
FROM ({PERMIT_SHEET_ROWS}) GROUP BY ALL
"""

HOUSEHOLDS_BY_DIVISION = f"""
SELECT year, division, sum(total_households) AS total_households
FROM ({_STUDY_AREAS}) WHERE total_households IS NOT NULL GROUP BY ALL
"""

VACANCY_BY_DIVISION = f"""
SELECT year, division,
       {weighted_mean("rental_vacancy_rate", "total_housing_units")} AS rental_vacancy_rate
FROM ({_STUDY_AREAS}) WHERE rental_vacancy_rate IS NOT NULL AND total_housing_units IS NOT NULL
GROUP BY ALL
"""

DEMOGRAPHICS_BY_STATE = f"""
SELECT state_abbr, year, division, count(*) AS counties, sum(population) AS total_population,
       {weighted_mean("income", "population")} AS median_income,
       {weighted_mean("bachelors", "population")} AS bachelors_pct
FROM ({COUNTY_LINES}) GROUP BY ALL
"""

STATE_SUPPLY_RATIO = f"""
WITH permits AS (
    SELECT state_abbr, year, division, sum(DISTINCT construction_permits) AS construction_permits
    FROM ({PERMIT_SHEET_ROWS}) GROUP BY ALL
),
households AS (
    SELECT state_abbr, year, division, sum(total_households) AS total_households
    FROM ({_STUDY_AREAS}) JOIN state_divisions USING (state_fips, division)
    WHERE total_households IS NOT NULL GROUP BY ALL
)
SELECT *, construction_permits / nullif(total_households, 0) AS permits_per_household
FROM permits FULL JOIN households USING (state_abbr, year, division)
"""
