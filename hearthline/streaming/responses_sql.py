"""DuckDB reference query for the final state of the streaming survey rollup."""

from hearthline.plans.annual_sql import HOUSEHOLDS_BY_DIVISION, VACANCY_BY_DIVISION

STREAM_SURVEY_ROLLUP = f"""
SELECT * FROM ({HOUSEHOLDS_BY_DIVISION}) FULL JOIN ({VACANCY_BY_DIVISION}) USING (year, division)
"""
