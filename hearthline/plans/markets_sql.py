"""DuckDB reference queries for the market panel maintenance jobs."""

from hearthline.plans.common_sql import (
    HAS_ANNUAL_COLUMNS,
    PANEL_ROWS,
    STUDY_ROWS,
    format_each,
    forward_fill_annual_columns,
)
from hearthline.schema import ANNUAL_COLUMNS, MONTHLY_MEASURES

_NULL_COUNT = format_each("({0} IS NULL)::INT", ANNUAL_COLUMNS, " + ")

PANEL_DUPLICATE_COLLAPSE = f"""
SELECT market_id, division, date, {format_each("avg({0}) AS {0}", MONTHLY_MEASURES)},
       count(*) AS source_rows,
       {format_each("count(DISTINCT {0}) > 1", MONTHLY_MEASURES, " OR ")} AS conflicting
FROM ({PANEL_ROWS}) GROUP BY ALL
"""

PANEL_CALENDAR_GAPS = """
SELECT market_id, (before + INTERVAL 1 MONTH)::DATE AS gap_start,
       (obs_date - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', before, obs_date) - 1)::INT AS missing_months
FROM (
    SELECT *, lag(obs_date) OVER (PARTITION BY market_id ORDER BY obs_date) AS before
    FROM market_panel
)
WHERE missing_months > 0
"""

PANEL_FORWARD_FILL = f"""
SELECT * FROM (
    SELECT market_id, date, {forward_fill_annual_columns("market_id")}, {_NULL_COUNT} AS filled_cells
    FROM ({STUDY_ROWS})
)
WHERE {HAS_ANNUAL_COLUMNS}
"""

PANEL_LIMITED_FILL = f"""
SELECT * EXCLUDE (missing), missing - ({_NULL_COUNT}) AS filled_cells, {_NULL_COUNT} AS open_cells
FROM (
    SELECT market_id, date, {format_each("last({0} IGNORE NULLS) OVER recent AS {0}", ANNUAL_COLUMNS)},
           {_NULL_COUNT} AS missing
    FROM ({STUDY_ROWS})
    WINDOW recent AS (PARTITION BY market_id ORDER BY date RANGE INTERVAL 12 MONTH PRECEDING)
)
"""

PANEL_HEAD_TAIL = f"""
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY division, date, market_id, row_id) AS place,
           count(*) OVER () AS total
    FROM ({PANEL_ROWS})
)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY place)::INT AS position,
       row_id, division, date AS obs_date, market_id, zhvi
FROM (
    SELECT 'head' AS side, * FROM ordered WHERE place <= 12
    UNION ALL
    SELECT 'tail', * FROM ordered WHERE place > total - 12
)
"""

PANEL_CSV_ROUND_TRIP = f"SELECT * RENAME (date AS obs_date) FROM ({PANEL_ROWS})"
