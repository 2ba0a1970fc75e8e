"""DuckDB SQL queries for the expected output of each model preparation step."""

from hearthline.plans.common_sql import MODEL_ROWS, format_each
from hearthline.schema import INDICATORS, MEASURES

_ENCODED_ROWS = f"""
SELECT *,
       'division_' || nullif(division, min(division) OVER ()) AS division_dummy,
       'month_' || nullif(month(date)::TEXT, min(month(date)::TEXT) OVER ()) AS month_dummy
FROM ({MODEL_ROWS})
"""

_NUMERIC_FEATURES = (*INDICATORS, "time_index")

_UNPIVOTED_FEATURES = f"""
WITH encoded AS ({_ENCODED_ROWS}),
listed AS (
    SELECT *, (
        SELECT list_sort(list_distinct(list(division_dummy) || list(month_dummy))) FROM encoded
    ) AS dummies
    FROM encoded WHERE zhvi IS NOT NULL
),
cells AS (
    SELECT market_id, date, subset, zhvi,
           unnest([{format_each("'{0}'", _NUMERIC_FEATURES)}] || dummies) AS feature,
           unnest(range(1, {len(_NUMERIC_FEATURES)} + len(dummies) + 1))::INT AS position,
           unnest([{format_each("{0}", _NUMERIC_FEATURES)}]
                  || [if(name IN (division_dummy, month_dummy), 1, 0) FOR name IN dummies]) AS value
    FROM listed
)
SELECT *, avg(value) FILTER (subset = 'train') OVER same AS mean,
       coalesce(nullif(stddev_pop(value) FILTER (subset = 'train') OVER same, 0), 1) AS scale
FROM cells WINDOW same AS (PARTITION BY feature)
"""

MODEL_READY_TABLE = f"""
SELECT market_id, date, division, {format_each("{0}", MEASURES)}, time_index, division_dummy, month_dummy
FROM ({_ENCODED_ROWS})
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT market_id, date, subset, split_date, zhvi IS NOT NULL AS labelled FROM ({MODEL_ROWS})
"""

FEATURE_SCALER = f"""
SELECT feature, position, any_value(mean) AS mean, any_value(scale) AS scale
FROM ({_UNPIVOTED_FEATURES}) GROUP BY ALL
"""

STANDARDISED_FEATURES = f"""
SELECT market_id, date, subset, zhvi, list((value - mean) / scale ORDER BY position) AS features
FROM ({_UNPIVOTED_FEATURES}) GROUP BY ALL
"""

DIVISION_DUMMY_DECODE = f"""
SELECT market_id, date, if(division_dummy IS NULL, 'East_North_Central', division) AS division_name
FROM ({_ENCODED_ROWS})
"""
