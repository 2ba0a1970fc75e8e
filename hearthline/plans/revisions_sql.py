"""DuckDB SQL for the revision jobs' expected output, with stored tables as full rebuilds."""

from hearthline.plans.common_sql import (
    VALID_UPDATES,
    METROS,
    REGION_MONTHS,
    LATEST_UPDATES,
)

VALUE_VINTAGES = f"""
SELECT regionid, date, row_number() OVER history::INT AS version, update_id, zhvi,
       published_at AS valid_from, lead(published_at) OVER history AS valid_to
FROM (
    SELECT * FROM ({VALID_UPDATES})
    QUALIFY update_id = max(update_id) OVER (PARTITION BY regionid, date, published_at)
)
WINDOW history AS (PARTITION BY regionid, date ORDER BY published_at)
"""

REVISION_SUMMARY = f"""
SELECT regionid, sum(len(stated))::BIGINT AS updates, count(*) AS months,
       count(revision) AS compared_months, avg(revision) AS mean_revision,
       max(revision) AS max_revision
FROM (
    SELECT *, CASE WHEN len(stated) > 1 AND stated[1] > 0 AND stated[-1] > 0
                   THEN abs(stated[-1] / stated[1] - 1) END AS revision
    FROM (
        SELECT regionid, date, list(zhvi ORDER BY published_at, update_id) AS stated
        FROM ({VALID_UPDATES}) GROUP BY ALL
    )
)
GROUP BY ALL
"""

VALUE_UPDATES_UPSERT = f"""
SELECT regionid, date, if(update_id IS NULL, stored.zhvi, winner.zhvi) AS zhvi,
       update_id, published_at
FROM ({REGION_MONTHS}) AS stored FULL JOIN ({LATEST_UPDATES}) AS winner USING (regionid, date)
"""

INCREMENTAL_DIVISION_REFRESH = f"""
SELECT division, date, count(zhvi) AS reporting, count(update_id) AS revised, avg(zhvi) AS zhvi
FROM ({VALUE_UPDATES_UPSERT}) JOIN ({METROS}) USING (regionid) GROUP BY ALL
"""
