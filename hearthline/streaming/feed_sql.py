"""DuckDB reference queries for the final state of the feed streaming jobs."""

from hearthline.plans.common_sql import METROS, LATEST_UPDATES, known, month_start

STREAM_UPDATE_INGEST = f"""
SELECT DISTINCT update_id,
       CASE WHEN feed.regionid IS NULL OR period_end IS NULL THEN 'missing_key'
            WHEN regions.regionid IS NULL THEN 'unknown_region' ELSE 'accepted' END AS status,
       feed.regionid, {month_start("period_end")} AS date, division, {known("zhvi")} AS zhvi
FROM value_updates AS feed
LEFT JOIN home_values AS regions ON regions.regionid = feed.regionid
LEFT JOIN state_divisions ON statename = state_abbr
"""

STREAM_LATEST_VALUES = LATEST_UPDATES

STREAM_DIVISION_MEANS = f"""
SELECT division, date, count(*) AS metros, count(zhvi) AS reporting, avg(zhvi) AS zhvi
FROM ({LATEST_UPDATES}) JOIN ({METROS}) USING (regionid) GROUP BY ALL
"""

STREAM_RELEASE_LATENESS = f"""
SELECT published_at::DATE AS release_day, count(*) AS deliveries,
       count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (delay > 24 * 3600) AS late_updates,
       count(DISTINCT update_id) FILTER ({known("zhvi")} IS NULL) AS withdrawn,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS delay FROM value_updates)
GROUP BY ALL
"""
