"""SQL equivalents of the ingestion queries."""

from eventlens.jobs.sql import ACTIONS, VALIDATED_LINES, VALIDATED_REQUESTS
from eventlens.sources.feeds import EVENT_FEEDS

INGEST_CSV_FEEDS = f"""
    SELECT seq, feed,
        try_cast(CASE WHEN feed IN ('behavior', 'ad_click', 'login') THEN f[1] END AS BIGINT)
            AS user_id,
        try_cast(CASE feed WHEN 'behavior' THEN f[2] END AS BIGINT) AS item_id,
        try_cast(CASE feed WHEN 'behavior' THEN f[3] END AS INTEGER) AS category_id,
        CASE feed WHEN 'behavior' THEN f[4] END AS behavior,
        try_cast(CASE feed WHEN 'ad_click' THEN f[2] END AS BIGINT) AS ad_id,
        CASE feed WHEN 'ad_click' THEN f[3] END AS province,
        CASE feed WHEN 'ad_click' THEN f[4] END AS city,
        CASE feed WHEN 'login' THEN f[2] END AS ip,
        CASE feed WHEN 'login' THEN f[3] WHEN 'order' THEN f[2] END AS event_type,
        try_cast(CASE feed WHEN 'order' THEN f[1] END AS BIGINT) AS order_id,
        CASE feed WHEN 'order' THEN f[3] WHEN 'receipt' THEN f[1] END AS tx_id,
        CASE feed WHEN 'receipt' THEN f[2] END AS pay_channel, ts
    FROM {VALIDATED_LINES} WHERE reason IS NULL
"""

CSV_QUARANTINE = f"""
    SELECT seq, feed, file_name, line, reason FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

CSV_STRICT_FILE_LOAD = f"""
    SELECT file_name, count(*) AS line_count, count(reason) AS bad_lines,
        min(place) FILTER (reason IS NOT NULL) AS first_bad_line,
        CASE WHEN bad_lines = 0 THEN 'loaded' ELSE 'refused' END AS status,
        CASE WHEN bad_lines = 0 THEN line_count ELSE 0 END AS rows_written
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS place
        FROM {VALIDATED_LINES}
    ) GROUP BY file_name
"""

INGEST_ACCESS_LOG = f"""
    SELECT seq, status, ip, user_id, ts, method, url FROM {VALIDATED_REQUESTS} WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT seq, status FROM {VALIDATED_REQUESTS} WHERE status <> 'ok'
"""

EXPORT_BEHAVIOR_CSV = rf"""
    SELECT seq, user_id || ',' || item_id || ',' || category_id || ',' || behavior || ','
        || floor(epoch(ts))::BIGINT AS line
    FROM {ACTIONS} WHERE line IS NOT NULL AND NOT regexp_matches(behavior, '[,\r\n]')
"""

PUBLISH_BEHAVIOR_LINES = """
    SELECT 'sensor' AS topic, NULL::VARCHAR AS message_key, line AS value
    FROM csv_line WHERE feed = 'behavior' AND line IS NOT NULL
"""

DROP_RESENT_EVENTS = f"SELECT DISTINCT * EXCLUDE (seq) FROM {ACTIONS}"

_ALL_EVENTS = " UNION ALL ".join(
    f"SELECT '{feed.table}' AS source, seq, ts FROM {feed.table}"
    for feed in EVENT_FEEDS
)

LATE_EVENT_AUDIT = f"""
    SELECT source, ts::DATE AS day, count(*) AS event_count,
        count(*) FILTER (lag > 0) AS out_of_order,
        count(*) FILTER (lag > 1e6) AS over_1s, count(*) FILTER (lag > 3e6) AS over_3s,
        count(*) FILTER (lag > 5e6) AS over_5s, count(*) FILTER (lag > 61e6) AS over_61s,
        max(lag) // 1000 AS max_lag_ms
    FROM (
        SELECT *, epoch_us(max(ts) OVER (PARTITION BY source ORDER BY seq)) - epoch_us(ts) AS lag
        FROM ({_ALL_EVENTS}) WHERE ts IS NOT NULL
    ) GROUP BY ALL
"""
