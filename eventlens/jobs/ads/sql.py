"""Reference SQL for the ad jobs that produce exact results."""

from eventlens.jobs.sql import (
    ACTIONS,
    VIEWS,
    hour_end,
    sliding_windows_sql,
    trimmed_table_sql,
)

_NUMBERED_CLICKS = f"""(
    SELECT *, ts::DATE AS day,
        row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY ts, seq) AS number
    FROM {trimmed_table_sql("ad_click", "province", "city")}
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
)"""
_CLICKS_WITHIN_CAP = f"(FROM {_NUMBERED_CLICKS} WHERE number <= 100)"

AD_CLICK_FILTER = (
    f"SELECT seq, user_id, ad_id, province, city, ts FROM {_CLICKS_WITHIN_CAP}"
)

AD_BLACKLIST = f"""
    SELECT user_id, ad_id, day, ts, 'Click Over 100 times today.' AS msg
    FROM {_NUMBERED_CLICKS} WHERE number = 101
"""

AD_CLICKS_BY_PROVINCE = f"""
    SELECT window_end, province, count(*) AS cnt FROM {sliding_windows_sql(_CLICKS_WITHIN_CAP, 3600, 5)} GROUP BY ALL
"""

AD_FRAUD_SUMMARY = f"""
    SELECT ad_id, day, count(*) AS click_count, count(*) FILTER (number <= 100) AS kept,
        count(*) FILTER (number > 100) AS dropped, count(DISTINCT user_id) AS user_count,
        count(*) FILTER (number = 101) AS blacklisted_users, dropped / click_count AS dropped_share
    FROM {_NUMBERED_CLICKS} GROUP BY ad_id, day
"""

TRAFFIC_WITHOUT_CLICK_FRAUD = f"""
    SELECT {hour_end()} AS window_end,
        count(*) FILTER (NOT caught) AS pv, count(DISTINCT user_id) FILTER (NOT caught) AS uv,
        count(*) FILTER (caught) AS removed_pv,
        count(DISTINCT user_id) FILTER (caught) AS removed_uv
    FROM (
        SELECT *, EXISTS (
            FROM ({AD_BLACKLIST}) b WHERE b.user_id = v.user_id AND b.day = v.ts::DATE
        ) AS caught
        FROM {VIEWS} v WHERE user_id IS NOT NULL
    ) GROUP BY ALL
"""

AD_GEO_ROLLUP = f"""
    WITH placed AS (
        SELECT day, geo_level, CASE WHEN geo_level <> 'all' THEN province END AS province,
            CASE WHEN geo_level = 'city' THEN city END AS city, user_id, ad_id
        FROM {_CLICKS_WITHIN_CAP}, (VALUES ('city'), ('province'), ('all')) AS levels(geo_level)
    )
    SELECT day, geo_level, province, city, count(*) AS click_count,
        count(DISTINCT user_id) AS user_count,
        first(ad_id ORDER BY ad_clicks DESC, ad_id) AS top_ad_id
    FROM (
        SELECT *, count(*) OVER (PARTITION BY day, geo_level, province, city, ad_id) AS ad_clicks
        FROM placed
    ) GROUP BY day, geo_level, province, city
"""

AD_PURCHASE_ATTRIBUTION = f"""
    SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.ts AS buy_ts,
        c.seq AS click_seq, c.ad_id, c.ts AS click_ts
    FROM {ACTIONS} b LEFT JOIN {_CLICKS_WITHIN_CAP} c
        ON c.user_id = b.user_id AND c.ts <= b.ts AND c.ts > b.ts - INTERVAL 1 HOUR
    WHERE b.behavior = 'buy' AND b.user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1
"""
