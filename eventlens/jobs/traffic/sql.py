"""Reference SQL queries for the exact traffic metrics."""

from eventlens.jobs.sql import ACTIONS, CSV_VIEWS, VIEWS, hour_end, sliding_windows_sql

_VISITS = f"(SELECT *, {hour_end()} AS hour_end FROM {VIEWS} WHERE user_id IS NOT NULL)"


def _bitmap_index_sql(size_log2: str) -> str:
    characters = "string_split(repeat(user_id::VARCHAR, length(user_id::VARCHAR)), '')"
    return f"""list_reduce(
        [0::BIGINT] || [ascii(c)::BIGINT FOR c IN {characters}],
        lambda h, code: (h * 61 + code) % (1::BIGINT << {size_log2})
    )"""


PAGE_VIEWS = (
    f"SELECT {hour_end()} AS window_end, count(*) AS pv FROM {VIEWS} GROUP BY ALL"
)

PAGE_VIEWS_ON_TIME = f"""
    SELECT window_end,
        count(*) FILTER (clock IS NULL OR clock < window_end) AS pv_on_time,
        count(*) FILTER (clock >= window_end) AS pv_late
    FROM (
        SELECT behavior, {hour_end()} AS window_end,
            max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM {ACTIONS}
    ) WHERE behavior = 'pv' GROUP BY ALL
"""

WINDOW_AVERAGE = f"""
    SELECT window_end, category_id, count(*) AS cnt, avg(floor(epoch(ts))::BIGINT) AS mean_seconds,
        (sum(floor(epoch(ts))::BIGINT) // count(*))::BIGINT AS mean_truncated
    FROM {sliding_windows_sql(VIEWS, 3600, 300)} WHERE category_id IS NOT NULL GROUP BY ALL
"""

UNIQUE_VISITORS = f"""
    SELECT hour_end AS window_end, count(DISTINCT user_id) AS uv FROM {_VISITS} GROUP BY ALL
"""

SLIDING_UNIQUE_VISITORS = f"""
    SELECT window_end, count(DISTINCT user_id) AS uv
    FROM {sliding_windows_sql(_VISITS, 3600, 300)} GROUP BY ALL
"""

VISITOR_RETENTION = f"""
    WITH cohorts AS (
        SELECT user_id, min(ts)::DATE AS cohort_day,
            count(*) OVER (PARTITION BY min(ts)::DATE) AS cohort_size
        FROM {_VISITS} GROUP BY user_id
    )
    SELECT cohort_day, (ts::DATE - cohort_day)::INT AS day_offset,
        count(DISTINCT user_id) AS visitors, cohort_size, visitors / cohort_size AS retention
    FROM {_VISITS} JOIN cohorts USING (user_id) GROUP BY cohort_day, day_offset, cohort_size
"""

UNIQUE_VISITORS_BITMAP = f"""
    SELECT hour_end AS window_end, count(DISTINCT {_bitmap_index_sql("29")}) AS uv FROM {_VISITS} GROUP BY 1
"""

RUNNING_UNIQUE_VISITORS = f"""
    SELECT seq, hour_end AS window_end,
        count(DISTINCT slot) OVER (PARTITION BY hour_end ORDER BY seq) AS uv
    FROM (SELECT *, {_bitmap_index_sql("29")} AS slot FROM {_VISITS})
"""

BITMAP_SIZE_ACCURACY = f"""
    SELECT hour_end AS window_end, size_log2, count(DISTINCT user_id) AS uv_exact,
        count(DISTINCT {_bitmap_index_sql("size_log2")}) AS uv_bitmap, uv_exact - uv_bitmap AS lost
    FROM (SELECT DISTINCT hour_end, user_id FROM {_VISITS}),
        (VALUES (12), (16), (20), (27), (29)) AS sizes(size_log2)
    GROUP BY 1, 2
"""

TRAFFIC_DASHBOARD = f"""
    WITH hourly AS (SELECT *, {hour_end()} AS window_end FROM {VIEWS}), leaders AS (
        SELECT window_end, item_id AS top_item_id, count(*) AS views FROM hourly
        WHERE item_id IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) = 1
    )
    SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
        count(DISTINCT item_id) AS items_viewed, top_item_id, coalesce(views, 0) AS top_item_views
    FROM hourly LEFT JOIN leaders USING (window_end) GROUP BY ALL
"""

TRAFFIC_ROLLUP = f"""
    SELECT grain,
        CASE grain WHEN 'hour' THEN date_trunc('hour', ts) WHEN 'day' THEN date_trunc('day', ts)
        END AS period_start,
        all_categories, CASE WHEN NOT all_categories THEN category_id END AS category_id,
        count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM {VIEWS}, (VALUES ('hour'), ('day'), ('all')) AS grains(grain),
        (VALUES (true), (false)) AS scopes(all_categories)
    GROUP BY 1, 2, 3, 4
"""

TRAFFIC_BACKFILL_MERGE = f"""
    SELECT {hour_end()} AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM {CSV_VIEWS} GROUP BY ALL
"""
