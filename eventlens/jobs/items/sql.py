"""SQL equivalents of the item queries."""

from eventlens.jobs.sql import CSV_VIEWS, VIEWS, hour_end, sliding_windows_sql


def _top_three_items_sql(views: str) -> str:
    return f"""
        SELECT window_end,
            row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id)::INT
                AS rank,
            item_id, count(*) AS cnt
        FROM {sliding_windows_sql(views, 3600, 300)} WHERE item_id IS NOT NULL
        GROUP BY window_end, item_id QUALIFY rank <= 3
    """


HOT_ITEMS = _top_three_items_sql(VIEWS)

HOT_ITEMS_REPORT = f"""
    SELECT window_end,
        '时间，' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0') || chr(10)
        || string_agg(format('No{{}}: 商品ID={{}} 浏览量={{}}', rank, item_id, cnt),
                      chr(10) ORDER BY rank)
        || chr(10) || repeat('=', 36) AS report
    FROM ({_top_three_items_sql(CSV_VIEWS)}) GROUP BY window_end
"""

HOT_ITEM_STREAKS = f"""
    WITH marked AS (
        SELECT *, window_end - lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
            IS DISTINCT FROM INTERVAL 5 MINUTE AS starts
        FROM ({HOT_ITEMS})
    ), numbered AS (
        SELECT *, sum(starts::INT) OVER (PARTITION BY item_id ORDER BY window_end) AS streak
        FROM marked
    )
    SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
        count(*) AS window_count, min(rank) AS best_rank, max(cnt) AS peak_views
    FROM numbered GROUP BY item_id, streak
"""

HOT_ITEMS_BY_CATEGORY = f"""
    SELECT window_end, category_id,
        row_number() OVER (
            PARTITION BY window_end, category_id ORDER BY viewers DESC, cnt DESC, item_id
        )::INT AS rank,
        item_id, viewers, cnt
    FROM (
        SELECT {hour_end()} AS window_end, category_id, item_id,
            count(DISTINCT user_id) AS viewers, count(*) AS cnt
        FROM {VIEWS} WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
        GROUP BY ALL
    ) QUALIFY rank <= 3
"""

TRENDING_ITEMS = f"""
    WITH hourly AS (
        SELECT {hour_end()} AS window_end, item_id, count(*) AS cnt
        FROM {VIEWS} WHERE item_id IS NOT NULL GROUP BY ALL
    ), gains AS (
        SELECT h.*, coalesce(p.cnt, 0) AS previous_cnt, h.cnt - previous_cnt AS gain
        FROM hourly h LEFT JOIN hourly p
            ON p.item_id = h.item_id AND p.window_end = h.window_end - INTERVAL 1 HOUR
    )
    SELECT window_end,
        row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id)::INT AS rank,
        item_id, cnt, previous_cnt, gain
    FROM gains WHERE gain > 0 QUALIFY rank <= 3
"""
