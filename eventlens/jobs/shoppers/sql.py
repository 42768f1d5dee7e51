"""Reference SQL queries for the shopper jobs with exact results."""

from eventlens.jobs.sql import ACTIONS, VIEWS, trimmed_table_sql

_EVENTS = f"""
    events AS (
        SELECT *, row_number() OVER (ORDER BY ts, seq) AS place FROM {ACTIONS}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    )
"""


def _next_funnel_step_sql(previous_step: str, behaviors: str) -> str:
    return f"""(
        SELECT user_id, item_id, min(e.place) AS place
        FROM events e JOIN {previous_step} s USING (user_id, item_id)
        WHERE e.behavior IN ({behaviors}) AND e.place > s.place GROUP BY ALL
    )"""


PURCHASE_FUNNEL = f"""
    WITH {_EVENTS},
    looks AS (
        SELECT user_id, item_id, min(place) AS place FROM events WHERE behavior = 'pv' GROUP BY ALL
    ),
    saves AS {_next_funnel_step_sql("looks", "'cart', 'fav'")},
    buys AS {_next_funnel_step_sql("saves", "'buy'")}
    SELECT item_id, count(*) AS viewed, count(s.place) AS considered, count(b.place) AS bought
    FROM looks LEFT JOIN saves s USING (user_id, item_id) LEFT JOIN buys b USING (user_id, item_id)
    GROUP BY item_id
"""

CART_ABANDONMENT = f"""
    WITH {_EVENTS}
    SELECT c.seq AS cart_seq, c.user_id, c.item_id, c.ts AS cart_ts, min(b.ts) AS buy_ts,
        CASE WHEN buy_ts IS NULL THEN 'abandoned' ELSE 'bought' END AS status
    FROM events c LEFT JOIN (FROM events WHERE behavior = 'buy') b
        ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.place > c.place
        AND b.ts < c.ts + INTERVAL 1 HOUR
    WHERE c.behavior = 'cart' GROUP BY 1, 2, 3, 4
"""

USER_SESSIONS = f"""
    WITH marked AS (
        SELECT *,
            ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS starts
        FROM {ACTIONS} WHERE user_id IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit
        FROM marked
    )
    SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
        count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'buy') AS buys
    FROM numbered GROUP BY user_id, visit
"""

ITEMS_BOUGHT_TOGETHER = f"""
    WITH contents AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS held FROM (
            SELECT DISTINCT user_id, ts::DATE AS day, item_id FROM {ACTIONS}
            WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
        )
    )
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS baskets,
        count(*) / a.held AS confidence,
        count(*) / a.held / b.held * (SELECT count(DISTINCT (user_id, day)) FROM contents) AS lift
    FROM contents a JOIN contents b USING (user_id, day)
    WHERE a.item_id != b.item_id
    GROUP BY a.item_id, b.item_id, a.held, b.held
    HAVING count(*) >= 2
"""

USER_PROFILES = f"""
    WITH events AS (
        SELECT user_id, ts, behavior, false AS is_click FROM {ACTIONS}
        UNION ALL SELECT user_id, ts, NULL, true FROM ad_click
        UNION ALL SELECT user_id, ts, NULL, false FROM login_event
    )
    SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen,
        count(*) FILTER (behavior = 'pv') AS pv,
        count(*) FILTER (behavior = 'buy') AS buys,
        count(*) FILTER (is_click) AS ad_clicks,
        (
            SELECT category_id FROM {VIEWS} v
            WHERE v.user_id = events.user_id AND category_id IS NOT NULL
            GROUP BY category_id ORDER BY count(*) DESC, category_id LIMIT 1
        ) AS top_category_id,
        (
            SELECT ip FROM {trimmed_table_sql("login_event", "ip", "event_type")} l
            WHERE l.user_id = events.user_id AND event_type = 'success' AND ip != ''
            ORDER BY l.ts DESC, seq DESC LIMIT 1
        ) AS last_login_ip
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id
"""
