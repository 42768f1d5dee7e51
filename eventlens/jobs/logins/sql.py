"""SQL equivalents of the login queries."""

from eventlens.jobs.ads.sql import AD_BLACKLIST
from eventlens.jobs.sql import ACTIONS, sliding_windows_sql, trim_sql, trimmed_table_sql

_ATTEMPTS = f"(FROM {trimmed_table_sql('login_event', 'ip', 'event_type')} WHERE user_id IS NOT NULL)"


def _failure_pairs_sql(order_by: str, message: str) -> str:
    return f"""
        SELECT user_id, seq AS last_seq, lag(ts) OVER own AS first_fail_ts, ts AS last_fail_ts,
            '{message}' AS msg
        FROM {_ATTEMPTS} WINDOW own AS (PARTITION BY user_id ORDER BY {order_by})
        QUALIFY event_type = 'fail' AND lag(event_type) OVER own = 'fail'
            AND ts < first_fail_ts + INTERVAL 2 SECOND
    """


LOGIN_FAIL_CONSECUTIVE = _failure_pairs_sql("seq", "login fail in 2 seconds.")

LOGIN_FAIL_PATTERN = _failure_pairs_sql("ts, seq", "login fail")

LOGIN_TAKEOVER_ALERTS = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail') OVER (
            PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS run
        FROM {_ATTEMPTS}
    )
    SELECT s.seq AS success_seq, user_id, s.ts AS success_ts, s.ip, count(*) AS fails,
        min(f.ts) AS first_fail_ts, count(DISTINCT nullif(f.ip, '')) AS fail_ips
    FROM numbered s JOIN numbered f USING (user_id, run)
    WHERE s.event_type = 'success' AND f.event_type = 'fail'
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3 AND s.ts < max(f.ts) + INTERVAL 60 SECOND
"""

LOGIN_FAIL_BY_IP = f"""
    SELECT window_end, ip, count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users,
        count(*) FILTER (event_type = 'fail') AS fails,
        count(*) FILTER (event_type = 'success') AS successes
    FROM {sliding_windows_sql(_ATTEMPTS, 600, 300)} WHERE ip <> ''
    GROUP BY window_end, ip HAVING failed_users >= 5
"""

USER_RISK_DAILY = f"""
    WITH alerts AS (
        SELECT user_id, last_fail_ts::DATE AS day, count(*) AS n
        FROM ({LOGIN_FAIL_PATTERN}) GROUP BY ALL
    ), ads AS (
        SELECT user_id, day, count(*) AS n FROM ({AD_BLACKLIST}) GROUP BY ALL
    ), purchases AS (
        SELECT user_id, ts::DATE AS day, count(*) AS n
        FROM {ACTIONS} WHERE behavior = 'buy' GROUP BY ALL
    )
    SELECT user_id, day, coalesce(alerts.n, 0) AS login_alerts,
        coalesce(ads.n, 0) AS blacklisted_ads, coalesce(purchases.n, 0) AS buys
    FROM alerts FULL JOIN ads USING (user_id, day) LEFT JOIN purchases USING (user_id, day)
"""

LOGIN_FAIL_BURST = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT user_id, ts, coalesce(event_type = 'fail', false) AS failed,
            row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS place
        FROM {_ATTEMPTS}
    ), walk AS (
        SELECT *, CASE WHEN failed THEN ts END AS anchor, place AS burst
        FROM numbered WHERE place = 1
        UNION ALL
        SELECT user_id, ts, failed, place, CASE WHEN failed THEN if(is_open, anchor, ts) END,
            if(is_open, burst, place)
        FROM (
            SELECT n.*, anchor, burst, n.ts <= anchor + INTERVAL 2 SECOND AS is_open
            FROM walk w JOIN numbered n ON n.user_id = w.user_id AND n.place = w.place + 1
        )
    )
    SELECT user_id, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts, count(*) AS fails,
        'login fail in 2 seconds for ' || fails || ' times' AS msg
    FROM walk GROUP BY user_id, burst HAVING bool_and(failed) AND fails >= 2
"""

LOGIN_ATTACK_RINGS = f"""
    WITH RECURSIVE uses AS MATERIALIZED (
        SELECT DISTINCT user_id, {trim_sql("ip")} AS address FROM login_event
        WHERE {trim_sql("event_type")} = 'fail' AND user_id IS NOT NULL AND address <> ''
    ), labels(user_id, ring_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, user_id FROM uses
        UNION ALL
        SELECT user_id, min(lowest)
        FROM (SELECT address, min(ring_id) AS lowest FROM labels NATURAL JOIN uses GROUP BY address)
        JOIN uses USING (address) JOIN recurring.labels USING (user_id)
        WHERE lowest < ring_id GROUP BY user_id
    ), rings AS (
        SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT address) AS ring_ips
        FROM labels NATURAL JOIN uses GROUP BY ring_id
    )
    FROM labels NATURAL JOIN rings WHERE ring_users >= 2
"""
