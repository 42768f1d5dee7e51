"""Reference SQL queries for the exact results of the order jobs."""

from eventlens.jobs.sql import hour_end, trimmed_table_sql

ORDER_EVENTS = trimmed_table_sql("order_event", "event_type", "tx_id")

_ORDERS = f"""(
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
        min(ts) FILTER (event_type = 'pay') AS pay_ts, create_ts + INTERVAL 15 MINUTE AS deadline
    FROM {ORDER_EVENTS} WHERE order_id IS NOT NULL AND event_type IN ('create', 'pay')
    GROUP BY order_id
)"""
_CREATED_ORDERS = f"(FROM {_ORDERS} WHERE create_ts IS NOT NULL)"

ORDER_TIMEOUT = f"""
    SELECT c.seq AS create_seq, c.order_id, c.ts AS create_ts, min(p.ts) AS pay_ts,
        CASE WHEN pay_ts IS NULL THEN 'timeout' ELSE 'payed successfully' END AS result_msg
    FROM {ORDER_EVENTS} c LEFT JOIN (FROM {ORDER_EVENTS} WHERE event_type = 'pay') p
        ON p.order_id = c.order_id AND (p.ts, p.seq) > (c.ts, c.seq)
        AND p.ts < c.ts + INTERVAL 15 MINUTE
    WHERE c.event_type = 'create' AND c.order_id IS NOT NULL GROUP BY 1, 2, 3
"""

ORDER_PAY_STATUS = f"""
    SELECT order_id, create_ts, pay_ts, CASE
        WHEN pay_ts < deadline THEN 'payed successfully'
        WHEN pay_ts >= deadline THEN 'payed but order timeout'
        WHEN pay_ts IS NULL THEN 'created but not found pay'
        ELSE 'payed but not found create' END AS result_msg
    FROM {_ORDERS}
"""

ORDER_DEADLINE_CHECK = f"""
    SELECT order_id, deadline, coalesce(pay_ts < deadline, false) AS paid,
        CASE WHEN paid THEN 'order payed successfully' ELSE 'order payed fail' END AS result_msg
    FROM {_CREATED_ORDERS}
"""

ORDER_STATUS_WITH_GRACE = f"""
    WITH orders AS (
        SELECT *, coalesce(
            pay_ts BETWEEN create_ts - INTERVAL 60 SECOND AND create_ts + INTERVAL 16 MINUTE, false
        ) AS paired
        FROM ({ORDER_PAY_STATUS})
    )
    SELECT order_id, result_msg, create_ts, pay_ts FROM orders WHERE paired
    UNION ALL
    SELECT order_id, 'created but not found pay', create_ts, NULL
    FROM orders WHERE NOT paired AND create_ts IS NOT NULL
    UNION ALL
    SELECT order_id, 'payed but not found create', NULL, pay_ts
    FROM orders WHERE NOT paired AND pay_ts IS NOT NULL
"""

ORDER_CONVERSION_HOURLY = f"""
    SELECT {hour_end("create_ts")} AS window_end, count(*) AS created,
        count(*) FILTER (pay_ts < deadline) AS paid,
        count(*) FILTER (pay_ts >= deadline) AS paid_late,
        count(*) FILTER (pay_ts IS NULL) AS unpaid, (paid_late + unpaid) / created AS timeout_rate,
        avg(greatest(epoch_us(pay_ts) - epoch_us(create_ts), 0) / 1e6) FILTER (pay_ts < deadline)
            AS mean_wait_seconds
    FROM {_CREATED_ORDERS} GROUP BY 1
"""

OPEN_ORDER_BACKLOG = f"""
    WITH changes AS (
        SELECT create_ts AS ts, 1 AS change FROM {_CREATED_ORDERS}
        UNION ALL
        SELECT greatest(create_ts, least(coalesce(pay_ts, deadline), deadline)), -1 FROM {_CREATED_ORDERS}
    )
    SELECT date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
        count(*) FILTER (change = 1) AS opened, count(*) FILTER (change = -1) AS closed,
        (sum(sum(change)) OVER (ORDER BY window_end))::BIGINT AS still_open
    FROM changes GROUP BY 1
"""
