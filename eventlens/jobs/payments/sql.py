"""Reference SQL queries for the payment jobs."""

from eventlens.jobs.orders.sql import ORDER_EVENTS
from eventlens.jobs.sql import trimmed_table_sql

_PAYMENTS = f"(FROM {ORDER_EVENTS} WHERE tx_id <> '')"
_RECEIPTS = f"(FROM {trimmed_table_sql('receipt_event', 'tx_id', 'pay_channel')} WHERE tx_id <> '')"
_MATCH_CONDITION = "p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - INTERVAL 5 SECOND AND p.ts + INTERVAL 5 SECOND"


def _nearest_counterpart_sql(left: str, right: str) -> str:
    return f"""(
        SELECT a.*, b.ts AS nearest_ts, abs(epoch_us(a.ts) - epoch_us(b.ts)) / 1e6 AS distance
        FROM {left} a LEFT JOIN {right} b USING (tx_id)
        QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY distance, b.ts) = 1
    )"""


TX_RECONCILE = f"""
    SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, p.order_id, p.ts AS pay_ts,
        r.seq AS receipt_seq, r.pay_channel, r.ts AS receipt_ts,
        CASE WHEN r.seq IS NULL THEN 'unmatched_pay' WHEN p.seq IS NULL THEN 'unmatched_receipt'
             ELSE 'matched' END AS status
    FROM {_PAYMENTS} p FULL JOIN {_RECEIPTS} r ON {_MATCH_CONDITION}
"""

TX_MATCH = f"SELECT * EXCLUDE (status) FROM ({TX_RECONCILE}) WHERE status = 'matched'"

TX_UNMATCHED = f"""
    SELECT side, seq, tx_id, ts,
        CASE WHEN nearest_ts IS NULL THEN 'no_counterpart' ELSE 'outside_tolerance' END AS reason,
        nearest_ts
    FROM (
        SELECT 'pay' AS side, * FROM {_nearest_counterpart_sql(_PAYMENTS, _RECEIPTS)}
        UNION ALL BY NAME
        SELECT 'receipt' AS side, * FROM {_nearest_counterpart_sql(_RECEIPTS, _PAYMENTS)}
    ) WHERE distance IS NULL OR distance > 5
"""

PAY_CHANNEL_DAILY = f"""
    SELECT ts::DATE AS day, pay_channel, count(*) AS receipts,
        count(*) FILTER (distance <= 5) AS matched, count(*) FILTER (distance > 5) AS off_time,
        count(*) FILTER (distance IS NULL) AS without_pay, avg(distance) AS mean_abs_lag_seconds
    FROM {_nearest_counterpart_sql(_RECEIPTS, _PAYMENTS)} GROUP BY ALL
"""

TX_RECONCILE_BY_ID = f"""
    SELECT tx_id, coalesce(p.n, 0) AS pays, coalesce(r.n, 0) AS receipts,
        coalesce(p.orders, 0) AS order_count, p.ts AS first_pay_ts, r.ts AS first_receipt_ts,
        CASE WHEN r.n IS NULL THEN 'unmatched_pay' WHEN p.n IS NULL THEN 'unmatched_receipt'
             WHEN p.n + r.n = 2 THEN 'matched' ELSE 'repeated' END AS status
    FROM (
        SELECT tx_id, count(*) AS n, count(DISTINCT order_id) AS orders, min(ts) AS ts
        FROM {_PAYMENTS} GROUP BY tx_id
    ) p FULL JOIN (
        SELECT tx_id, count(*) AS n, min(ts) AS ts FROM {_RECEIPTS} GROUP BY tx_id
    ) r USING (tx_id)
"""

ORDER_SETTLEMENT = f"""
    SELECT order_id, c.ts AS create_ts, p.ts AS pay_ts, p.tx_id, r.ts AS receipt_ts, r.pay_channel,
        CASE WHEN p.ts IS NULL THEN 'unpaid' WHEN p.ts >= c.ts + INTERVAL 15 MINUTE THEN 'paid_late'
             WHEN r.ts IS NULL THEN 'unconfirmed' ELSE 'settled' END AS status
    FROM (
        SELECT order_id, min(ts) AS ts FROM {ORDER_EVENTS}
        WHERE event_type = 'create' AND order_id IS NOT NULL GROUP BY order_id
    ) c
    LEFT JOIN (FROM {ORDER_EVENTS} WHERE event_type = 'pay') p USING (order_id)
    LEFT JOIN {_RECEIPTS} r ON {_MATCH_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY p.ts, p.seq, r.ts, r.seq) = 1
"""

TX_MATCH_ONE_TO_ONE = f"""
    WITH RECURSIVE choices AS MATERIALIZED (
        SELECT p.tx_id, p.seq, list(r.seq ORDER BY r.ts, r.seq) AS options,
            row_number() OVER (PARTITION BY p.tx_id ORDER BY p.ts, p.seq) AS turn
        FROM {_PAYMENTS} p LEFT JOIN {_RECEIPTS} r ON {_MATCH_CONDITION} GROUP BY p.tx_id, p.ts, p.seq
    ), turns AS (
        SELECT tx_id, seq, turn, options[1] AS taken, []::BIGINT[] AS gone
        FROM choices WHERE turn = 1
        UNION ALL
        SELECT c.tx_id, c.seq, c.turn,
            [o FOR o IN options IF NOT list_contains(list_append(gone, taken), o)][1],
            list_append(gone, taken)
        FROM turns t JOIN choices c ON c.tx_id = t.tx_id AND c.turn = t.turn + 1
    )
    SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, r.seq AS receipt_seq,
        CASE WHEN r.seq IS NULL THEN 'unmatched_pay' WHEN p.seq IS NULL THEN 'unmatched_receipt'
             ELSE 'matched' END AS status
    FROM turns p FULL JOIN {_RECEIPTS} r ON r.seq = p.taken
"""
