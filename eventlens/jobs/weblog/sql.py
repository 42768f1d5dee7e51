"""Reference SQL queries for the web log jobs."""

from eventlens.jobs.sql import VALIDATED_REQUESTS, sliding_windows_sql

_REQUESTS = f"""(
    SELECT seq, ip, ts, url,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM {VALIDATED_REQUESTS} WHERE status = 'ok'
)"""
_WINDOWED_REQUESTS = sliding_windows_sql(_REQUESTS, 600, 5)

_TRANSITIONS = f"""(
    SELECT lag(url) OVER client AS from_url, url AS to_url FROM {_REQUESTS}
    WINDOW client AS (PARTITION BY ip ORDER BY ts, seq)
    QUALIFY epoch(ts) - epoch(lag(ts) OVER client) < 1800
)"""


def _top_five_urls_sql(condition: str) -> str:
    return f"""
        SELECT window_end,
            row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, url)::INT AS rank,
            url, count(*) AS cnt
        FROM {_WINDOWED_REQUESTS} WHERE {condition} GROUP BY window_end, url QUALIFY rank <= 5
    """


HOT_URLS = _top_five_urls_sql("true")

HOT_URLS_REPORT = f"""
    SELECT window_end,
        '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0') || chr(10)
        || string_agg(format('NO{{}}: URL={{}} 访问量={{}}', rank, url, cnt), chr(10) ORDER BY rank)
        || chr(10) || repeat('=', 31) AS report
    FROM ({HOT_URLS}) GROUP BY window_end
"""

HOT_URLS_LATE_CUTOFF = _top_five_urls_sql(
    "clock IS NULL OR epoch(clock) < epoch(window_end) + 61"
)

URL_COUNT_REVISIONS = f"""
    SELECT seq, window_end, url, count(*) OVER (PARTITION BY window_end, url ORDER BY seq) AS cnt
    FROM {_WINDOWED_REQUESTS}
    QUALIFY epoch(clock) >= epoch(window_end) + 1 AND epoch(clock) < epoch(window_end) + 61
"""

URL_TRANSITIONS = f"""
    SELECT from_url, to_url, count(*) AS moves,
        moves / sum(count(*)) OVER (PARTITION BY from_url) AS share
    FROM {_TRANSITIONS} GROUP BY from_url, to_url
"""

URL_CLICK_DEPTH = f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT * FROM {_TRANSITIONS}),
    urls AS MATERIALIZED (SELECT url, count(*) AS requests FROM {_REQUESTS} GROUP BY url),
    reached(url, depth) USING KEY (url) AS (
        SELECT url, 0 FROM urls WHERE url = '/'
        UNION ALL
        SELECT DISTINCT to_url, depth + 1 FROM reached JOIN links ON from_url = url
        WHERE to_url NOT IN (SELECT url FROM recurring.reached)
    )
    SELECT url, requests, depth FROM urls LEFT JOIN reached USING (url)
"""

URL_IMPORTANCE = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT from_url, to_url, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
        FROM {_TRANSITIONS} WHERE from_url <> to_url GROUP BY from_url, to_url
    ), scores AS (
        SELECT url, 1 / count(*) OVER () AS score, 0 AS step FROM {_REQUESTS} GROUP BY url
        UNION ALL
        SELECT url, (0.15 + 0.85 * stranded) / count(*) OVER () + 0.85 * coalesce(received, 0),
            step + 1
        FROM scores
        LEFT JOIN (
            SELECT to_url AS url, sum(score * share) AS received
            FROM scores JOIN links ON from_url = scores.url GROUP BY to_url
        ) USING (url), (
            SELECT coalesce(sum(score), 0) AS stranded FROM scores ANTI JOIN links ON from_url = url
        )
        WHERE step < 20
    )
    SELECT url, score FROM scores WHERE step = 20
"""
