"""Plain SQL equivalents of the marketing jobs."""

from eventlens.jobs.sql import sliding_windows_sql

_WINDOWED_EVENTS = sliding_windows_sql(
    "(SELECT * FROM marketing_event WHERE ts IS NOT NULL AND behavior <> 'UNINSTALL')",
    3600,
    10,
)
_EVENTS = """
    events AS (
        SELECT *, row_number() OVER (ORDER BY ts, seq) AS place FROM marketing_event
        WHERE ts IS NOT NULL AND user_id <> ''
    )
"""

MARKETING_TOTAL = f"""
    SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end,
        'app marketing' AS channel, 'total' AS behavior, count(*) AS cnt
    FROM {_WINDOWED_EVENTS} GROUP BY window_end
"""

MARKETING_BY_CHANNEL = f"""
    SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, channel, behavior,
        count(*) AS cnt
    FROM {_WINDOWED_EVENTS} GROUP BY window_end, channel, behavior
"""


def _next_funnel_step_sql(previous_step: str, behavior: str) -> str:
    return f"""(
        SELECT user_id, min(e.place) AS place FROM events e JOIN {previous_step} s USING (user_id)
        WHERE e.behavior = '{behavior}' AND e.place > s.place GROUP BY user_id
    )"""


MARKETING_FUNNEL = f"""
    WITH {_EVENTS},
    clicks AS (
        SELECT user_id, place, channel FROM events WHERE behavior = 'CLICK'
        QUALIFY place = min(place) OVER (PARTITION BY user_id)
    ),
    downloads AS {_next_funnel_step_sql("clicks", "DOWNLOAD")},
    installs AS {_next_funnel_step_sql("downloads", "INSTALL")},
    uninstalls AS {_next_funnel_step_sql("installs", "UNINSTALL")}
    SELECT channel, count(*) AS clicked, count(d.place) AS downloaded, count(i.place) AS installed,
        count(u.place) AS uninstalled, installed / clicked AS install_rate
    FROM clicks LEFT JOIN downloads d USING (user_id) LEFT JOIN installs i USING (user_id)
        LEFT JOIN uninstalls u USING (user_id)
    GROUP BY channel
"""

INSTALL_ATTRIBUTION = f"""
    WITH {_EVENTS}
    SELECT i.seq AS install_seq, i.user_id, i.ts AS install_ts,
        CASE WHEN i.ts < c.ts + INTERVAL 24 HOUR THEN c.ts END AS click_ts,
        CASE WHEN click_ts IS NOT NULL THEN c.channel END AS click_channel,
        coalesce(u.ts < i.ts + INTERVAL 1 HOUR, false) AS quick_uninstall
    FROM (FROM events WHERE behavior = 'INSTALL') i
    ASOF LEFT JOIN (FROM events WHERE behavior = 'CLICK') c
        ON c.user_id = i.user_id AND i.place > c.place
    ASOF LEFT JOIN (FROM events WHERE behavior = 'UNINSTALL') u
        ON u.user_id = i.user_id AND i.place < u.place
"""
