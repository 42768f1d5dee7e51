"""SQL fragments shared by the reference queries (DuckDB dialect, UTC time zone).

The queries favour clarity over performance: they explode rows into every window, sort all rows per
key and join entire groups, which keeps them independent of the jobs they validate.
"""


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing U+0000 to U+0020 characters from ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def hour_end(ts: str = "ts") -> str:
    """Return SQL for the end of the clock hour containing ``ts``."""
    return f"(date_trunc('hour', {ts}) + INTERVAL 1 HOUR)"


def sliding_windows_sql(relation: str, size: int, slide: int) -> str:
    """Return SQL that repeats each row of ``relation`` per sliding window, adding ``window_end``.

    ``size`` and ``slide`` are in seconds.
    """
    return f"""(
        SELECT *, to_timestamp((floor(epoch(ts) / {slide}) + step) * {slide}) AS window_end
        FROM {relation}, generate_series(1, {size // slide}) AS steps(step)
    )"""


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that parses ``expr`` as optionally signed digits; null if invalid or out of range."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def trimmed_table_sql(table: str, *columns: str) -> str:
    """Return SQL for the rows of ``table`` with a non-null timestamp, with ``columns`` trimmed."""
    replacements = ", ".join(f"{trim_sql(column)} AS {column}" for column in columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table} WHERE ts IS NOT NULL)"


ACTIONS = trimmed_table_sql("user_behavior", "behavior")
VIEWS = f"(SELECT * FROM {ACTIONS} WHERE behavior = 'pv')"

# Each CSV line with its trimmed fields (f), timestamp and rejection reason (null if valid).
VALIDATED_LINES = f"""(
    SELECT *, CASE
        WHEN width IS NULL THEN 'unknown_feed'
        WHEN line IS NULL OR {trim_sql("line")} = '' THEN 'blank'
        WHEN len(f) < width THEN 'too_few_fields'
        WHEN feed <> 'receipt' AND {parse_integer_sql("f[1]")} IS NULL THEN 'bad_id'
        WHEN feed IN ('behavior', 'ad_click') AND {parse_integer_sql("f[2]")} IS NULL THEN 'bad_id'
        WHEN feed = 'behavior' AND {parse_integer_sql("f[3]", "INTEGER")} IS NULL THEN 'bad_id'
        WHEN ts IS NULL THEN 'bad_time' END AS reason
    FROM (
        SELECT *,
            [{trim_sql("field")} FOR field IN string_split(line, ',')] AS f,
            CASE feed WHEN 'behavior' THEN 5 WHEN 'ad_click' THEN 5 WHEN 'login' THEN 4
                      WHEN 'order' THEN 4 WHEN 'receipt' THEN 3 END AS width,
            {parse_integer_sql("f[width]")} AS seconds,
            to_timestamp(CASE WHEN seconds BETWEEN 0 AND 253402300799 THEN seconds END) AS ts
        FROM csv_line
    )
)"""

CSV_VIEWS = f"""(
    SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id, ts
    FROM {VALIDATED_LINES} WHERE feed = 'behavior' AND reason IS NULL AND f[4] = 'pv'
)"""

# Each access log line with its parse status and any request fields that are present.
VALIDATED_REQUESTS = f"""(
    SELECT seq, t[1] AS ip, t[2] AS user_id, t[6] AS method, t[7] AS url,
        CASE WHEN length(t[4]) = 17 THEN t[4][:6] || '20' || t[4][7:] ELSE t[4] END AS time_text,
        try_strptime(time_text, '%d/%m/%Y:%H:%M:%S') AS moment,
        CASE WHEN strftime(moment, '%d/%m/%Y:%H:%M:%S') = time_text AND year(moment) > 0
             THEN moment::TIMESTAMPTZ END AS ts,
        CASE WHEN url IS NULL THEN 'too_short' WHEN ts IS NULL THEN 'bad_time'
             WHEN url = '' THEN 'no_url' ELSE 'ok' END AS status
    FROM (SELECT seq, [{trim_sql("token")} FOR token IN string_split(line, ' ')] AS t FROM access_log)
)"""
