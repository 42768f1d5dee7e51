"""Plain SQL equivalents of the JSON message jobs."""


def _parse_documents_sql(table: str) -> str:
    return f"""(
        SELECT DISTINCT seq, message,
            CASE WHEN json_type(try_cast(message AS JSON)) = 'OBJECT' THEN message END::JSON AS doc
        FROM {table}
    )"""


def _json_string_sql(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END"


def _json_integer_sql(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT')
        THEN try_cast(({value}) ->> '$' AS BIGINT) END"""


def _type_mismatch_sql(value: str, typed_value: str) -> str:
    return f"(json_type({value}) <> 'NULL' AND {typed_value} IS NULL)"


_PACKAGE = "e -> 'package'"
_TIME = "e -> 'activetime'"

_USAGE_MESSAGES = f"""(
    SELECT seq, message, {_json_integer_sql("doc -> 'userId'")} AS user_id, {_json_string_sql("doc -> 'day'")} AS day,
        CASE WHEN json_type(doc -> 'data') = 'ARRAY' THEN [
            {{'package': {_json_string_sql(_PACKAGE)}, 'activetime': {_json_integer_sql(_TIME)}}}
            FOR e IN elements
        ] END AS entries,
        [CASE WHEN json_type(elements[i]) = 'OBJECT' THEN e END FOR e, i IN entries] AS data,
        CASE
            WHEN doc IS NULL THEN 'not_an_object'
            WHEN NOT json_keys(doc) @> ['userId', 'day', 'data'] OR list_bool_or([
                json_type(e) = 'OBJECT' AND NOT json_keys(e) @> ['package', 'activetime']
                FOR e IN elements
            ]) THEN 'missing_field'
            WHEN {_type_mismatch_sql("doc -> 'userId'", "user_id")} OR {_type_mismatch_sql("doc -> 'day'", "day")}
                OR {_type_mismatch_sql("doc -> 'data'", "entries")} OR list_bool_or([
                    json_type(e) NOT IN ('OBJECT', 'NULL')
                    OR {_type_mismatch_sql(_PACKAGE, _json_string_sql(_PACKAGE))}
                    OR {_type_mismatch_sql(_TIME, _json_integer_sql(_TIME))}
                    FOR e IN elements
                ]) THEN 'wrong_type'
        END AS reason
    FROM (SELECT *, doc -> '$.data[*]' AS elements FROM {_parse_documents_sql("userlog_message")})
)"""
_VALID_USAGE_MESSAGES = (
    f"(SELECT seq, user_id, day, data FROM {_USAGE_MESSAGES} WHERE reason IS NULL)"
)

USERLOG_TABLE_QUERY = (
    f"SELECT seq, true AS is_insert, user_id, day, data FROM {_VALID_USAGE_MESSAGES}"
)

USERLOG_REJECTS = (
    f"SELECT seq, message, reason FROM {_USAGE_MESSAGES} WHERE reason IS NOT NULL"
)

USERLOG_USAGE_UPSERT = f"""
    SELECT user_id, day, messages, list_unique([e.package FOR e IN entries])::BIGINT AS packages,
        coalesce(list_sum([e.activetime FOR e IN entries]), 0)::BIGINT AS active_time
    FROM (
        SELECT user_id, day, count(*) AS messages, flatten(list(coalesce(data, []))) AS entries
        FROM {_VALID_USAGE_MESSAGES} WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id, day
    )
"""

USERLOG_TOP_PACKAGES = f"""
    SELECT day,
        row_number() OVER (PARTITION BY day ORDER BY active_time DESC, package)::INT AS rank,
        package, active_time, user_count
    FROM (
        SELECT day, package, sum(activetime)::BIGINT AS active_time,
            count(DISTINCT user_id) AS user_count
        FROM (SELECT user_id, day, unnest(data, recursive := true) FROM {_VALID_USAGE_MESSAGES})
        WHERE day IS NOT NULL AND package IS NOT NULL AND activetime IS NOT NULL GROUP BY ALL
    ) QUALIFY rank <= 5
"""

_DEVICES = f"""(
    SELECT seq, doc IS NOT NULL AS is_object, {_json_string_sql("doc -> '$.host'")} AS host,
        {_json_string_sql("doc -> '$.device.tid'")} AS tid, {_json_string_sql("doc -> '$.device.os'")} AS os,
        {_json_string_sql("doc -> '$.device.sdk'")} AS sdk, {_json_integer_sql("doc -> '$.ts'")} AS ts_ms,
        {_json_integer_sql("doc -> '$.time'")} AS time_ms, message
    FROM {_parse_documents_sql("device_message")}
)"""

# All extracted columns except the nested object, whose whitespace and key order may vary.
DEVICE_SCALAR_FIELDS = f"SELECT * EXCLUDE (message) FROM {_DEVICES}"

LATEST_DEVICE_MESSAGE = f"""
    SELECT tid, seq, message FROM {_DEVICES} WHERE tid <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY tid)
"""

DEVICE_SDK_ADOPTION = f"""
    SELECT os, sdk, count(*) AS devices, count(*) FILTER (versions > 1) AS switched
    FROM (
        SELECT os, sdk, count(DISTINCT sdk) OVER (PARTITION BY tid) AS versions
        FROM {_DEVICES} WHERE tid <> '' AND sdk <> '' QUALIFY seq = max(seq) OVER (PARTITION BY tid)
    ) GROUP BY os, sdk
"""

DEVICE_JSON_PROFILE = f"""
    WITH RECURSIVE nodes AS (
        SELECT seq, '$' AS path, doc AS node FROM {_parse_documents_sql("device_message")}
        UNION ALL
        SELECT seq, n.path || '.' || member.key, member.value
        FROM (FROM nodes WHERE json_type(node) = 'OBJECT') n, json_each(node) AS member
    )
    SELECT path,
        CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             WHEN json_type(node) = 'VARCHAR' THEN 'string'
             ELSE lower(coalesce(json_type(node), 'NULL')) END AS value_type,
        count(DISTINCT seq) AS messages, min(seq) AS first_seq
    FROM nodes WHERE path <> '$' GROUP BY ALL
"""
