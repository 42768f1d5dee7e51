"""App usage reports: active time by user, package and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from eventlens.jobs.messages.typed_table import (
    USAGE_SCHEMA,
    json_sql,
    build_streaming_query,
)
from eventlens.operators.ranking import top_n
from eventlens.sinks.tables import UpsertTable, Table, save_snapshot
from eventlens.sources.json_messages import parse_records
from eventlens.sources.streams import Source
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

# Sum active times as decimals so that extreme values cannot overflow and fail the job. The
# reported total is clamped to the bigint range.
EXACT_TIME_EXPR = "coalesce(sum(cast(entry.activetime AS decimal(20))), 0)"
ACTIVE_TIME_EXPR = (
    f"bigint(least(greatest({EXACT_TIME_EXPR}, {-(2**63)}), {2**63 - 1}))"
)

# Streaming does not support distinct counts. collect_set is bounded by the apps on a user's device.
DAILY_USAGE = f"""
    SELECT userId AS user_id, day,
           count_if(coalesce(position, 0) = 0) AS messages,
           bigint(size(collect_set(entry.package))) AS packages,
           {ACTIVE_TIME_EXPR} AS active_time
    FROM userlog LATERAL VIEW OUTER posexplode(data) AS position, entry
    WHERE userId IS NOT NULL AND day IS NOT NULL
    GROUP BY userId, day
"""

PACKAGE_USAGE = f"""
    SELECT day, entry.package, {ACTIVE_TIME_EXPR} AS active_time, {EXACT_TIME_EXPR} AS exact_time,
           count(DISTINCT userId) AS user_count
    FROM userlog LATERAL VIEW explode(data) AS entry
    WHERE day IS NOT NULL AND entry.package IS NOT NULL AND entry.activetime IS NOT NULL
    GROUP BY day, entry.package
"""


def userlog_usage(messages: DataFrame) -> DataFrame:
    """Return the message count, distinct package count and total active time per user and day.

    ``day`` is the raw string from the message. Messages without a user or day are excluded.
    Totals are clamped to the ``bigint`` range.
    """
    return json_sql(messages, sql=DAILY_USAGE)


def stream_userlog_usage(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Upsert daily usage into a table keyed by user and day."""
    job = StreamJob(spark, output, options)
    table = UpsertTable(spark, f"{output}/daily_usage", ["user_id", "day"])
    return job.run_into(
        table, build_streaming_query(job, source, DAILY_USAGE), mode="update"
    )


def userlog_top_packages(messages: DataFrame, *, top: int = 5) -> DataFrame:
    """Return the top packages per day by active time, with their distinct user counts.

    Ranking uses exact totals, while reported totals are clamped to the ``bigint`` range.
    """
    packages = json_sql(messages, sql=PACKAGE_USAGE)
    ranked = top_n(packages, ["day"], [desc("exact_time"), "package"], top)
    return ranked.select("day", "rank", "package", "active_time", "user_count")


def userlog_rejects(messages: DataFrame, *, schema: str = USAGE_SCHEMA) -> DataFrame:
    """Return messages that fail validation against ``schema``, each with its ``reason``.

    A JSON null is valid, but an absent field is ``missing_field``. Quoted or fractional numbers in
    an integer field are ``wrong_type``, and malformed JSON is ``not_an_object``.
    """
    invalid_records = parse_records(messages, schema).filter("reason IS NOT NULL")
    return invalid_records.select("seq", "message", "reason").distinct()


def save_userlog_rejects(
    messages: DataFrame, output: str, *, schema: str = USAGE_SCHEMA
) -> Table:
    """Save messages that fail validation against ``schema`` to a quarantine table."""
    return save_snapshot(
        userlog_rejects(messages, schema=schema), f"{output}/quarantine"
    )
