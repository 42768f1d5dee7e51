"""Detect successful logins right after a failure streak, which may indicate a guessed password."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from eventlens.functions.times import MINUTE, add_duration
from eventlens.jobs.logins.attempts import (
    WATERMARK_DELAY,
    extract_login_attempts,
    read_attempt_stream,
)
from eventlens.operators.scans import over_following, by_time, scan
from eventlens.sinks.tables import Table
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions


def login_takeover_alerts(
    logins: DataFrame, *, fails: int = 3, within: timedelta = MINUTE
) -> DataFrame:
    """Return successful logins less than ``within`` after a streak of at least ``fails`` failures.

    A streak is a user's consecutive failures in event-time order, with no limit on its duration.
    Each alert includes the streak's length, start time and distinct IP count. Columns:
    ``success_seq``, ``user_id``, ``success_ts``, ``ip``, ``fails``, ``first_fail_ts``,
    ``fail_ips``.
    """
    return _build_takeover_alerts(
        _get_failures_with_end_event(
            _to_partial_aggregates(extract_login_attempts(logins))
        ),
        fails,
        within,
    )


def stream_login_takeover_alerts(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    fails: int = 3,
    within: timedelta = MINUTE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Stream takeover alerts, keeping each open failure streak in state as one row per IP."""
    job = StreamJob(spark, output, options)
    table = Table(spark, f"{output}/alerts")
    open_streaks = job.carry("open_runs")

    def process_batch(batch: MicroBatch) -> None:
        events = open_streaks.added_to(batch, _to_partial_aggregates(batch.rows))
        failures = batch.also_carried(_get_failures_with_end_event(events))
        batch.write(table, _build_takeover_alerts(failures, fails, within))
        grouped_by_ip = failures.filter("ending IS NULL").groupBy(
            "user_id", "ip", "failed", "succeeded"
        )
        open_streaks.hand_on(
            batch, grouped_by_ip.agg(F.max("seq").alias("seq"), *_streak_aggregates())
        )

    job.run_in_time_order(
        [read_attempt_stream(job, source)], process_batch, wait=WATERMARK_DELAY
    )
    return table


def _to_partial_aggregates(events: DataFrame) -> DataFrame:
    """Convert each event to a partial aggregate: ``fails`` = 1 from ``first_fail_ts`` to ``ts``."""
    return events.withColumns(
        {"fails": lit(1).cast("long"), "first_fail_ts": col("ts")}
    )


def _streak_aggregates() -> list[Column]:
    return [
        F.sum("fails").alias("fails"),
        F.min("first_fail_ts").alias("first_fail_ts"),
        F.max("ts").alias("ts"),
    ]


def _get_failures_with_end_event(events: DataFrame) -> DataFrame:
    """Return each failure with the event that ends its streak (``ending``, null if still open)."""
    end_event = over_following(
        F.min, when(~col("failed"), struct("ts", "seq", "succeeded", "ip"))
    )
    return scan(events, ["user_id"], by_time("seq"), ending=end_event).filter("failed")


def _build_takeover_alerts(
    failures: DataFrame, fails: int, within: timedelta
) -> DataFrame:
    distinct_ip_count = count_distinct(when(col("ip") != "", col("ip"))).alias(
        "fail_ips"
    )
    return (
        failures.filter("ending.succeeded")
        .groupBy(
            col("ending.seq").alias("success_seq"),
            "user_id",
            col("ending.ts").alias("success_ts"),
            col("ending.ip").alias("success_ip"),
        )
        .agg(*_streak_aggregates(), distinct_ip_count)
        .filter(
            (col("fails") >= fails) & (col("success_ts") < add_duration("ts", within))
        )
        .withColumnRenamed("success_ip", "ip")
        .drop("ts")
    )
