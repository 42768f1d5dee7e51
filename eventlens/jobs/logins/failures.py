"""Alerts for a user's failed logins in quick succession.

Any other event for the same user, even one with a null type, breaks a sequence of failures.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, max_by, struct

from eventlens.functions.times import SECOND, add_duration
from eventlens.jobs.logins.attempts import (
    WATERMARK_DELAY,
    extract_login_attempts,
    read_attempt_stream,
)
from eventlens.operators.bursts import bursts
from eventlens.operators.scans import over_preceding, by_arrival, scan
from eventlens.operators.sequences import find_streaks
from eventlens.sinks.tables import Table
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch, make_table_writer
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

log = logging.getLogger(__name__)

FAILURE_WINDOW = 2 * SECOND
REQUIRED_COLUMNS = ("seq", "user_id", "ts", "failed")

# Fixed message templates for the three alert types.
CONSECUTIVE_MESSAGE = "login fail in {seconds:g} seconds."
PATTERN_MESSAGE = "login fail"
BURST_MESSAGE = "login fail in {seconds:g} seconds for %d times"


def login_fail_consecutive(
    logins: DataFrame, *, within: timedelta = FAILURE_WINDOW
) -> DataFrame:
    """Detect two consecutive failures in arrival order, the second less than ``within`` later.

    There is no event-time reordering, so an older failure that arrives second always alerts.
    """
    return _build_arrival_order_alerts(extract_login_attempts(logins), within)


def stream_login_fail_consecutive(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    within: timedelta = FAILURE_WINDOW,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Alert on two failures in quick succession, with no event-time cutoff for late data.

    A live job alerts as soon as the second failure arrives and requires micro-batches in ``seq``
    order. Rows at or below the highest processed ``seq`` go to ``<output>/out_of_order`` with a
    warning. A non-live job accepts rows in any order and evaluates them at the end of the input.
    """
    job = StreamJob(spark, output, options)
    table = Table(spark, f"{output}/alerts")
    last_failure_state = job.carry("last_failures")
    last_seq_state = job.carry("last_seq")
    out_of_order_table = Table(spark, f"{output}/out_of_order")

    def enforce_seq_order(batch: MicroBatch) -> DataFrame:
        events = batch.reused(batch.rows)
        previous_state = last_seq_state.received(batch)
        seen_seqs = last_seq_state.added_to(batch, events.select("seq"))
        last_seq_state.hand_on(batch, seen_seqs.agg(F.max("seq").alias("seq")))
        if previous_state is None or (last_seq := previous_state.first().seq) is None:
            return events
        out_of_order_events = events.filter(col("seq") <= last_seq)
        if not out_of_order_events.isEmpty():
            out_of_order_table.write(out_of_order_events, batch.id)
            log.warning(
                "micro-batch %d set aside rows from before seq %d", batch.id, last_seq
            )
        return events.filter(col("seq") > last_seq)

    def process_batch(batch: MicroBatch) -> None:
        events = last_failure_state.added_to(batch, enforce_seq_order(batch))
        batch.write(table, _build_arrival_order_alerts(events, within))
        last_event_aggs = (
            max_by(name, "seq").alias(name) for name in ("seq", "ts", "failed")
        )
        last_failure_state.hand_on(
            batch, events.groupBy("user_id").agg(*last_event_aggs).filter("failed")
        )

    logins = read_attempt_stream(job, source).select(*REQUIRED_COLUMNS)
    if options.live:
        job.run_stateless(logins, process_batch)
    else:
        job.run_at_end(
            logins,
            make_table_writer(
                table, lambda events: _build_arrival_order_alerts(events, within)
            ),
        )
    return table


def login_fail_pattern(
    logins: DataFrame, *, fails: int = 2, within: timedelta = FAILURE_WINDOW
) -> DataFrame:
    """Detect ``fails`` consecutive failures in event-time order that span less than ``within``.

    Matches can overlap, so three failures in quick succession produce two alerts by default.
    """
    return _build_streak_alerts(extract_login_attempts(logins), fails, within)


def stream_login_fail_pattern(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    fails: int = 2,
    within: timedelta = FAILURE_WINDOW,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Alert on failures in quick succession once the watermark rules out an intervening event."""
    job = StreamJob(spark, output, options)
    table = Table(spark, f"{output}/alerts")
    recent_event_state = job.carry("recent_events")

    def process_batch(batch: MicroBatch) -> None:
        events = recent_event_state.added_to(batch, batch.rows)
        alerts = _build_streak_alerts(events, fails, within)
        batch.write(table, alerts.filter(batch.just_passed("last_fail_ts")))
        recent_event_state.hand_on(
            batch, events.filter(~batch.passed(add_duration("ts", within)))
        )

    job.run_in_time_order(
        [read_attempt_stream(job, source).select(*REQUIRED_COLUMNS)],
        process_batch,
        wait=WATERMARK_DELAY,
    )
    return table


def login_fail_burst(
    logins: DataFrame, *, fails: int = 2, within: timedelta = FAILURE_WINDOW
) -> DataFrame:
    """Return one alert per burst of at least ``fails`` failures up to ``within`` after the first.

    Bursts do not overlap, and any non-failure event in a burst's window discards the burst.
    """
    failure_bursts = bursts(
        extract_login_attempts(logins), ["user_id"], col("failed"), within
    )
    return _build_burst_alerts(failure_bursts, fails, within)


def stream_login_fail_burst(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    fails: int = 2,
    within: timedelta = FAILURE_WINDOW,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Alert on each failure burst when its window closes, even if the user has no more events."""
    job = StreamJob(spark, output, options)
    table = Table(spark, f"{output}/alerts")
    open_burst_state = job.carry("open_bursts")

    def process_batch(batch: MicroBatch) -> None:
        events = open_burst_state.added_to(batch, batch.rows)
        failure_bursts = batch.also_carried(
            bursts(events, ["user_id"], col("failed"), within)
        )
        is_closed = batch.passed(add_duration("first_ts", within))
        batch.write(
            table, _build_burst_alerts(failure_bursts.filter(is_closed), fails, within)
        )
        recent_events = events.filter(~batch.passed(add_duration("ts", within)))
        open_burst_events = recent_events.join(
            failure_bursts.filter(~is_closed), "user_id"
        ).filter("ts >= first_ts")
        open_burst_state.hand_on(batch, open_burst_events.select(*REQUIRED_COLUMNS))

    job.run_in_time_order(
        [read_attempt_stream(job, source).select(*REQUIRED_COLUMNS)],
        process_batch,
        wait=WATERMARK_DELAY,
    )
    return table


def _build_arrival_order_alerts(events: DataFrame, within: timedelta) -> DataFrame:
    previous_event = over_preceding(F.max, struct("seq", "ts", "failed"))
    failure_pairs = (
        scan(events, ["user_id"], by_arrival(), previous=previous_event)
        .withColumn("first_ts", col("previous.ts"))
        .filter("failed AND previous.failed")
        .filter(col("ts") < add_duration("first_ts", within))
    )
    return _format_alerts(
        failure_pairs, CONSECUTIVE_MESSAGE.format(seconds=within.total_seconds())
    )


def _build_streak_alerts(events: DataFrame, fails: int, within: timedelta) -> DataFrame:
    return _format_alerts(
        find_streaks(events, ["user_id"], col("failed"), fails, within), PATTERN_MESSAGE
    )


def _format_alerts(last_failures: DataFrame, message: str) -> DataFrame:
    return last_failures.select(
        "user_id",
        col("seq").alias("last_seq"),
        col("first_ts").alias("first_fail_ts"),
        col("ts").alias("last_fail_ts"),
        lit(message).alias("msg"),
    )


def _build_burst_alerts(
    failure_bursts: DataFrame, fails: int, within: timedelta
) -> DataFrame:
    message = format_string(
        BURST_MESSAGE.format(seconds=within.total_seconds()), "hits"
    )
    return failure_bursts.filter(col("hits") >= fails).select(
        "user_id",
        col("first_ts").alias("first_fail_ts"),
        col("last_ts").alias("last_fail_ts"),
        col("hits").alias("fails"),
        message.alias("msg"),
    )
