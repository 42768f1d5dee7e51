"""Sessionize user events, starting a new session after inactivity longer than ``gap``.

Events are pre-aggregated into short tumbling windows (panes), so even a continuously active crawler
contributes only one row per pane to the per-user merge.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

from eventlens.functions.times import MINUTE, add_duration, window_end
from eventlens.operators.windows import aggregate_per_window
from eventlens.sinks.tables import Table
from eventlens.sources.events import BUY, VIEW, clean_actions
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

SESSION_GAP = 30 * MINUTE
# Bounds the extra latency, beyond the session gap, before a live job emits a session.
MAX_PANE_SIZE = 10 * MINUTE


def user_sessions(behavior: DataFrame, *, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each session's start and end times and its event, view and purchase counts.

    Any behavior type extends a session. Sessions may cross midnight and have no maximum length.
    """
    return _merge_partial_sessions(
        _build_partial_sessions(clean_actions(behavior, "user_id", "ts"), gap), gap
    )


def stream_user_sessions(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    gap: timedelta = SESSION_GAP,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write each session once no further event can extend it."""
    job = StreamJob(spark, output, options)
    pane = min(gap, MAX_PANE_SIZE)
    events = clean_actions(job.events(source, BEHAVIOR, required=["user_id", "ts"]))
    table = Table(spark, f"{output}/sessions")
    open_sessions = job.carry("open_sessions")

    def process_batch(batch: MicroBatch) -> None:
        sessions = batch.also_carried(
            _merge_partial_sessions(open_sessions.added_to(batch, batch.rows), gap)
        )
        is_closed = batch.passed(window_end(add_duration("session_end", gap), pane))
        batch.write(table, sessions.filter(is_closed))
        open_sessions.hand_on(batch, sessions.filter(~is_closed))

    job.run_settled(
        [events.select("user_id", "behavior", "ts")],
        partial(_build_partial_sessions, pane=pane),
        process_batch,
    )
    return table


def _build_partial_sessions(events: DataFrame, pane: timedelta) -> DataFrame:
    """Build one partial session per user and pane. ``pane`` must not exceed the session gap."""
    return aggregate_per_window(
        events,
        pane,
        ["user_id"],
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        count("*").alias("event_count"),
        count_if(col("behavior") == VIEW).alias("pv"),
        count_if(col("behavior") == BUY).alias("buys"),
    ).drop("window_end")


def _merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    exceeds_gap = col("session_start") > add_duration(
        lag("session_end").over(user_window), gap
    )
    return (
        partial_sessions.withColumn("after_pause", when(exceeds_gap, 1))
        .withColumn("session", count("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in ("event_count", "pv", "buys")),
        )
        .drop("session")
    )
