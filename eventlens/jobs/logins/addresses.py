"""IP-based detection of multi-account attacks that per-user alerts miss."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from eventlens.functions.text import trimmed
from eventlens.functions.times import MINUTE
from eventlens.jobs.logins.attempts import (
    WATERMARK_DELAY,
    FAIL,
    extract_login_attempts,
    read_attempt_stream,
)
from eventlens.operators.graphs import connected_components
from eventlens.operators.windows import (
    SlidingWindows,
    explode_windows,
    pane_spans,
    aggregate_per_window,
)
from eventlens.plans.lineage import checkpoint
from eventlens.sinks.tables import Table
from eventlens.sources.events import all_not_null
from eventlens.sources.streams import Source
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from eventlens.streaming.patterns import make_closed_window_writer

WINDOW_SIZE = 10 * MINUTE
SLIDE = 5 * MINUTE


def login_fail_by_ip(
    logins: DataFrame,
    *,
    users: int = 5,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = SLIDE,
) -> DataFrame:
    """Return IPs with failed logins on at least ``users`` accounts within a sliding window.

    The IP's ``successes`` in the window help distinguish an attack from a busy shared gateway.
    """
    windows = SlidingWindows(size, slide)
    return _build_ip_alerts(
        _count_attempts_per_pane(
            _filter_attempts_with_ip(extract_login_attempts(logins)), windows.pane
        ),
        windows,
        users,
    )


def stream_login_fail_by_ip(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    users: int = 5,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = SLIDE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Alert on IPs with failed logins on at least ``users`` accounts as each window closes."""
    job = StreamJob(spark, output, options)
    windows = SlidingWindows(size, slide)
    events = _filter_attempts_with_ip(read_attempt_stream(job, source)).drop("seq")
    table = Table(spark, f"{output}/alerts")
    process_batch = make_closed_window_writer(
        job, table, windows, lambda panes: _build_ip_alerts(panes, windows, users)
    )
    job.run_settled(
        [events],
        partial(_count_attempts_per_pane, pane=windows.pane),
        process_batch,
        wait=WATERMARK_DELAY,
    )
    return table


def _filter_attempts_with_ip(events: DataFrame) -> DataFrame:
    return events.filter((col("ip") != "") & (col("failed") | col("succeeded")))


def _count_attempts_per_pane(events: DataFrame, pane: timedelta) -> DataFrame:
    """Count attempts per pane, IP and ``victim``. Successes are grouped under a null victim."""
    return aggregate_per_window(
        events.withColumn("victim", when(col("failed"), col("user_id"))),
        pane,
        ["ip", "victim"],
        count_if("failed").alias("fails"),
        count_if("succeeded").alias("successes"),
    )


def _build_ip_alerts(
    panes: DataFrame, windows: SlidingWindows, users: int
) -> DataFrame:
    return (
        explode_windows(pane_spans(panes, windows), windows)
        .groupBy("window_end", "ip")
        .agg(
            count_distinct("victim").alias("failed_users"),
            F.sum("fails").alias("fails"),
            F.sum("successes").alias("successes"),
        )
        .filter(col("failed_users") >= users)
    )


def login_attack_rings(logins: DataFrame) -> DataFrame:
    """Find rings: connected components of accounts linked by failed logins from shared IPs.

    A ring is identified by its lowest user id. Each user gets an edge only to the lowest user id
    on the same IP, which yields the same components as connecting all pairs.
    """
    failures = logins.filter(all_not_null("user_id") & (trimmed("event_type") == FAIL))
    user_ips = failures.select("user_id", trimmed("ip").alias("ip")).filter(
        col("ip") != ""
    )
    user_ips = checkpoint(user_ips.distinct())
    min_user_per_ip = user_ips.groupBy("ip").agg(F.min("user_id").alias("node"))
    edges = user_ips.join(min_user_per_ip, "ip").selectExpr(
        "user_id AS src", "node AS dst"
    )
    ip_counts = min_user_per_ip.groupBy("node").agg(count("*").alias("addresses"))
    members = checkpoint(connected_components(edges).join(ip_counts, "node", "left"))
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        count("*").alias("ring_users"),
        F.sum("addresses").alias("ring_ips"),
    )
    return members.join(rings, "component").select(
        col("node").alias("user_id"), "ring_id", "ring_users", "ring_ips"
    )
