"""Exact unique visitor counts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff

from eventlens.functions.times import HOUR, MINUTE, utc_day
from eventlens.operators.windows import (
    SlidingWindows,
    count_per_window,
    sliding_distinct_counts,
)
from eventlens.sinks.tables import Table
from eventlens.sources.events import views
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.streams import Source
from eventlens.streaming.batches import make_table_writer
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from eventlens.streaming.patterns import make_closed_window_writer

VISIT_FIELDS = ("user_id", "behavior", "ts")


def read_visit_stream(job: StreamJob, source: Source) -> DataFrame:
    """Read the stream of page views with a non-null ``user_id``."""
    return views(job.events(source, BEHAVIOR, required=VISIT_FIELDS)).select(
        "user_id", "ts"
    )


def unique_visitors(behavior: DataFrame, *, size: timedelta = HOUR) -> DataFrame:
    """Count distinct users with a page view (``uv``) per ``window_end``."""
    return _count_visitors(_deduplicate_visitors(views(behavior, "user_id"), size))


def stream_unique_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: timedelta = HOUR,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write each window's exact unique visitor count when the window closes."""
    job = StreamJob(spark, output, options)
    table = Table(spark, f"{output}/unique_visitors")
    write_batch = make_table_writer(table, _count_visitors)
    job.run_settled(
        [read_visit_stream(job, source)],
        partial(_deduplicate_visitors, size=size),
        write_batch,
    )
    return table


def sliding_unique_visitors(
    behavior: DataFrame, *, size: timedelta = HOUR, slide: timedelta = 5 * MINUTE
) -> DataFrame:
    """Count unique visitors (``uv``) per sliding window."""
    windows = SlidingWindows(size, slide)
    return _count_sliding_visitors(
        _deduplicate_visitors(views(behavior, "user_id"), windows.pane), windows
    )


def stream_sliding_unique_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write each sliding window's exact unique visitor count when the window closes."""
    job = StreamJob(spark, output, options)
    windows = SlidingWindows(size, slide)
    table = Table(spark, f"{output}/sliding_unique_visitors")
    write_batch = make_closed_window_writer(
        job, table, windows, partial(_count_sliding_visitors, windows=windows)
    )
    job.run_settled(
        [read_visit_stream(job, source)],
        partial(_deduplicate_visitors, size=windows.pane),
        write_batch,
    )
    return table


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """Compute day-by-day retention for daily cohorts of first-time visitors.

    A user's cohort is the UTC date of their earliest view. Columns: ``cohort_day``,
    ``day_offset``, ``visitors``, ``cohort_size``, ``retention``.
    """
    visits = (
        views(behavior, "user_id")
        .select("user_id", utc_day("ts").alias("day"))
        .distinct()
    )
    return (
        visits.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", date_diff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("visitors"))
        # Every cohort member is active on day 0, so the maximum daily count is the cohort size.
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def _deduplicate_visitors(visits: DataFrame, size: timedelta) -> DataFrame:
    return count_per_window(visits, size, "user_id").drop("cnt")


def _count_visitors(visitors: DataFrame) -> DataFrame:
    return visitors.groupBy("window_end").agg(count("*").alias("uv"))


def _count_sliding_visitors(panes: DataFrame, windows: SlidingWindows) -> DataFrame:
    return sliding_distinct_counts(panes, windows, "user_id").withColumnRenamed(
        "cnt", "uv"
    )
