"""Sliding-window counts of marketing events, excluding uninstalls.

Columns: ``window_start``, ``window_end``, ``channel``, ``behavior``, ``cnt``.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventlens.functions.times import HOUR, SECOND, add_duration
from eventlens.jobs.marketing.journeys import UNINSTALL
from eventlens.operators.windows import SlidingWindows, count_per_window, sliding_sums
from eventlens.sinks.tables import Table
from eventlens.sources.events import all_not_null
from eventlens.sources.feeds import MARKETING
from eventlens.sources.streams import Source
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from eventlens.streaming.patterns import make_closed_window_writer

SLIDE = 10 * SECOND
GROUP_KEYS = ("channel", "behavior")
# Placeholder channel and behavior values for total rows.
TOTAL_LABELS = {"channel": "app marketing", "behavior": "total"}


def marketing_by_channel(
    marketing: DataFrame, *, size: timedelta = HOUR, slide: timedelta = SLIDE
) -> DataFrame:
    """Count marketing events per sliding window, channel and behavior.

    Unknown behaviors and null or empty channels each form their own group.
    """
    windows = SlidingWindows(size, slide)
    return _sum_panes(
        count_per_window(
            _filter_countable_events(marketing), windows.pane, *GROUP_KEYS
        ),
        windows,
    )


def marketing_total(
    marketing: DataFrame, *, size: timedelta = HOUR, slide: timedelta = SLIDE
) -> DataFrame:
    """Count marketing events per sliding window."""
    return marketing_by_channel(
        _label_events_as_total(marketing), size=size, slide=slide
    )


def stream_marketing_by_channel(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: timedelta = HOUR,
    slide: timedelta = SLIDE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write event counts per channel and behavior as each sliding window closes."""
    return _run_streaming_counts(
        StreamJob(spark, output, options),
        source,
        _filter_countable_events,
        SlidingWindows(size, slide),
    )


def stream_marketing_total(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: timedelta = HOUR,
    slide: timedelta = SLIDE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write the total marketing event count as each sliding window closes."""
    return _run_streaming_counts(
        StreamJob(spark, output, options),
        source,
        _label_events_as_total,
        SlidingWindows(size, slide),
    )


def _run_streaming_counts(
    job: StreamJob,
    source: Source,
    transform: Callable[[DataFrame], DataFrame],
    windows: SlidingWindows,
) -> Table:
    events = transform(job.events(source, MARKETING, required=["behavior", "ts"]))
    table = Table(job.spark, f"{job.output}/marketing_counts")
    job.run_settled(
        [events.select(*GROUP_KEYS, "ts")],
        lambda df: count_per_window(df, windows.pane, *GROUP_KEYS),
        make_closed_window_writer(
            job, table, windows, lambda panes: _sum_panes(panes, windows)
        ),
    )
    return table


def _filter_countable_events(marketing: DataFrame) -> DataFrame:
    return marketing.filter(all_not_null("ts") & (col("behavior") != UNINSTALL))


def _label_events_as_total(marketing: DataFrame) -> DataFrame:
    labels = {column: lit(label) for column, label in TOTAL_LABELS.items()}
    return _filter_countable_events(marketing).withColumns(labels)


def _sum_panes(panes: DataFrame, windows: SlidingWindows) -> DataFrame:
    window_start = add_duration("window_end", -windows.size).alias("window_start")
    return sliding_sums(panes, windows, GROUP_KEYS).select(
        window_start, "window_end", *GROUP_KEYS, "cnt"
    )
