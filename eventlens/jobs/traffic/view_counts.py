"""Windowed page view counts and averages."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from eventlens.functions.numbers import truncated_div
from eventlens.functions.times import HOUR, MINUTE, epoch_seconds, window_end
from eventlens.operators.scans import over_following, by_time, scan
from eventlens.operators.windows import (
    SlidingWindows,
    aggregate_per_window,
    sliding_sums,
)
from eventlens.plans.hints import broadcast_if_small
from eventlens.plans.lineage import checkpoint_with_count
from eventlens.sinks.tables import Table
from eventlens.sources.events import all_not_null, views
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.streams import Source
from eventlens.streaming.batches import make_table_writer
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from eventlens.streaming.patterns import make_closed_window_writer


def page_views(behavior: DataFrame, *, size: timedelta = HOUR) -> DataFrame:
    """Count page views (``pv``) per ``window_end``.

    Every view with a timestamp is counted, including duplicates and views with a null user or item.
    Empty windows produce no row.
    """
    return _count_views(views(behavior), size)


def stream_page_views(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: timedelta = HOUR,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write each window's page view count when the window closes."""
    job = StreamJob(spark, output, options)
    table = Table(spark, f"{output}/page_views")
    views_df = views(job.events(source, BEHAVIOR, required=["behavior", "ts"])).select(
        "ts"
    )
    job.run_settled(
        [views_df], partial(_count_views, size=size), make_table_writer(table)
    )
    return table


def _count_views(viewed: DataFrame, size: timedelta) -> DataFrame:
    return aggregate_per_window(viewed, size, [], F.count("*").alias("pv"))


def page_views_on_time(behavior: DataFrame, *, size: timedelta = HOUR) -> DataFrame:
    """Count on-time and late page views per window, assuming zero watermark delay.

    A window closes when the first event of any type arrives for a later window. One sequence number
    per window is therefore enough to identify late views without sorting the events.
    """
    first_arrivals = aggregate_per_window(
        behavior.filter(all_not_null("ts")), size, [], F.min("seq").alias("first")
    )
    window_cutoffs = scan(
        first_arrivals.withColumn("ts", col("window_end")),
        [],
        by_time(chunk=1000 * size),
        closed_by=over_following(F.min, col("first")),
    ).select("window_end", "closed_by")
    late_count = count_if(col("seq") > col("closed_by"))
    return (
        views(behavior)
        .withColumn("window_end", window_end("ts", size))
        .join(broadcast_if_small(*checkpoint_with_count(window_cutoffs)), "window_end")
        .groupBy("window_end")
        .agg(
            (F.count("*") - late_count).alias("pv_on_time"), late_count.alias("pv_late")
        )
    )


def window_average(
    behavior: DataFrame,
    *,
    key: str = "category_id",
    value: str = "ts",
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Average the ``value`` column of page views per ``key`` and sliding window.

    Timestamps are averaged as whole epoch seconds into ``mean_seconds``; numeric columns are
    averaged into ``mean``. ``mean_truncated`` is the exact mean truncated to an integer.
    """
    windows = SlidingWindows(size, slide)
    panes = _sum_values_per_pane(views(behavior, key, value), key, value, windows.pane)
    return _compute_sliding_means(
        panes, windows, key, _is_timestamp_column(behavior, value)
    )


def stream_window_average(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    key: str = "category_id",
    value: str = "ts",
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write each sliding window's mean per key when the window closes."""
    job = StreamJob(spark, output, options)
    windows = SlidingWindows(size, slide)
    behavior = job.events(source, BEHAVIOR, required=[key, value, "behavior", "ts"])
    table = Table(spark, f"{output}/window_average")
    compute_means = partial(
        _compute_sliding_means,
        windows=windows,
        key=key,
        of_time=_is_timestamp_column(behavior, value),
    )
    job.run_settled(
        [views(behavior).select(*sorted({key, value, "ts"}))],
        partial(_sum_values_per_pane, key=key, value=value, pane=windows.pane),
        make_closed_window_writer(job, table, windows, compute_means),
    )
    return table


def _is_timestamp_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "timestamp"


def _sum_values_per_pane(
    viewed: DataFrame, key: str, value: str, pane: timedelta
) -> DataFrame:
    numeric_value: Column = (
        epoch_seconds(value) if _is_timestamp_column(viewed, value) else col(value)
    )
    # Sum as decimal: a bigint would overflow after about five billion epoch-second values.
    total = F.sum(numeric_value.cast("decimal(28,6)"))
    return aggregate_per_window(
        viewed, pane, [key], F.count("*").alias("cnt"), total.alias("total")
    )


def _compute_sliding_means(
    panes: DataFrame, windows: SlidingWindows, key: str, of_time: bool
) -> DataFrame:
    total, count = col("total"), col("cnt")
    return sliding_sums(panes, windows, [key], ["total"]).select(
        "window_end",
        key,
        count,
        (total.cast("double") / count).alias("mean_seconds" if of_time else "mean"),
        truncated_div(total, count).alias("mean_truncated"),
    )
