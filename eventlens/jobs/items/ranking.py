"""Rank the most viewed items per sliding window."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number

from eventlens.functions.times import HOUR, MINUTE, time_bucket_index
from eventlens.operators.reports import ReportLayout
from eventlens.operators.windows import (
    SlidingWindows,
    count_per_window,
    pane_spans,
    sliding_top_n,
)
from eventlens.sinks.tables import Table
from eventlens.sources.events import views
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch, BatchHandler
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from eventlens.streaming.patterns import (
    finalize_closed_windows,
    make_closed_window_writer,
)

TOP_N = 3
SLIDE = 5 * MINUTE

# Fixed report template: a "time" heading, "item id" and "views" for each rank, then a separator.
REPORT_LAYOUT = ReportLayout(
    heading="时间，%s", line="No%d: 商品ID=%d 浏览量=%d", footer="=" * 36
)


def hot_items(
    behavior: DataFrame,
    *,
    top: int = TOP_N,
    size: timedelta = HOUR,
    slide: timedelta = SLIDE,
) -> DataFrame:
    """Return the most viewed items per sliding window, breaking ties by lowest item id.

    Columns: ``window_end``, ``rank``, ``item_id``, ``cnt``.
    """
    windows = SlidingWindows(size, slide)
    return _rank_items(
        _count_views_per_pane(views(behavior, "item_id"), windows.pane), windows, top
    )


def stream_hot_items(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    top: int = TOP_N,
    size: timedelta = HOUR,
    slide: timedelta = SLIDE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write each sliding window's most viewed items when the window closes."""
    job = StreamJob(spark, output, options)
    windows = SlidingWindows(size, slide)
    table = Table(spark, f"{output}/hot_items")
    process_batch = make_closed_window_writer(
        job, table, windows, partial(_rank_items, windows=windows, top=top)
    )
    _run_on_panes(job, source, windows.pane, process_batch)
    return table


def hot_items_report(
    behavior: DataFrame,
    *,
    top: int = TOP_N,
    size: timedelta = HOUR,
    slide: timedelta = SLIDE,
) -> DataFrame:
    """Render each window's most viewed items as text. Columns: ``window_end``, ``report``."""
    return REPORT_LAYOUT.render(
        hot_items(behavior, top=top, size=size, slide=slide), "item_id"
    )


def stream_hot_items_report(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    top: int = TOP_N,
    size: timedelta = HOUR,
    slide: timedelta = SLIDE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write each window's report to a table and to UTF-8 text files when the window closes."""
    job = StreamJob(spark, output, options)
    windows = SlidingWindows(size, slide)
    table = Table(spark, f"{output}/reports")
    text_table = Table(spark, f"{output}/report_text", file_format="text")
    pane_state = job.carry("panes")
    rank_items = partial(_rank_items, windows=windows, top=top)

    def process_batch(batch: MicroBatch) -> None:
        ranking = finalize_closed_windows(
            batch, batch.rows, pane_state, windows, rank_items
        )
        batch.write(table, REPORT_LAYOUT.render(ranking, "item_id"))
        reports = table.read_version(batch.id).sortWithinPartitions("window_end")
        text_table.write(reports.select("report"), batch.id)

    _run_on_panes(job, source, windows.pane, process_batch)
    return table


def hot_item_streaks(
    behavior: DataFrame,
    *,
    top: int = TOP_N,
    size: timedelta = HOUR,
    slide: timedelta = SLIDE,
) -> DataFrame:
    """Return each item's streaks of consecutive top-N windows, with best rank and peak views.

    This distinguishes sustained popularity from short spikes. A streak ends at any window in which
    the item does not rank, including a window with no views at all.
    """
    ranking = hot_items(behavior, top=top, size=size, slide=slide)
    # Gaps and islands: window index minus row number is constant across consecutive windows.
    row_num = row_number().over(Window.partitionBy("item_id").orderBy("window_end"))
    return (
        ranking.withColumn("streak", time_bucket_index("window_end", slide) - row_num)
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_views"),
        )
        .drop("streak")
    )


def _count_views_per_pane(item_views: DataFrame, pane: timedelta) -> DataFrame:
    return count_per_window(item_views, pane, "item_id")


def _run_on_panes(
    job: StreamJob, source: Source, pane: timedelta, process_batch: BatchHandler
) -> None:
    behavior = job.events(source, BEHAVIOR, required=["item_id", "behavior", "ts"])
    job.run_settled(
        [views(behavior).select("item_id", "ts")],
        partial(_count_views_per_pane, pane=pane),
        process_batch,
    )


def _rank_items(panes: DataFrame, windows: SlidingWindows, top: int) -> DataFrame:
    return sliding_top_n(pane_spans(panes, windows), windows, "item_id", top)
