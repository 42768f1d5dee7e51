"""Top-N URLs by request count over sliding windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import MINUTE, SECOND
from eventlens.operators.reports import ReportLayout
from eventlens.operators.windows import (
    SlidingWindows,
    clip_spans,
    count_per_window,
    pane_spans,
    sliding_top_n,
)
from eventlens.sinks.tables import UpsertTable, Table
from eventlens.sources.access_log import parse_requests, requests
from eventlens.sources.feeds import ACCESS_LOG
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

TOP_N = 5
WINDOW_SIZE = 10 * MINUTE
SLIDE = 5 * SECOND
# Live windows are ranked after WATERMARK_DELAY, then updated for late data within ALLOWED_LATENESS.
WATERMARK_DELAY = SECOND
ALLOWED_LATENESS = MINUTE

# Fixed report format: a "time" heading, a "requests" label for each rank, then a separator line.
REPORT_LAYOUT = ReportLayout(
    heading="时间: %s", line="NO%d: URL=%s 访问量=%d", footer="=" * 31
)


def hot_urls(
    log: DataFrame,
    *,
    top: int = TOP_N,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = SLIDE,
    zone: str = "UTC",
) -> DataFrame:
    """Rank the most requested URLs per sliding window, breaking ties by URL in code point order.

    Columns: ``window_end``, ``rank``, ``url``, ``cnt``.
    """
    windows = SlidingWindows(size, slide)
    panes = count_per_window(requests(log, zone), windows.pane, "url")
    return sliding_top_n(pane_spans(panes, windows), windows, "url", top)


def hot_urls_report(
    log: DataFrame,
    *,
    top: int = TOP_N,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = SLIDE,
    zone: str = "UTC",
) -> DataFrame:
    """Render each window's top URLs as a text report. Columns: ``window_end``, ``report``."""
    return REPORT_LAYOUT.render(
        hot_urls(log, top=top, size=size, slide=slide, zone=zone), "url"
    )


def stream_hot_urls(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    top: int = TOP_N,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = SLIDE,
    grace: timedelta = ALLOWED_LATENESS,
    zone: str = "UTC",
    report: bool = False,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Upsert each sliding window's most requested URLs into a table keyed by window.

    A live job ranks a window one second after it ends. Late requests are accepted for a further
    ``grace``, and each update replaces the window's entire ranking. If ``report`` is true, the
    rankings are also written as text to ``<output>/reports``.
    """
    job = StreamJob(spark, output, options)
    windows = SlidingWindows(size, slide)
    requests_df = job.parsed(
        source, ACCESS_LOG, lambda lines: parse_requests(lines, zone)
    )
    # A pane must accept requests for as long as the last window containing it can be updated.
    state_retention = size + grace
    rankings = UpsertTable(spark, f"{output}/hot_urls", ["window_end"])
    reports = UpsertTable(spark, f"{output}/reports", ["window_end"])
    pane_state = job.carry("panes")

    def process_batch(batch: MicroBatch) -> None:
        panes = pane_state.added_to(batch, batch.rows)
        if options.live:
            # A pane is re-emitted whenever its count increases, so the maximum is the latest count.
            latest_counts = panes.groupBy("window_end", "url").agg(
                F.max("cnt").alias("cnt")
            )
            panes = batch.also_carried(latest_counts)
            first_window, last_window = _get_window_range_to_rank(
                batch, windows, state_retention
            )
            spans = clip_spans(
                pane_spans(panes, windows), ["url"], first_window, last_window
            )
        else:
            spans = pane_spans(panes, windows)
        pane_state.hand_on(batch, panes.filter(~batch.passed("window_end")))
        batch.write(rankings, sliding_top_n(spans, windows, "url", top))
        if report:
            batch.write(
                reports, REPORT_LAYOUT.render(rankings.read_version(batch.id), "url")
            )

    job.run_settled(
        [requests_df.select("url", "ts")],
        lambda df: count_per_window(df, windows.pane, "url"),
        process_batch,
        wait=WATERMARK_DELAY,
        hold=state_retention,
        mode="update",
    )
    return rankings


def _get_window_range_to_rank(
    batch: MicroBatch, windows: SlidingWindows, state_retention: timedelta
) -> tuple[int, int]:
    """Return the first and last window index to rank, covering newly due and updated windows.

    Because the watermark is delayed, a window is due once ``watermark + state_retention`` passes
    its end, and final once ``watermark + windows.size`` does.
    """
    first_window = (
        batch.previous_watermark.last_passed(windows.pane, ahead=state_retention) + 1
    )
    first_changed = (
        pane_spans(batch.rows, windows).agg(F.min("first_window")).first()[0]
    )
    if first_changed is not None:
        first_open = (
            batch.previous_watermark.last_passed(windows.pane, ahead=windows.size) + 1
        )
        first_window = min(first_window, max(first_open, first_changed))
    return first_window, batch.watermark.last_passed(
        windows.pane, ahead=state_retention
    )
