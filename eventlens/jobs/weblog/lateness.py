"""Simulate the effect of late data on the live URL ranking by replaying requests in arrival order.

A request's ``clock`` is the maximum event time of the requests that arrived before it. A window
closes when ``clock`` reaches its end plus ``disorder`` (the watermark delay), and accepts late
requests for a further ``grace`` (the allowed lateness).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    zeroifnull,
)

from eventlens.functions.numbers import floor_div
from eventlens.functions.times import time_bucket_index, bucket_start, add_duration
from eventlens.jobs.weblog.ranking import (
    WATERMARK_DELAY,
    ALLOWED_LATENESS,
    WINDOW_SIZE,
    SLIDE,
    TOP_N,
)
from eventlens.operators.scans import (
    over_preceding,
    by_arrival,
    scan,
    through_current_row,
)
from eventlens.operators.windows import (
    SlidingWindows,
    sum_overlapping_spans,
    sliding_top_n,
)
from eventlens.plans.lineage import checkpoint
from eventlens.sinks.tables import UpsertTable, Table, save_snapshot
from eventlens.sources.access_log import requests


def hot_urls_late_cutoff(
    log: DataFrame,
    *,
    top: int = TOP_N,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = SLIDE,
    disorder: timedelta = WATERMARK_DELAY,
    grace: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute a live job's final URL rankings, dropping requests beyond the allowed lateness."""
    windows = _build_aligned_windows(size, slide)
    spans = _count_per_open_window_span(
        _with_max_event_time(log), windows, disorder + grace
    )
    return sliding_top_n(spans, windows, "url", top)


def save_hot_urls_late_cutoff(
    log: DataFrame,
    output: str,
    *,
    disorder: timedelta = WATERMARK_DELAY,
    grace: timedelta = ALLOWED_LATENESS,
) -> Table:
    """Store the final URL rankings that a live job would have produced."""
    rankings = hot_urls_late_cutoff(log, disorder=disorder, grace=grace)
    return save_snapshot(rankings, f"{output}/hot_urls")


def url_count_revisions(
    log: DataFrame,
    *,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = SLIDE,
    disorder: timedelta = WATERMARK_DELAY,
    grace: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the revised URL count for each late request and each closed window it updates.

    ``clock`` never decreases, so a window's on-time requests all arrive before its late ones. The
    revised count is therefore the on-time count plus the running count of late requests.
    """
    windows = _build_aligned_windows(size, slide)
    requests_df = checkpoint(_with_max_event_time(log))
    first_window = _first_open_window(slide, disorder + grace)
    last_window = least(_first_open_window(slide, disorder) - 1, _last_window(windows))
    late_df = requests_df.filter(first_window <= last_window).select(
        "seq", "url", explode(sequence(first_window, last_window)).alias("number")
    )
    late_df = scan(
        late_df,
        ["url", "number"],
        by_arrival(),
        place=through_current_row(F.sum, lit(1)),
    )
    on_time_counts = sum_overlapping_spans(
        _count_per_open_window_span(requests_df, windows, disorder), windows, ["url"]
    )
    join_conditions = [
        col("late.url") == col("punctual.url"),
        floor_div(col("number"), windows.overlap) == col("block"),
        col("number").between(col("first_window"), col("last_window")),
    ]
    joined = late_df.alias("late").join(
        on_time_counts.alias("punctual"), join_conditions, "left"
    )
    return joined.select(
        "seq",
        bucket_start(col("number"), slide).alias("window_end"),
        "late.url",
        (zeroifnull("cnt") + col("place")).alias("cnt"),
    )


def save_url_count_revisions(
    log: DataFrame,
    output: str,
    *,
    disorder: timedelta = WATERMARK_DELAY,
    grace: timedelta = ALLOWED_LATENESS,
) -> Table:
    """Store the revisions, and upsert the latest per window and URL into ``revised_counts``."""
    revisions = url_count_revisions(log, disorder=disorder, grace=grace)
    table = save_snapshot(revisions, f"{output}/revisions")
    keys = ["window_end", "url"]
    counts_table = UpsertTable(log.sparkSession, f"{output}/revised_counts", keys)
    candidates = table.read()
    existing_df = counts_table.stored()
    if existing_df is not None:
        matched_df = existing_df.join(
            candidates.select(*keys).distinct(), keys, "left_semi"
        )
        candidates = candidates.unionByName(matched_df)
    latest_exprs = F.max("seq").alias("seq"), max_by("cnt", "seq").alias("cnt")
    counts_table.write(candidates.groupBy(*keys).agg(*latest_exprs))
    return table


def _with_max_event_time(log: DataFrame) -> DataFrame:
    requests_df = checkpoint(requests(log).select("seq", "ts", "url"))
    return scan(requests_df, [], by_arrival(), clock=over_preceding(F.max, col("ts")))


def _first_open_window(slide: timedelta, max_delay: timedelta) -> Column:
    """Return the index of a request's first window that ends after ``clock - max_delay``."""
    return (
        time_bucket_index(greatest("ts", add_duration("clock", -max_delay)), slide) + 1
    )


def _last_window(windows: SlidingWindows) -> Column:
    return time_bucket_index("ts", windows.slide) + windows.overlap


def _count_per_open_window_span(
    requests_df: DataFrame, windows: SlidingWindows, max_delay: timedelta
) -> DataFrame:
    """Count requests by URL and by the span of their windows that were still open on arrival."""
    first_window = _first_open_window(windows.slide, max_delay)
    last_window = _last_window(windows)
    return (
        requests_df.filter(first_window <= last_window)
        .groupBy(
            "url", first_window.alias("first_window"), last_window.alias("last_window")
        )
        .agg(count("*").alias("cnt"))
    )


def _build_aligned_windows(size: timedelta, slide: timedelta) -> SlidingWindows:
    windows = SlidingWindows(size, slide)
    if windows.pane != slide:
        raise ValueError(f"window size {size} is not a multiple of slide {slide}")
    return windows
