"""Tumbling and sliding time windows. All are ``[start, end)`` and aligned to the epoch.

``F.window(ts, size, slide)`` copies each row into every window that contains it: 720 copies for a
one-hour window with a five-second slide. Here rows are pre-aggregated per *pane*, a tumbling window
of one slide. A pane is added to a running total at its first window and subtracted after its last,
so the cost scales with the number of panes and the size of the result, not with the overlap.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    nth_value,
    sequence,
    struct,
    when,
    zeroifnull,
)

from eventlens.functions.numbers import floor_div
from eventlens.functions.times import (
    time_bucket_index,
    bucket_start,
    format_interval,
    to_micros,
    window_end,
)
from eventlens.operators.ranking import top_n

# The watermark column of a streaming DataFrame.
EVENT_CLOCK = "event_clock"


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of length ``size`` that end on every multiple of ``slide``.

    The window with index ``n`` ends at ``n * pane``, and only windows that end on a slide boundary
    are emitted. A *block* is a range of ``overlap`` consecutive window indexes.
    """

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError(
                f"slide {self.slide} must be positive and at most size {self.size}"
            )

    @property
    def pane(self) -> timedelta:
        """The pane duration: the greatest common divisor of the size and the slide."""
        return timedelta(
            microseconds=math.gcd(to_micros(self.size), to_micros(self.slide))
        )

    @property
    def overlap(self) -> int:
        """The number of panes in a window."""
        return self.size // self.pane


def window_keys(events: DataFrame, size: timedelta) -> list[Column]:
    """Return grouping columns for tumbling windows, which the watermark finalizes on a stream."""
    stream_keys = (
        [F.window(EVENT_CLOCK, format_interval(size))]
        if EVENT_CLOCK in events.columns
        else []
    )
    return [window_end("ts", size).alias("window_end"), *stream_keys]


def aggregate_per_window(
    events: DataFrame, size: timedelta, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``window_end`` and ``keys``."""
    return (
        events.groupBy(*window_keys(events, size), *keys)
        .agg(*aggregates)
        .drop("window")
    )


def count_per_window(events: DataFrame, size: timedelta, *keys: str) -> DataFrame:
    """Count events per ``window_end`` and ``keys``, as ``cnt``."""
    return aggregate_per_window(events, size, keys, count("*").alias("cnt"))


def sliding_sums(
    panes: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum the panes' ``cnt`` and any ``sum_cols`` per non-empty window and ``keys``."""
    totals = sum_overlapping_spans(pane_spans(panes, windows), windows, keys, sum_cols)
    return explode_windows(totals, windows).drop("block")


def sliding_distinct_counts(
    panes: DataFrame, windows: SlidingWindows, column: str
) -> DataFrame:
    """Count the distinct values of ``column`` per non-empty window, as ``cnt``.

    Within a block, a value is present from the start until its last pane from the previous block
    expires, and again from its first pane in this block to the end. These two spans replace all
    of its panes.
    """
    first = col("first_window")
    last = col("last_window")
    overlap = windows.overlap
    null = lit(None).cast("long")

    def make_bounds(block: Column, entry_window: Column, exit_window: Column) -> Column:
        return struct(
            block.alias("block"),
            entry_window.alias("enters"),
            exit_window.alias("leaves"),
        )

    block_idx = floor_div(first, overlap)
    bounds = array(
        make_bounds(block_idx, first, null), make_bounds(block_idx + 1, null, last)
    )
    value_bounds = (
        pane_spans(panes, windows)
        .select(column, inline(bounds))
        .groupBy(column, "block")
        .agg(F.min("enters").alias("enters"), F.max("leaves").alias("leaves"))
    )
    start = col("block") * overlap
    second_start = greatest(coalesce("enters", start + overlap), col("leaves") + 1)
    span_pair = array(
        _span(start, col("leaves")), _span(second_start, start + overlap - 1)
    )
    spans = value_bounds.select(inline(span_pair)).filter(first <= last)
    span_counts = spans.groupBy(first, last).agg(count("*").alias("cnt"))
    return explode_windows(
        sum_overlapping_spans(span_counts, windows, []), windows
    ).drop("block")


def sliding_top_n(
    spans: DataFrame, windows: SlidingWindows, key: str, n: int
) -> DataFrame:
    """Return the top ``n`` keys by ``cnt`` per window, breaking ties by ascending key.

    Among summed spans that cover exactly the same windows, only the top ``n`` can rank in any of
    them. After pruning, block size is independent of key cardinality, so a block fits in one task.
    """
    order_by = [desc("cnt"), key]
    candidates = top_n(
        sum_overlapping_spans(spans, windows, [key]),
        ["first_window", "last_window"],
        order_by,
        n,
    )
    candidates = _prune_by_lower_bound(candidates.repartition("block"), windows, key, n)
    ranked = top_n(
        explode_windows(candidates, windows), ["block", "window_end"], order_by, n
    )
    return ranked.select("window_end", "rank", key, "cnt")


def _prune_by_lower_bound(
    spans: DataFrame, windows: SlidingWindows, key: str, n: int
) -> DataFrame:
    """Drop spans that cannot rank because ``n`` keys have higher counts throughout the block."""
    by_key = Window.partitionBy("block", key)
    coverage = F.sum(col("last_window") - col("first_window") + 1).over(by_key)
    starts_block = col("first_window") == col("block") * windows.overlap
    min_count = when(
        starts_block & (coverage == windows.overlap), F.min("cnt").over(by_key)
    )
    by_block = Window.partitionBy("block").orderBy(desc("steady"))
    block_frame = by_block.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        spans.withColumn("steady", min_count)
        .withColumn("floor", nth_value("steady", n).over(block_frame))
        .filter(col("cnt") >= zeroifnull("floor"))
        .drop("steady", "floor")
    )


def pane_spans(panes: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Replace ``window_end`` with the ``first_window`` and ``last_window`` containing the pane."""
    first = time_bucket_index("window_end", windows.pane)
    bounds = {"first_window": first, "last_window": first + windows.overlap - 1}
    return panes.withColumns(bounds).drop("window_end")


def clip_spans(
    spans: DataFrame, keys: Sequence[str], first: int, last: int
) -> DataFrame:
    """Clip spans to the window indexes from ``first`` to ``last``, inclusive.

    Spans with the same clipped bounds are summed, so a narrow range yields few rows per key.
    """
    start = greatest("first_window", lit(first)).alias("first_window")
    end = least("last_window", lit(last)).alias("last_window")
    clipped = spans.select(*keys, "cnt", start, end).filter(
        "first_window <= last_window"
    )
    return clipped.groupBy(*keys, "first_window", "last_window").agg(
        F.sum("cnt").alias("cnt")
    )


def sum_overlapping_spans(
    spans: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum overlapping spans into disjoint spans, each within a single ``block``.

    A span runs from its ``first_window`` to its ``last_window`` and covers at most ``overlap``
    windows, so it intersects at most two blocks, and blocks can be summed independently.
    """
    first = col("first_window")
    stop = col("last_window") + 1
    overlap = windows.overlap
    next_block_start = (floor_div(first, overlap) + 1) * overlap

    def make_delta(window: Column, sign: Column) -> Column:
        return struct(window.alias("first_window"), sign.alias("sign"))

    span_deltas = array(
        make_delta(first, lit(1)),
        make_delta(next_block_start, when(stop > next_block_start, 1)),
        make_delta(stop, when(stop != next_block_start, -1)),
    )
    deltas = spans.select(*keys, "cnt", *sum_cols, inline(span_deltas)).filter(
        "sign IS NOT NULL"
    )
    by_block = Window.partitionBy(*keys, "block").orderBy(first)
    running_frame = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        c: F.sum(col(c) * col("sign")).over(running_frame) for c in ("cnt", *sum_cols)
    }
    next_span_start = coalesce(lead(first).over(by_block), (col("block") + 1) * overlap)
    return (
        deltas.withColumn("block", floor_div(first, overlap))
        .withColumns(totals | {"last_window": next_span_start - 1})
        .filter((col("cnt") > 0) & (first <= col("last_window")))
        .drop("sign")
    )


def explode_windows(spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode each span into one row per window, identified by ``window_end``."""
    other_cols = spans.drop("first_window", "last_window").columns
    first = col("first_window")
    last = col("last_window")
    step = windows.slide // windows.pane
    if step > 1:
        first = floor_div(first + step - 1, step)
        last = floor_div(last, step)
        spans = spans.filter(first <= last)
    exploded = spans.withColumn("number", explode(sequence(first, last)))
    end = bucket_start(col("number"), windows.slide)
    return exploded.select(end.alias("window_end"), *other_cols)


def _span(first: Column, last: Column) -> Column:
    return struct(first.alias("first_window"), last.alias("last_window"))
