"""Processing patterns shared by several streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from eventlens.functions.times import add_duration
from eventlens.operators.sequences import FollowedBy
from eventlens.operators.windows import SlidingWindows
from eventlens.sinks.tables import Table
from eventlens.streaming.batches import (
    CarryoverState,
    MicroBatch,
    BatchHandler,
    Transform,
)
from eventlens.streaming.job import StreamJob


def finalize_closed_windows(
    batch: MicroBatch,
    new_panes: DataFrame,
    state: CarryoverState,
    windows: SlidingWindows,
    finalize: Transform,
) -> DataFrame:
    """Apply ``finalize`` to the panes and return the sliding windows that close in this batch.

    A pane stays in state until the last window that contains it has closed.
    """
    panes = state.added_to(batch, new_panes)
    last_window_end = add_duration("window_end", windows.size - windows.pane)
    state.hand_on(batch, panes.filter(~batch.passed(last_window_end)))
    return finalize(panes).filter(batch.just_passed("window_end"))


def make_closed_window_writer(
    job: StreamJob, table: Table, windows: SlidingWindows, finalize: Transform
) -> BatchHandler:
    """Build a handler that takes closed panes and writes each sliding window once, on closing."""
    state = job.carry("panes")

    def write_closed_windows(batch: MicroBatch) -> None:
        batch.write(
            table, finalize_closed_windows(batch, batch.rows, state, windows, finalize)
        )

    return write_closed_windows


def resolve_pattern_starts(
    batch: MicroBatch, events: DataFrame, state: CarryoverState, pattern: FollowedBy
) -> DataFrame:
    """Return the start events of ``pattern`` that matched or timed out in this batch.

    ``events`` must arrive in event-time order. Pending start events carry over to the next batch.
    """
    start_events = batch.also_carried(pattern.match(state.added_to(batch, events)))
    is_resolved = col("end_ts").isNotNull() | batch.passed(
        add_duration("ts", pattern.within)
    )
    state.hand_on(batch, start_events.filter(~is_resolved).drop("end_ts"))
    return start_events.filter(is_resolved)


def first_occurrences(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Emit each distinct value of ``keys`` once, in its first micro-batch. Requires update mode.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle. In a
    stream, ``current_timestamp`` is the micro-batch timestamp, which is stable across replays.
    """
    return (
        events.withColumn("seen", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
