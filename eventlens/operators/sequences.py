"""Sequence pattern matching over each key's events, ordered by ``ts``, then ``seq``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from eventlens.functions.times import MINUTE, add_duration
from eventlens.operators.floods import with_time_chunks
from eventlens.operators.scans import over_following, by_time, scan

FUNNEL_CHUNK = 5 * MINUTE


def find_streaks(
    events: DataFrame,
    keys: Sequence[str],
    condition: Column,
    length: int,
    within: timedelta,
) -> DataFrame:
    """Return each event that completes a streak of ``length`` consecutive ``condition`` matches.

    A streak must span less than ``within``, and ``first_ts`` is its start. Streaks may overlap.

    Each key's events are split into time chunks that are searched independently. A streak that
    crosses chunks involves only the few events at their boundaries, so only those are sorted
    across chunks.
    """
    if length < 1:
        raise ValueError("a streak needs at least one event")

    def get_streak_start(window: WindowSpec) -> Column:
        match_count = count_if(condition).over(
            window.rowsBetween(1 - length, Window.currentRow)
        )
        return when(match_count == length, lag("ts", length - 1).over(window))

    by_chunk = Window.partitionBy(*keys, "chunk").orderBy("ts", "seq")
    is_head, is_tail = (
        fn("ts", length - 1).over(by_chunk).isNull() for fn in (lag, lead)
    )
    interior = when(~is_head & ~is_tail, col("chunk"))
    across_chunks = Window.partitionBy(*keys, "inside").orderBy("ts", "seq")
    first_ts = when(col("opens"), get_streak_start(across_chunks)).otherwise(
        col("first_ts")
    )
    return (
        with_time_chunks(events, keys, ["seq"], MINUTE, "chunk")
        .withColumns(
            {
                "first_ts": get_streak_start(by_chunk),
                "opens": is_head,
                "inside": interior,
            }
        )
        .filter("inside IS NULL OR first_ts IS NOT NULL")
        .select(*events.columns, first_ts.alias("first_ts"))
        .filter(col("ts") < add_duration("first_ts", within))
    )


@dataclass(frozen=True, eq=False)
class FollowedBy:
    """A pattern matching a ``start`` event whose next ``end`` event is less than ``within`` later.

    Other events are ignored, and one end event may match several start events.
    """

    keys: Sequence[str]
    start: Column
    end: Column
    within: timedelta

    def relevant(self, events: DataFrame) -> DataFrame:
        """Filter to events that satisfy the start or end condition."""
        return events.filter(self.start | self.end)

    def match(self, events: DataFrame) -> DataFrame:
        """Return every start event with the ``end_ts`` of its match, or null if unmatched."""
        next_end = over_following(F.min, when(self.end, col("ts")))
        scanned = scan(
            self.relevant(events), self.keys, by_time("seq"), end_ts=next_end
        )
        in_range = col("end_ts") < add_duration("ts", self.within)
        return scanned.filter(self.start).withColumn(
            "end_ts", when(in_range, col("end_ts"))
        )


def funnel(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Count the mutually exclusive ``steps`` that each key completes in order, as ``reached``.

    Other events may occur between steps. Keys that never complete the first step are omitted. The
    ``keep`` columns come from the earliest event matching the first step.

    Each key's events are split into time chunks. For every step, a chunk records the minimum
    progress a key needs on entry to complete that step within the chunk. These small summaries
    are then folded in order.
    """
    step = coalesce(*(when(condition, index) for index, condition in enumerate(steps)))
    df = events.filter(step.isNotNull()).withColumns({"step": step, "needs": step})
    df = with_time_chunks(df, keys, ["seq"], FUNNEL_CHUNK, "chunk")

    def get_min_progress(index: int) -> Column:
        return F.min(when(col("step") == index, col("needs")))

    by_chunk = Window.partitionBy(*keys, "chunk").orderBy("ts", "seq")
    preceding = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    for index in range(1, len(steps)):
        inherited = when(
            col("step") == index, get_min_progress(index - 1).over(preceding)
        )
        df = df.withColumn("needs", least("needs", inherited))

    def advance(reached: Column, chunk: Column) -> Column:
        completed = (
            when(chunk["needs"][i] <= reached, i + 1) for i in range(len(steps))
        )
        return greatest(reached, *completed)

    chunks = df.groupBy(*keys, "chunk").agg(
        array(*map(get_min_progress, range(len(steps)))).alias("needs"),
        F.min(when(col("step") == 0, struct("ts", "seq", *keep))).alias("entry"),
    )
    summaries = sort_array(collect_list(struct("chunk", "needs")))
    return (
        chunks.groupBy(*keys)
        .agg(
            aggregate(summaries, lit(0), advance).alias("reached"),
            F.min("entry").alias("entry"),
        )
        .filter(col("reached") > 0)
        .select(*keys, "reached", *(f"entry.{name}" for name in keep))
    )
