"""Sequential stateful folds, such as greedy rules, parallelized across time chunks."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)

from eventlens.functions.times import MINUTE

FOLD_CHUNK = 10 * MINUTE
FOLD_SEGMENT_SIZE = 128


class Fold(Protocol):
    """A fold over a key's time-ordered rows (instants) with a ``bigint`` state, initially null."""

    def step(self, state: Column, instant: Column) -> Column:
        """Return the state after applying one instant."""

    def summarize(self, instants: Column) -> Column:
        """Return a compact summary of how an array of instants transforms any state."""

    def skip(self, state: Column, summary: Column) -> Column:
        """Return the state after applying all instants described by ``summary``."""


def with_state(instants: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """Return each row as an ``instant`` struct, along with the fold ``state`` before that row.

    The input must have one row per key and ``ts``, with a time ``chunk`` index. Chunks are
    summarized independently, the summaries are folded in order to get each chunk's initial state,
    and the chunks are then folded independently. Array sizes are bounded regardless of event
    volume: they hold one element per distinct timestamp in a chunk, or one summary per chunk.
    """
    fields = [name for name in instants.columns if name not in (*keys, "chunk", "ts")]
    chunks = instants.groupBy(*keys, "chunk").agg(
        sort_array(collect_list(struct("ts", *fields))).alias("instants")
    )
    summary = struct("chunk", fold.summarize(col("instants")).alias("summary"))
    summaries = chunks.groupBy(*keys).agg(
        sort_array(collect_list(summary)).alias("story")
    )
    chunk_states = _zip_with_states(
        col("story"), lit(None), lambda state, item: fold.skip(state, item["summary"])
    )
    seeds = summaries.select(*keys, inline(chunk_states)).filter(
        col("state").isNotNull()
    )
    seeded = chunks.join(
        seeds.select(*keys, "item.chunk", "state"), [*keys, "chunk"], "left"
    )
    instant_states = _zip_with_states(col("instants"), col("state"), fold.step)
    return seeded.select(*keys, inline(instant_states)).withColumnRenamed(
        "item", "instant"
    )


def _zip_with_states(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return an array that pairs each ``item`` with the ``state`` before it.

    Appending to an array copies it. To limit copying, states are first computed only at the start
    of each segment, and the segments are then filled in independently.
    """

    def prefix_states(elements: Column, seed: Column, step_fn: Callable) -> Column:
        return aggregate(
            F.slice(elements, 1, size(elements) - 1),
            array(seed.cast("long")),
            lambda acc, x: concat(acc, array(step_fn(element_at(acc, -1), x))),
        )

    def get_segment(start: Column) -> Column:
        return F.slice(items, start, FOLD_SEGMENT_SIZE)

    starts = sequence(lit(1), size(items), lit(FOLD_SEGMENT_SIZE))
    seeds = prefix_states(
        starts, initial, lambda acc, i: aggregate(get_segment(i), acc, step)
    )
    states = zip_with(
        starts, seeds, lambda i, seed: prefix_states(get_segment(i), seed, step)
    )
    return arrays_zip(items.alias("item"), flatten(states).alias("state"))
