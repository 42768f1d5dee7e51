"""Burst detection: group matching events into time windows anchored on the first event."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    unix_micros,
    when,
)

from eventlens.functions.times import time_bucket_index, to_micros, add_duration
from eventlens.operators.folds import FOLD_CHUNK, with_state
from eventlens.operators.scans import over_following, over_preceding, by_time, scan


def bursts(
    events: DataFrame, keys: Sequence[str], hit: Column, within: timedelta
) -> DataFrame:
    """Return the bursts for each key, with ``first_ts``, ``last_ts`` and the number of ``hits``.

    Events are ordered by ``ts``, then ``seq``. A ``hit`` opens a burst if none is open, and the
    burst stays open for ``within`` (inclusive). Hits in that window are added to the burst, and any
    other event in the window discards it.
    """
    flagged = events.select(
        *keys, "ts", "seq", coalesce(hit, lit(False)).alias("is_hit")
    )
    fold = _BurstEndFold(to_micros(within))
    state, instant = col("state"), col("instant")
    assigned_burst = when(instant["hits"] > 0, fold.step(state, instant))
    discarded_burst = when(instant["resets"] & _is_burst_open(state, instant), state)
    return (
        with_state(_aggregate_by_timestamp(flagged, keys, within), keys, fold)
        .select(
            *keys,
            "instant.*",
            posexplode(array(assigned_burst, discarded_burst)).alias("role", "burst")
        )
        .filter(col("burst").isNotNull())
        .groupBy(*keys, "burst")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("hits").alias("hits"),
            bool_or(col("role") == 1).alias("discarded"),
        )
        .filter(~col("discarded"))
        .drop("burst", "discarded")
    )


def _aggregate_by_timestamp(
    events: DataFrame, keys: Sequence[str], within: timedelta
) -> DataFrame:
    """Per key and timestamp, flag non-hits in ``resets`` and count ``hits`` after the last one."""
    is_hit, ts = col("is_hit"), col("ts")
    scanned = scan(
        events,
        keys,
        by_time("seq"),
        last_hit=over_preceding(F.max, when(is_hit, ts)),
        next_other=over_following(F.min, when(~is_hit, ts)),
    )
    # Most events are too long after a hit to discard a burst, so filter them out before the fold.
    is_relevant = is_hit | (ts <= add_duration("last_hit", within))
    is_counted_hit = is_hit & ~col("next_other").eqNullSafe(ts)
    return (
        scanned.filter(is_relevant)
        .groupBy(
            *keys, time_bucket_index(ts, max(FOLD_CHUNK, within)).alias("chunk"), "ts"
        )
        .agg(bool_or(~is_hit).alias("resets"), count_if(is_counted_hit).alias("hits"))
    )


def _is_burst_open(burst_end: Column, instant: Column) -> Column:
    return unix_micros(instant["ts"]) <= burst_end


@dataclass(frozen=True)
class _BurstEndFold:
    """Fold whose state is the open burst's inclusive end in microseconds, also used as its id."""

    length: int

    def step(self, state: Column, instant: Column) -> Column:
        new_end = when(instant["hits"] > 0, unix_micros(instant["ts"]) + self.length)
        return when(
            _is_burst_open(state, instant) & ~instant["resets"], state
        ).otherwise(new_end)

    def summarize(self, instants: Column) -> Column:
        """Precompute the chunk's final state for each possible incoming state.

        There is one case for no open burst and one per leading instant an earlier burst may cover.
        """
        timestamps = transform(instants, lambda instant: unix_micros(instant["ts"]))
        carryover_limit = unix_micros(instants[0]["ts"]) + self.length
        initial_states = array_prepend(
            F.filter(timestamps, lambda ts: ts < carryover_limit), lit(None)
        )

        def compute_transition(burst_end: Column) -> Column:
            final_state = aggregate(instants, burst_end, self.step)
            return struct(burst_end.alias("reached"), final_state.alias("final"))

        return transform(initial_states, compute_transition)

    def skip(self, state: Column, summary: Column) -> Column:
        index = size(
            F.filter(summary, lambda transition: transition["reached"] <= state)
        )
        return get(summary, index)["final"]
