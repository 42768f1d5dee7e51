"""One-to-one matching of two event types by key, within a time tolerance."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from eventlens.functions.times import time_bucket_index, to_micros, add_duration
from eventlens.operators.folds import FOLD_CHUNK, with_state
from eventlens.operators.scans import by_time, scan, through_current_row
from eventlens.plans.lineage import checkpoint

# Timeline markers in tie-break order: tolerance interval start, right row, tolerance interval end.
REACH_STARTS, OFFER, REACH_ENDS = 0, 1, 2


def match_one_to_one(
    left: DataFrame, right: DataFrame, key: str, tolerance: timedelta
) -> DataFrame:
    """Match rows one-to-one, returning ``key``, ``left_seq`` and ``right_seq``.

    Left rows are matched greedily in order of ``ts``, then ``seq``. Each is paired with the first
    unmatched right row, in the same order, within ``tolerance``. Every input row appears exactly
    once; unmatched rows have null for the other side.

    Most keys have at most one row per side and are resolved by a single aggregation.
    """
    events = left.select(key, "ts", "seq", lit(True).alias("is_left")).unionByName(
        right.select(key, "ts", "seq", lit(False).alias("is_left"))
    )
    is_left = col("is_left")
    ts_micros = unix_micros("ts")
    key_stats = checkpoint(
        events.groupBy(key).agg(
            (greatest(count_if(is_left), count_if(~is_left)) > 1).alias("contested"),
            (F.max(ts_micros) - F.min(ts_micros) <= to_micros(tolerance)).alias(
                "close"
            ),
            F.max(when(is_left, col("seq"))).alias("left_seq"),
            F.max(when(~is_left, col("seq"))).alias("right_seq"),
        )
    )
    contested = checkpoint(events.join(key_stats.filter("contested"), key, "left_semi"))
    uncontested_pairs = _match_uncontested(key_stats.filter("NOT contested"), key)
    return uncontested_pairs.unionByName(_match_contested(contested, key, tolerance))


def _match_uncontested(key_stats: DataFrame, key: str) -> DataFrame:
    def make_pair(left_seq: Column, right_seq: Column) -> Column:
        return struct(left_seq.alias("left_seq"), right_seq.alias("right_seq"))

    left_seq = col("left_seq")
    right_seq = col("right_seq")
    null_seq = lit(None).cast("long")
    unmatched = array(make_pair(left_seq, null_seq), make_pair(null_seq, right_seq))
    pairs = when(col("close"), array(make_pair(left_seq, right_seq))).otherwise(
        unmatched
    )
    return key_stats.select(key, inline(pairs))


def _match_contested(events: DataFrame, key: str, tolerance: timedelta) -> DataFrame:
    """Index the right rows of each key and compute the index that each left row matches."""
    marker = col("mark")
    timeline = checkpoint(_build_timeline(events, key, tolerance))
    instants = (
        timeline.filter(marker != OFFER)
        .groupBy(key, col("own_ts").alias("ts"))
        .agg(
            count_if(marker == REACH_STARTS).alias("takers"),
            F.min(when(marker == REACH_STARTS, col("lefts"))).alias("first_taker"),
            F.min("rights").alias("expired"),
            F.max("rights").alias("offered"),
        )
        .withColumn("chunk", time_bucket_index("ts", FOLD_CHUNK))
    )
    states = with_state(instants, [key], _ConsumedRowsFold()).select(
        key, "state", "instant.*"
    )
    right_idx = greatest("state", "expired") + 1 + col("lefts") - col("first_taker")
    left_rows = (
        timeline.filter(marker == REACH_STARTS)
        .select(key, col("own_ts").alias("ts"), col("seq").alias("left_seq"), "lefts")
        .join(states, [key, "ts"])
        .select(
            key,
            "left_seq",
            when(right_idx <= col("offered"), right_idx).alias("rights"),
        )
    )
    right_rows = timeline.filter(marker == OFFER).select(
        key, col("seq").alias("right_seq"), "rights"
    )
    joined = right_rows.join(left_rows, [key, "rights"], "left")
    unmatched_left = left_rows.filter(col("rights").isNull())
    return joined.unionByName(unmatched_left, allowMissingColumns=True).drop("rights")


def _build_timeline(events: DataFrame, key: str, tolerance: timedelta) -> DataFrame:
    """Build a timeline of the right rows and both bounds of each left row's tolerance interval.

    ``lefts`` and ``rights`` are running counts of interval starts and right rows, respectively.
    """

    def make_marker(offset: timedelta, marker_type: int) -> Column:
        return struct(
            add_duration("ts", offset).alias("ts"), lit(marker_type).alias("mark")
        )

    bounds = array(
        make_marker(-tolerance, REACH_STARTS), make_marker(tolerance, REACH_ENDS)
    )
    markers = when(col("is_left"), bounds).otherwise(
        array(make_marker(timedelta(0), OFFER))
    )
    return scan(
        events.select(key, "seq", col("ts").alias("own_ts"), inline(markers)),
        [key],
        by_time("mark", "seq"),
        lefts=through_current_row(F.sum, (col("mark") == REACH_STARTS).cast("long")),
        rights=through_current_row(F.sum, (col("mark") == OFFER).cast("long")),
    )


class _ConsumedRowsFold:
    """A fold that counts consumed (matched or expired) right rows, which are consumed in order.

    Each instant adds its left row count to the state and clamps the sum between two bounds. Any
    sequence of instants composes into another add-and-clamp operation, whose bounds are found by
    folding the minimum and maximum state.
    """

    def step(self, state: Column, instant: Column) -> Column:
        uncapped = greatest(state, instant["expired"]) + instant["takers"]
        return least(uncapped, instant["offered"])

    def summarize(self, instants: Column) -> Column:
        zero = lit(0).cast("long")
        return struct(
            aggregate(instants, zero, lambda acc, x: acc + x["takers"]).alias("takers"),
            aggregate(instants, zero, self.step).alias("lowest"),
            aggregate(instants, instants[0]["offered"], self.step).alias("highest"),
        )

    def skip(self, state: Column, summary: Column) -> Column:
        return least(
            greatest(state + summary["takers"], summary["lowest"]), summary["highest"]
        )
