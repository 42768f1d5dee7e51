"""Skew handling for hot timestamps (floods): many events with the same key and timestamp.

Order-dependent rules spread a hot key across tasks by chunking on time, which cannot split a hot
timestamp, such as one caused by a looping producer. Hot timestamps are therefore detected first
and range-partitioned on the tiebreaker column.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    sqrt,
    struct,
    when,
    width_bucket,
    xxhash64,
)

from eventlens.functions.times import time_bucket_index
from eventlens.plans.hints import broadcast_if_small
from eventlens.plans.lineage import checkpoint_with_count

FLOOD_ROWS = 20_000
# Sample 1 in N rows to detect hot timestamps. This only sets chunk boundaries; no rows are dropped.
PROBE_ONE_IN = 500


def with_time_chunks(
    df: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    width: timedelta,
    name: str,
) -> DataFrame:
    """Add the chunk column ``name``, non-decreasing per key in ``ts``, ``tiebreakers`` order.

    A chunk is a time bucket of size ``width``. A bucket with hot timestamps is split per timestamp,
    and each hot timestamp is split further on the last of ``tiebreakers``, which must be numeric.
    """
    time_bucket = time_bucket_index("ts", width)
    if (
        not tiebreakers
        or (hot_timestamps := _find_hot_timestamps(df, keys, tiebreakers[-1])).isEmpty()
    ):
        return df.withColumn(name, time_bucket)

    hot_timestamps, hot_count = checkpoint_with_count(hot_timestamps)
    for column, time_expr in {
        "_flood_in_span": time_bucket,
        "_flood": col("ts"),
    }.items():
        # A hash collision is harmless: it only causes an unnecessary split.
        join_key = xxhash64(*keys, time_expr)
        split_specs = hot_timestamps.groupBy(join_key.alias("_place")).agg(
            F.max(struct("parts", "lowest", "highest")).alias(column)
        )
        lookup = broadcast_if_small(split_specs, hot_count)
        df = df.join(lookup, join_key == col("_place"), "left").drop("_place")

    split_spec = col("_flood")
    range_bucket = width_bucket(
        tiebreakers[-1],
        split_spec["lowest"],
        split_spec["highest"],
        split_spec["parts"],
    )
    chunk = struct(
        time_bucket.alias("span"),
        when(col("_flood_in_span").isNotNull(), col("ts")).alias("ts"),
        when(
            split_spec.isNotNull(), struct(*tiebreakers[:-1], range_bucket.alias("cut"))
        ).alias("part"),
    )
    return df.withColumn(name, chunk).drop("_flood_in_span", "_flood")


def _find_hot_timestamps(
    df: DataFrame, keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    estimated_rows = count("*") * PROBE_ONE_IN
    # The square root keeps both the rows per split and the number of splits small.
    split_count = ceil(sqrt(estimated_rows) / 2)
    return (
        df.filter(xxhash64(tiebreaker) % PROBE_ONE_IN == 0)
        .groupBy(*keys, "ts")
        .agg(
            estimated_rows.alias("size"),
            split_count.alias("parts"),
            F.min(tiebreaker).alias("lowest"),
            F.max(tiebreaker).alias("highest"),
        )
        .filter(col("size") >= FLOOD_ROWS)
    )
