"""Interval and as-of joins.

Joining on the key alone would compare all pairs of rows for a hot key in a single task. These
joins shuffle by key and time bucket, and salt any bucket that is still skewed into a grid of cells.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    make_interval,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from eventlens.functions.times import SECOND, time_bucket_index, add_duration
from eventlens.operators.scans import over_following, over_preceding, by_time, scan
from eventlens.plans.hints import broadcast_if_small
from eventlens.plans.lineage import checkpoint_with_count
from eventlens.plans.settings import get_shuffle_partitions

# When one side of a bucket exceeds this row count, it is salted into parts of about this size.
ROWS_PER_PART = 500
GRID = ("left_part", "right_part")


def explode_time_buckets(
    df: DataFrame, ts: str, width: timedelta, lower: timedelta, upper: timedelta
) -> DataFrame:
    """Replicate each row into every time ``bucket`` that overlaps ``[ts + lower, ts + upper]``."""
    buckets = sequence(
        time_bucket_index(add_duration(ts, lower), width),
        time_bucket_index(add_duration(ts, upper), width),
    )
    return df.withColumn("bucket", explode(buckets))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ts_cols: tuple[str, str],
    lower: timedelta,
    upper: timedelta,
) -> DataFrame:
    """Inner join on ``key`` where the right timestamp is ``lower`` to ``upper`` after the left.

    ``ts_cols`` names the left and right timestamp columns. Both bounds are inclusive. The inputs
    may be streams; with watermarks on those columns, Spark evicts state that can no longer match.
    """
    if lower > upper:
        raise ValueError(f"the lower bound {lower} lies above the upper bound {upper}")
    left_ts, right_ts = ts_cols
    width = 2 * max(upper - lower, SECOND)
    lefts = explode_time_buckets(left, left_ts, width, lower, upper)
    rights = right.withColumn("bucket", time_bucket_index(right_ts, width))
    # Spark can only derive the state watermark from bounds written as "time + interval".
    earliest, latest = (
        col(left_ts) + make_interval(secs=lit(bound.total_seconds()))
        for bound in (lower, upper)
    )
    in_range = col(right_ts).between(earliest, latest)
    skewed = (
        None
        if left.isStreaming or right.isStreaming
        else _find_skewed_buckets(lefts, rights, key)
    )
    if skewed is None:
        return lefts.join(rights, [key, "bucket"]).filter(in_range)
    sides = (side.join(skewed, [key, "bucket"], "left") for side in (lefts, rights))
    return _grid_join(*sides, key).filter(in_range)


def outer_interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ts_cols: tuple[str, str],
    tolerance: timedelta,
) -> DataFrame:
    """Full outer join on ``key`` where the timestamps are at most ``tolerance`` apart.

    Rows near a bucket boundary are replicated to the adjacent bucket, so every row finds all its
    matches in its original bucket. Results are emitted only from that bucket to avoid duplicates.
    """
    if tolerance < timedelta(0):
        raise ValueError(f"the tolerance must not be negative, but is {tolerance}")
    left_ts, right_ts = ts_cols
    width = 6 * max(tolerance, SECOND)
    lefts = explode_time_buckets(left, left_ts, width, -tolerance, tolerance)
    rights = explode_time_buckets(right, right_ts, width, -tolerance, tolerance)
    in_range = col(right_ts).between(
        add_duration(left_ts, -tolerance), add_duration(left_ts, tolerance)
    )
    join_keys = [key, "bucket"]
    value_cols = [c for c in left.columns + right.columns if c != key]

    def full_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        key_conditions = [col(f"l.{c}") == col(f"r.{c}") for c in join_keys]
        df = left_df.alias("l").join(
            right_df.alias("r"), [*key_conditions, in_range], "full"
        )
        return df.select(
            *(coalesce(f"l.{c}", f"r.{c}").alias(c) for c in join_keys), *value_cols
        )

    if (skewed := _find_skewed_buckets(lefts, rights, key)) is None:
        joined = full_join(lefts, rights)
    else:
        joined = full_join(
            *(side.join(skewed, join_keys, "left_anti") for side in (lefts, rights))
        )
        lefts, rights = (side.join(skewed, join_keys) for side in (lefts, rights))
        for partial_result in (
            _grid_join(lefts, rights, key).filter(in_range),
            _interval_anti_join(lefts, rights, join_keys, ts_cols, tolerance),
            _interval_anti_join(rights, lefts, join_keys, ts_cols[::-1], tolerance),
        ):
            joined = joined.unionByName(partial_result, allowMissingColumns=True)
    in_original_bucket = col("bucket") == time_bucket_index(
        coalesce(left_ts, right_ts), width
    )
    return joined.filter(in_original_bucket).select(key, *value_cols)


def _find_skewed_buckets(
    lefts: DataFrame, rights: DataFrame, key: str
) -> DataFrame | None:
    """Return the skewed buckets with the salt count for each side, or None if there are none."""
    sides = [
        df.select(key, "bucket", lit(index).alias("side"))
        for index, df in enumerate([lefts, rights])
    ]
    salt_counts = (
        ceil(count_if(col("side") == index) / ROWS_PER_PART).alias(f"{name}s")
        for index, name in enumerate(GRID)
    )
    sizes = sides[0].union(sides[1]).groupBy(key, "bucket").agg(*salt_counts)
    skewed, count = checkpoint_with_count(
        sizes.filter("left_parts > 1 OR right_parts > 1")
    )
    return broadcast_if_small(skewed, count) if count else None


def _grid_join(lefts: DataFrame, rights: DataFrame, key: str) -> DataFrame:
    """Join buckets by salting each side and replicating its rows across the other side's salts."""
    join_keys = [key, "bucket", *GRID]

    def add_salts(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        own_count, other_count = (
            greatest(f"{c}s", lit(1)) for c in (own_salt, other_salt)
        )
        return (
            df.withColumn(own_salt, pmod(xxhash64(*df.columns), own_count))
            .withColumn(other_salt, explode(sequence(lit(0), other_count - 1)))
            .drop(f"{own_salt}s", f"{other_salt}s")
            # A grid cell is small but yields many pairs, so AQE must not coalesce the partitions.
            .repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        )

    return (
        add_salts(lefts, *GRID)
        .join(add_salts(rights, *GRID[::-1]), join_keys)
        .drop(*GRID)
    )


def _interval_anti_join(
    df: DataFrame,
    other_df: DataFrame,
    place: Sequence[str],
    ts_cols: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Return rows with no match in ``other_df`` within ``tolerance`` on the join keys ``place``.

    Only the minimum and maximum timestamp in each short time bucket of ``other_df`` are needed.
    """
    own_ts, other_ts = ts_cols
    bucket = time_bucket_index(other_ts, max(2 * tolerance, timedelta.resolution))
    ranges = other_df.groupBy(*(col(c).alias(f"other_{c}") for c in place), bucket).agg(
        add_duration(F.min(other_ts), -tolerance).alias("reach_start"),
        add_duration(F.max(other_ts), tolerance).alias("reach_end"),
    )
    in_range = col(own_ts).between(col("reach_start"), col("reach_end"))
    key_conditions = [col(c) == col(f"other_{c}") for c in place]
    return df.join(ranges, [*key_conditions, in_range], "left_anti")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    name: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its ``ts``.

    With ``forward``, use the earliest right row at or after ``ts``. Right rows are ordered by
    ``ts``, then ``seq``. The match is added as the struct column ``name``, which is null if there
    is no match. No intermediate row pairs are generated.
    """
    value_cols = [
        column for column in right.columns if column not in (*keys, "ts", "seq")
    ]
    candidates = right.select(*keys, "ts", struct("ts", "seq", *value_cols).alias(name))
    # Break ties so that right rows with the same timestamp fall inside the left row's window frame.
    merged = left.withColumn("_tie", lit(-1 if forward else 1)).unionByName(
        candidates.withColumn("_tie", lit(0)), allowMissingColumns=True
    )
    nearest = (
        over_following(F.min, col(name))
        if forward
        else over_preceding(F.max, col(name))
    )
    # Tie order within one side does not matter; a hash lets a burst of rows be split evenly.
    hashed = merged.withColumn("_hash", xxhash64(*merged.columns))
    scanned = scan(hashed, keys, by_time("_tie", "_hash"), **{name: nearest})
    return scanned.filter("_tie != 0").drop("_tie", "_hash")
