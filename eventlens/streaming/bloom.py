"""Approximate streaming deduplication that stores a few bits per member instead of its value.

Members are hash-partitioned into shards, with one Bloom filter as state per window and shard. When
a filter reaches capacity, a larger layer is added, which keeps the false positive rate low without
knowing the cardinality in advance (Almeida et al., "Scalable Bloom Filters", 2007).
"""

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.functions.times import MILLISECOND, format_interval, window_end

# These values give a full layer a false positive rate of about 5 in 10,000.
BITS_PER_MEMBER = 16
NUM_HASHES = 11
INITIAL_CAPACITY = 256
GROWTH_FACTOR = 4

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_deduplicate(
    events: DataFrame,
    member_col: str,
    size: timedelta,
    num_shards: int,
    delay: timedelta | None,
) -> DataFrame:
    """Return the distinct integer ``member_col`` values per window, with their ``window_end``.

    No duplicates are emitted, but false positives may drop a few values. If a watermark ``delay``
    is set, a window's state is evicted once the watermark passes the end of the window.
    """
    hashed = events.select(
        unix_millis(window_end("ts", size)).alias("window"),
        pmod(F.hash(member_col), lit(num_shards)).alias("shard"),
        col(member_col).cast("long").alias("member"),
        xxhash64(member_col).alias("digest"),
        unix_micros("ts").alias("time"),
    )
    candidates = hashed.mapInPandas(_deduplicate_batches, hashed.schema)
    if delay is not None:
        timestamped = candidates.withColumn("ts", timestamp_micros("time"))
        candidates = timestamped.withWatermark(
            "ts", format_interval(delay + MILLISECOND)
        )

    def emit_new_members(
        key: tuple, parts: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        if state.hasTimedOut:
            state.remove()
            return
        bloom = ScalableBloomFilter(*(state.get if state.exists else (0, [])))
        for pdf in parts:
            distinct = pdf.drop_duplicates("member")
            yield distinct.loc[
                bloom.add(distinct["digest"].to_numpy()), ["window", "member"]
            ]
        state.update((bloom.members, [layer.tobytes() for layer in bloom.layers]))
        if delay is not None:
            state.setTimeoutTimestamp(
                max(int(key[0]), state.getCurrentWatermarkMs() + 1)
            )

    timeout = (
        GroupStateTimeout.NoTimeout
        if delay is None
        else GroupStateTimeout.EventTimeTimeout
    )
    deduplicated = candidates.groupBy("window", "shard").applyInPandasWithState(
        emit_new_members,
        outputStructType="window long, member long",
        stateStructType="members long, layers array<binary>",
        outputMode="append",
        timeoutConf=timeout,
    )
    return deduplicated.select(
        timestamp_millis("window").alias("window_end"), col("member").alias(member_col)
    )


def _deduplicate_batches(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest row per window and member in each Arrow batch to limit hot-key skew."""
    for pdf in parts:
        yield pdf.sort_values("time").drop_duplicates(["window", "member"], keep="last")


class ScalableBloomFilter:
    """A Bloom filter whose layers grow by ``GROWTH_FACTOR``. Inserts go to the newest layer."""

    def __init__(self, num_members: int, layers: Iterable[bytes]) -> None:
        self.members = num_members
        self.layers = [np.frombuffer(layer, np.uint8).copy() for layer in layers]

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Insert distinct 64-bit hashes and return a boolean mask of those that were new."""
        is_new = np.ones(len(hashes), bool)
        for layer in self.layers:
            byte_offsets, masks = self._probes(hashes, layer)
            is_new &= ~(layer[byte_offsets] & masks).all(axis=1)
        pending = hashes[is_new]
        while len(pending):
            free_slots = (
                sum(8 * len(layer) for layer in self.layers) // BITS_PER_MEMBER
                - self.members
            )
            if not free_slots:
                free_slots = INITIAL_CAPACITY * GROWTH_FACTOR ** len(self.layers)
                self.layers.append(
                    np.zeros(free_slots * BITS_PER_MEMBER // 8, np.uint8)
                )
            chunk = pending[:free_slots]
            pending = pending[free_slots:]
            np.bitwise_or.at(self.layers[-1], *self._probes(chunk, self.layers[-1]))
            self.members += len(chunk)
        return is_new

    @staticmethod
    def _probes(hashes: np.ndarray, layer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's byte offsets and bit masks in a layer, using double hashing."""
        start = hashes.astype(np.uint64)[:, None]
        stride = (start >> np.uint64(32)) | np.uint64(1)
        bits = (start + stride * np.arange(NUM_HASHES, dtype=np.uint64)) % np.uint64(
            8 * len(layer)
        )
        return bits // 8, (1 << bits % 8).astype(np.uint8)
