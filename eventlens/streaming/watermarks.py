"""Watermarks with support for bounded input.

Spark closes a window only when a later event arrives, so the last windows of a bounded input would
never close. Every job therefore also reads its own marker directory. To signal the end of the
input, it writes a far-future sentinel event there, which advances the watermark past all real
events and is then filtered out.
"""

import json
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_millis,
    unix_micros,
    unix_seconds,
    when,
)

from eventlens.functions.times import MILLISECOND, SECOND, format_interval, to_micros
from eventlens.operators.windows import EVENT_CLOCK
from eventlens.sinks import files

# Exceeds any real event-time range, but can be doubled without overflowing a timestamp.
INFINITE_DELAY = timedelta(days=365 * 100_000)
LAST_EVENT_SECONDS = 2 * INFINITE_DELAY // SECOND
# Upper bound on the number of steps from the epoch to any event time, even in microseconds.
ALL_STEPS = 2**62


def with_watermark(
    events: DataFrame, source_df: DataFrame, delay: timedelta, end_dir: str
) -> DataFrame:
    """Add a watermarked event-time column. Timestamps in ``source_df`` also advance the watermark.

    ``source_df`` holds all source rows. They act as heartbeats, so the watermark advances even when
    none of them is relevant to the job.
    """

    def add_clock(df: DataFrame) -> DataFrame:
        # Spark drops rows at or before the watermark, which starts at the epoch. So clamp the event
        # clock to just after the epoch, and add an extra millisecond of delay below.
        df = df.withColumn(EVENT_CLOCK, greatest("ts", timestamp_millis(lit(1))))
        # Make all columns nullable, or the state schema would change when the sentinel arrives.
        return df.withColumns(
            {c: when(col("ts").isNotNull(), df[c]) for c in df.columns}
        )

    files.make_dirs(events.sparkSession, end_dir)
    sentinel = events.sparkSession.readStream.schema(f"{EVENT_CLOCK} timestamp").json(
        end_dir
    )
    # Spark pushes a filter below the watermark unless it references the event-time column. So
    # instead of a flag, rows carry an upper bound on that column, which only real events satisfy.
    event_rows = add_clock(events).withColumn("clock_limit", lit(LAST_EVENT_SECONDS))
    heartbeats = (
        add_clock(source_df.select("ts"))
        .drop("ts")
        .union(sentinel)
        .withColumn("clock_limit", lit(0))
    )
    return (
        event_rows.unionByName(heartbeats, allowMissingColumns=True)
        .withWatermark(EVENT_CLOCK, format_interval(delay + MILLISECOND))
        .filter(unix_seconds(EVENT_CLOCK) < col("clock_limit"))
        .drop("clock_limit")
    )


def mark_end_of_input(spark: SparkSession, end_dir: str) -> None:
    """Write the end-of-input sentinel for the streams that read ``end_dir``."""
    if not has_input_ended(spark, end_dir):
        sentinel = json.dumps({EVENT_CLOCK: LAST_EVENT_SECONDS})
        files.write_text_atomic(spark, f"{end_dir}/end.json", sentinel)


def has_input_ended(spark: SparkSession, end_dir: str) -> bool:
    """Return whether the end-of-input sentinel has been written."""
    return files.exists(spark, f"{end_dir}/end.json")


@dataclass(frozen=True)
class Watermark:
    """The event time up to which input is complete, in epoch milliseconds; initially 0."""

    millis: int = 0

    @classmethod
    def of_batch(
        cls, spark: SparkSession, checkpoint: str, batch_id: int
    ) -> "Watermark":
        """Read a micro-batch's watermark, which ``foreachBatch`` does not expose.

        Spark records it in the checkpoint's offset log before the batch starts and reuses it on
        replay.
        """
        if batch_id < 0:
            return cls()
        version, header, *_ = files.read_text(
            spark, f"{checkpoint}/offsets/{batch_id}"
        ).split("\n")
        if version != "v1":
            raise RuntimeError(f"unknown offset log format {version} in {checkpoint}")
        return cls(json.loads(header)["batchWatermarkMs"])

    @property
    def input_ended(self) -> bool:
        return self.millis >= END_OF_INPUT.millis

    def passed(self, ts: Column | str) -> Column:
        """Return a predicate that is true where the watermark has reached ``ts``."""
        if not self.millis or self.input_ended:
            return lit(self.input_ended)
        return unix_micros(ts) <= self.millis * to_micros(MILLISECOND)

    def last_passed(self, step: timedelta, ahead: timedelta) -> int:
        """Return the largest ``n`` for which the watermark has reached ``n * step - ahead``."""
        if not self.millis or self.input_ended:
            return ALL_STEPS if self.input_ended else -ALL_STEPS
        return (self.millis * MILLISECOND + ahead) // step


END_OF_INPUT = Watermark(INFINITE_DELAY // MILLISECOND)
