"""Deduplication of redelivered events and auditing of late-arriving events."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from eventlens.functions.numbers import floor_div
from eventlens.functions.times import MILLISECOND, SECOND, to_micros, utc_day
from eventlens.operators.scans import by_arrival, scan, through_current_row
from eventlens.sinks.tables import Table
from eventlens.sources.events import clean_actions, all_not_null
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.streams import Source
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from eventlens.streaming.patterns import first_occurrences

# Typical watermark delays for streaming jobs, in seconds.
WATERMARK_DELAYS_SECONDS = (1, 3, 5, 61)


def drop_resent_events(behavior: DataFrame) -> DataFrame:
    """Deduplicate behavior events that were delivered more than once.

    Duplicates differ only in ``seq`` and padding, and would inflate every count. Nulls are treated
    as equal.
    """
    return clean_actions(behavior, "ts").select(*BEHAVIOR.fields).distinct()


def stream_drop_resent_events(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Emit the first occurrence of each behavior event. Deduplication state never expires."""
    job = StreamJob(spark, output, options, paced=True)
    events = clean_actions(job.events(source, BEHAVIOR, required=["ts"]))
    deduplicated_events = first_occurrences(events, *BEHAVIOR.fields)
    table = Table(spark, f"{output}/events")
    return job.run_into(table, deduplicated_events, mode="update")


def late_event_audit(
    streams: Mapping[str, DataFrame], *, waits: Sequence[int] = WATERMARK_DELAYS_SECONDS
) -> DataFrame:
    """Count events per stream and day whose lag exceeds each threshold in ``waits`` (seconds).

    An event's lag is the maximum event time seen so far in its stream minus its own event time.
    """
    labeled_streams = (
        df.filter(all_not_null("ts")).select(lit(name).alias("source"), "seq", "ts")
        for name, df in streams.items()
    )
    max_event_time = through_current_row(F.max, col("ts"))
    events = scan(
        reduce(DataFrame.union, labeled_streams),
        ["source"],
        by_arrival(),
        clock=max_event_time,
    )
    lag_micros = unix_micros("clock") - unix_micros("ts")
    return events.groupBy("source", utc_day("ts").alias("day")).agg(
        count("*").alias("event_count"),
        count_if(lag_micros > 0).alias("out_of_order"),
        *(
            count_if(lag_micros > to_micros(delay * SECOND)).alias(f"over_{delay}s")
            for delay in waits
        ),
        floor_div(F.max(lag_micros), to_micros(MILLISECOND)).alias("max_lag_ms"),
    )
