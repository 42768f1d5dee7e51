"""Approximate unique visitor counts using a fixed-size hashed bitmap.

Each visitor sets one bit. Hash collisions can cause undercounting, but never overcounting.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    shiftright,
)

from eventlens.functions.hashing import bitmap_index
from eventlens.functions.times import HOUR, window_end
from eventlens.jobs.traffic.visitors import VISIT_FIELDS, read_visit_stream
from eventlens.operators.scans import by_arrival, scan, through_current_row
from eventlens.operators.windows import (
    count_per_window,
    aggregate_per_window,
    window_keys,
)
from eventlens.plans.lineage import stored
from eventlens.sinks.tables import UpsertTable, Table, save_snapshot
from eventlens.sources.events import missing_field, fail_on_invalid_rows, views
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from eventlens.streaming.patterns import first_occurrences

# Default bitmap size in bits, and default hash multiplier.
BITMAP_SIZE = 2**29
HASH_MULTIPLIER = 61


def unique_visitors_bitmap(
    behavior: DataFrame,
    *,
    size: timedelta = HOUR,
    bits: int = BITMAP_SIZE,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Estimate each window's unique visitors (``uv``) as the number of set bits in its bitmap."""
    hashed_visits = _with_bitmap_index(views(behavior, "user_id"), bits, multiplier)
    bitmap_words = aggregate_per_window(
        hashed_visits.withColumn("word", shiftright("slot", 6)),
        size,
        ["word"],
        bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("bits"),
    )
    return bitmap_words.groupBy("window_end").agg(F.sum(bit_count("bits")).alias("uv"))


def stream_unique_visitors_bitmap(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: timedelta = HOUR,
    bits: int = BITMAP_SIZE,
    multiplier: int = HASH_MULTIPLIER,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Incrementally upsert each window's bitmap count, including windows that are still open.

    The state store tracks which bits are set. Each micro-batch adds the number of newly set
    bits to the stored counts.
    """
    # In a live job, splitting a backlog into batches would advance the watermark past unread rows.
    job = StreamJob(spark, output, options, paced=not options.live)
    hashed_visits = job.expiring(
        _with_bitmap_index(read_visit_stream(job, source), bits, multiplier)
    )
    newly_set_bits = first_occurrences(
        hashed_visits, *window_keys(hashed_visits, size), "slot"
    ).select("window_end")
    table = UpsertTable(spark, f"{output}/unique_visitors", ["window_end"])

    def process_batch(batch: MicroBatch) -> None:
        counts = batch.rows.groupBy("window_end").agg(count("*").alias("uv"))
        existing = table.stored(before=batch.id)
        if existing is not None:
            combined = existing.join(counts, "window_end", "left_semi").unionByName(
                counts
            )
            counts = combined.groupBy("window_end").agg(F.sum("uv").alias("uv"))
        batch.write(table, counts)

    job.run_updates(newly_set_bits, process_batch)
    return table


def running_unique_visitors(
    behavior: DataFrame,
    *,
    size: timedelta = HOUR,
    bits: int = BITMAP_SIZE,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Return the running bitmap count within each window after every view.

    This matches the output of a per-event trigger. Views are processed in ``seq`` order, and each
    produces a row even if the count is unchanged. Columns: ``seq``, ``window_end``, ``uv``.
    """
    hashed_visits = _with_bitmap_index(views(behavior, "user_id"), bits, multiplier)
    hashed_visits = stored(
        hashed_visits.select(window_end("ts", size).alias("window_end"), "seq", "slot"),
        "slots",
    )
    first_visit_per_bit = hashed_visits.groupBy("window_end", "slot").agg(
        F.min("seq").alias("seq")
    )
    # Add one marker row per bit, sorted just before the first view that sets it.
    markers_and_views = first_visit_per_bit.select(
        "window_end", "seq", lit(False).alias("is_view")
    ).union(hashed_visits.select("window_end", "seq", lit(True)))
    running_bit_count = through_current_row(F.sum, (~col("is_view")).cast("long"))
    running_counts = scan(
        markers_and_views, ["window_end"], by_arrival("is_view"), uv=running_bit_count
    )
    return running_counts.filter("is_view").select("seq", "window_end", "uv")


def save_running_unique_visitors(
    behavior: DataFrame,
    output: str,
    *,
    size: timedelta = HOUR,
    bits: int = BITMAP_SIZE,
    multiplier: int = HASH_MULTIPLIER,
    strict: bool = False,
) -> Table:
    """Save the running bitmap counts. Quarantine incomplete rows, or fail on them if ``strict``."""
    validated = behavior.withColumn("reason", missing_field(*VISIT_FIELDS))
    if strict:
        behavior = fail_on_invalid_rows(validated, BEHAVIOR)
    else:
        save_snapshot(
            validated.filter("reason IS NOT NULL"), f"{output}/rejects/{BEHAVIOR.name}"
        )
    counts = running_unique_visitors(
        behavior, size=size, bits=bits, multiplier=multiplier
    )
    return save_snapshot(counts, f"{output}/running_unique_visitors")


def bitmap_size_accuracy(
    behavior: DataFrame,
    *,
    sizes_log2: Sequence[int] = (12, 16, 20, 27, 29),
    size: timedelta = HOUR,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Measure each window's visitor undercount from hash collisions at several bitmap sizes.

    Use this to choose ``bits``. Each ``n`` in ``sizes_log2`` is a bitmap of ``2 ** n`` bits.
    """
    visitors = count_per_window(views(behavior, "user_id"), size, "user_id")
    # The index in a smaller bitmap is the low-order bits of the index in the largest one.
    low_bits = expr("slot & (shiftleft(1L, size_log2) - 1)")
    return (
        _with_bitmap_index(visitors, 2 ** max(sizes_log2), multiplier)
        .withColumn("size_log2", explode(lit(list(sizes_log2))))
        .groupBy("window_end", "size_log2")
        .agg(count("*").alias("uv_exact"), count_distinct(low_bits).alias("uv_bitmap"))
        .withColumn("lost", col("uv_exact") - col("uv_bitmap"))
    )


def _with_bitmap_index(visits: DataFrame, bits: int, multiplier: int) -> DataFrame:
    return visits.withColumn("slot", bitmap_index("user_id", bits, multiplier))
