"""Detect payment timeouts for order create events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from eventlens.jobs.orders.events import (
    CREATE,
    PAYMENT_TIMEOUT,
    PAID,
    PAY,
    TIMED_OUT,
    filter_create_and_pay_events,
    read_create_and_pay_stream,
)
from eventlens.operators.sequences import FollowedBy
from eventlens.sinks.tables import Table
from eventlens.sources.streams import Source
from eventlens.streaming.batches import CarryoverState, MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from eventlens.streaming.patterns import resolve_pattern_starts

OUTPUT_FILTERS = {"paid": "pay_ts IS NOT NULL", "timeouts": "pay_ts IS NULL"}


def order_timeout(
    orders: DataFrame, *, limit: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return one row per create event, with the time of the next payment if within ``limit``.

    Events are ordered by ``ts``, then ``seq``. Duplicate create events each produce a row and may
    match the same payment. A payment with no earlier create event produces no row. Columns:
    ``create_seq``, ``order_id``, ``create_ts``, ``pay_ts``, ``result_msg``.
    """
    return _format_timeout_results(
        _build_payment_pattern(limit).match(filter_create_and_pay_events(orders))
    )


def stream_order_timeout(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Emit each create event to the ``paid`` or ``timeouts`` output once its result is final."""
    job = StreamJob(spark, output, options)
    table = Table(spark, f"{output}/orders", outputs=OUTPUT_FILTERS)
    order_state = job.carry("open_orders")

    def process_batch(batch: MicroBatch) -> None:
        batch.write(table, resolve_order_batch(batch, batch.rows, order_state, limit))

    job.run_in_time_order([read_create_and_pay_stream(job, source)], process_batch)
    return table


def resolve_order_batch(
    batch: MicroBatch, events: DataFrame, order_state: CarryoverState, limit: timedelta
) -> DataFrame:
    """Return the results finalized by a micro-batch of time-ordered create and pay events."""
    return _format_timeout_results(
        resolve_pattern_starts(
            batch, events, order_state, _build_payment_pattern(limit)
        )
    )


def _build_payment_pattern(limit: timedelta) -> FollowedBy:
    event_type = col("event_type")
    return FollowedBy(["order_id"], event_type == CREATE, event_type == PAY, limit)


def _format_timeout_results(create_events: DataFrame) -> DataFrame:
    return create_events.select(
        col("seq").alias("create_seq"),
        "order_id",
        col("ts").alias("create_ts"),
        col("end_ts").alias("pay_ts"),
        when(col("end_ts").isNotNull(), PAID).otherwise(TIMED_OUT).alias("result_msg"),
    )
