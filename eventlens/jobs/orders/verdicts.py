"""Order statuses derived from each order's earliest create and pay events.

The streaming jobs keep both timestamps in state for every order, with no TTL: a duplicate event
must not be treated as a new order, no matter how late it arrives.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from eventlens.functions.times import MINUTE, add_duration
from eventlens.jobs.orders.events import (
    DEADLINE_MET,
    DEADLINE_MISSED,
    PAYMENT_TIMEOUT,
    NEVER_CREATED,
    NEVER_PAID,
    PAID,
    PAID_LATE,
    filter_create_and_pay_events,
    get_order_timestamps,
    read_create_and_pay_stream,
)
from eventlens.sinks.tables import UpsertTable, Table
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

OUTPUT_FILTERS = {
    "paid": f"result_msg = '{PAID}'",
    "paid_late": f"result_msg = '{PAID_LATE}'",
    "never_paid": f"result_msg = '{NEVER_PAID}'",
    "never_created": f"result_msg = '{NEVER_CREATED}'",
}


def order_pay_status(
    orders: DataFrame, *, limit: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Classify each order as paid on time, paid late, never paid, or paid with no create event.

    A payment timestamped before its create event counts as on time. Columns: ``order_id``,
    ``create_ts``, ``pay_ts``, ``result_msg``.
    """
    return get_order_timestamps(filter_create_and_pay_events(orders)).withColumn(
        "result_msg", _payment_status(limit)
    )


def stream_order_pay_status(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Upsert each order's status by ``order_id``; any later event may update it."""
    job = StreamJob(spark, output, options)
    orders = get_order_timestamps(read_create_and_pay_stream(job, source))
    table = UpsertTable(
        spark, f"{output}/order_status", ["order_id"], outputs=OUTPUT_FILTERS
    )
    return job.run_into(
        table, orders.withColumn("result_msg", _payment_status(limit)), mode="update"
    )


def order_deadline_check(
    orders: DataFrame, *, limit: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return each created order's ``deadline`` and whether it was ``paid`` before then."""
    return _get_deadline_statuses(
        get_order_timestamps(filter_create_and_pay_events(orders)), limit
    ).drop("due")


def stream_order_deadline_check(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write one status per created order when its deadline passes, even if it was paid earlier."""
    job = StreamJob(spark, output, options)
    table = Table(spark, f"{output}/verdicts")
    return _run_status_stream(
        job, source, table, lambda orders: _get_deadline_statuses(orders, limit)
    )


def order_status_with_grace(
    orders: DataFrame, *, limit: timedelta = PAYMENT_TIMEOUT, grace: timedelta = MINUTE
) -> DataFrame:
    """Return order statuses, using a grace period to bound the wait for a matching event.

    A payment matches a create event if it falls between ``grace`` before creation and ``grace``
    after the deadline. Otherwise each event is reported as unmatched on its own row.
    """
    return _get_statuses_with_grace(
        get_order_timestamps(filter_create_and_pay_events(orders)), limit, grace
    ).drop("due")


def stream_order_status_with_grace(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    grace: timedelta = MINUTE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Append each order status as soon as it is final; written rows are never updated."""
    job = StreamJob(spark, output, options)
    table = Table(spark, f"{output}/order_status", outputs=OUTPUT_FILTERS)
    return _run_status_stream(
        job,
        source,
        table,
        lambda orders: _get_statuses_with_grace(orders, limit, grace),
    )


def _payment_status(limit: timedelta) -> Column:
    return (
        when(col("pay_ts").isNull(), NEVER_PAID)
        .when(col("create_ts").isNull(), NEVER_CREATED)
        .when(col("pay_ts") < add_duration("create_ts", limit), PAID)
        .otherwise(PAID_LATE)
    )


def _get_deadline_statuses(orders: DataFrame, limit: timedelta) -> DataFrame:
    deadline = add_duration("create_ts", limit)
    paid_on_time = _payment_status(limit) == PAID
    return orders.filter("create_ts IS NOT NULL").select(
        "order_id",
        deadline.alias("deadline"),
        paid_on_time.alias("paid"),
        when(paid_on_time, DEADLINE_MET).otherwise(DEADLINE_MISSED).alias("result_msg"),
        deadline.alias("due"),
    )


def _get_statuses_with_grace(
    orders: DataFrame, limit: timedelta, grace: timedelta
) -> DataFrame:
    def build_row(create_ts: Column, pay_ts: Column, due_ts: Column) -> Column:
        return struct(
            create_ts.alias("create_ts"), pay_ts.alias("pay_ts"), due_ts.alias("due")
        )

    create_ts = col("create_ts")
    pay_ts = col("pay_ts")
    null_ts = lit(None).cast("timestamp")
    grace_deadline = add_duration(create_ts, limit + grace)
    is_matched = pay_ts.between(add_duration(create_ts, -grace), grace_deadline)
    matched_rows = array(build_row(create_ts, pay_ts, greatest(create_ts, pay_ts)))
    unmatched_rows = array(
        build_row(create_ts, null_ts, grace_deadline),
        build_row(null_ts, pay_ts, add_duration(pay_ts, grace)),
    )
    return (
        orders.select(
            "order_id", inline(when(is_matched, matched_rows).otherwise(unmatched_rows))
        )
        .filter("due IS NOT NULL")
        .select(
            "order_id",
            _payment_status(limit).alias("result_msg"),
            "create_ts",
            "pay_ts",
            "due",
        )
    )


def _run_status_stream(
    job: StreamJob,
    source: Source,
    table: Table,
    compute_statuses: Callable[[DataFrame], DataFrame],
) -> Table:
    """Write each status when the watermark passes its ``due`` time, after which it is final.

    The stateful aggregation emits an order only when it is updated. Orders whose status is not yet
    due are carried over to the next micro-batch, since they may never be emitted again.
    """
    pending_state = job.carry("pending_orders")

    def process_batch(batch: MicroBatch) -> None:
        min_timestamps = (F.min(name).alias(name) for name in ("create_ts", "pay_ts"))
        orders = (
            pending_state.added_to(batch, batch.rows)
            .groupBy("order_id")
            .agg(*min_timestamps)
        )
        statuses = compute_statuses(orders)
        if batch.watermark != batch.previous_watermark:
            batch.write(table, statuses.filter(batch.just_passed("due")).drop("due"))
        pending_ids = statuses.filter(~batch.passed("due")).select("order_id")
        pending_state.hand_on(batch, orders.join(pending_ids, "order_id", "left_semi"))

    def aggregate_on_time_events(events: DataFrame) -> DataFrame:
        # A late row could change a final status. Deduplication drops it; the aggregation would not.
        return get_order_timestamps(
            events.dropDuplicates() if job.options.live else events
        )

    events = read_create_and_pay_stream(job, source).drop("seq")
    job.run_settled([events], aggregate_on_time_events, process_batch, mode="update")
    return table
