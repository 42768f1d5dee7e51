"""Track order settlement from creation through payment to the provider's receipt."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    sequence,
    struct,
    when,
)

from eventlens.functions.text import trimmed
from eventlens.functions.times import HOUR, time_bucket_index, add_duration
from eventlens.jobs.orders.events import CREATE, PAYMENT_TIMEOUT, PAY
from eventlens.jobs.payments.bookings import (
    MATCH_TOLERANCE,
    extract_receipt_transactions,
    read_receipt_stream,
)
from eventlens.operators.joins import asof_join
from eventlens.sinks.partitioned import PartitionedTable
from eventlens.sinks.tables import UpsertTable, Table
from eventlens.sources.events import all_not_null
from eventlens.sources.feeds import ORDERS
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

ORDER_FACT_COLUMNS = ("order_id", "create_ts", "pay")
RECEIPT_COLUMNS = ("tx_id", "ts", "seq", "pay_channel")


def order_settlement(
    orders: DataFrame,
    receipts: DataFrame,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """Classify each created order as ``unpaid``, ``paid_late``, ``unconfirmed`` or ``settled``.

    Uses the order's earliest payment and the earliest receipt within ``tolerance`` of that payment.
    """
    return _compute_settlement_stages(
        _get_earliest_per_order(_extract_order_facts(orders)),
        _select_receipts(receipts),
        limit,
        tolerance,
    )


def stream_order_settlement(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    tolerance: timedelta = MATCH_TOLERANCE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Upsert each order's settlement stage by ``order_id``. No event is dropped as late.

    The state store holds each order's earliest create and pay events. Payments and receipts are
    also stored in hourly partitions, so a micro-batch reads only those that could contain a match.
    """
    job = StreamJob(spark, output, options)
    order_events = job.events(orders, ORDERS, required=["order_id", "event_type", "ts"])
    receipt_events = read_receipt_stream(job, receipts)
    settlement_table = UpsertTable(spark, f"{output}/settlement", ["order_id"])
    payments_table = PartitionedTable(spark, f"{output}/payments", "hour")
    receipts_table = PartitionedTable(spark, f"{output}/receipts", "hour")

    def process_batch(batch: MicroBatch) -> None:
        updated_orders = batch.rows.filter("order_id IS NOT NULL")
        new_receipts = batch.rows.filter("order_id IS NULL").select(*RECEIPT_COLUMNS)
        # Write each order to all of its payment-hour partitions, so none holds only stale facts.
        payments_table.write(
            updated_orders.select(
                *ORDER_FACT_COLUMNS, explode("pay_hours").alias("hour")
            ),
            batch.id,
        )
        receipts_table.write(
            new_receipts.withColumn("hour", time_bucket_index("ts", HOUR)), batch.id
        )
        facts = updated_orders.select(*ORDER_FACT_COLUMNS)
        candidate_receipts = new_receipts
        if batch.id > 0:
            paid_orders = _get_earliest_per_order(
                payments_table.partitions_of(
                    _explode_hours_in_tolerance(new_receipts, "ts", tolerance)
                )
            )
            join_condition = col("pay.tx_id") == col("tx_id")
            affected_orders = paid_orders.join(
                new_receipts.select("tx_id").distinct(), join_condition, "left_semi"
            )
            facts = batch.reused(_get_earliest_per_order(facts.union(affected_orders)))
            candidate_receipts = receipts_table.partitions_of(
                _explode_hours_in_tolerance(facts, "pay.ts", tolerance)
            )
        batch.write(
            settlement_table,
            _compute_settlement_stages(
                facts, candidate_receipts.select(*RECEIPT_COLUMNS), limit, tolerance
            ),
        )

    pay_hours = collect_set(time_bucket_index("pay.ts", HOUR)).alias("pay_hours")
    order_facts = _get_earliest_per_order(_extract_order_facts(order_events), pay_hours)
    combined_stream = order_facts.unionByName(
        _select_receipts(receipt_events), allowMissingColumns=True
    )
    job.run_updates(combined_stream, process_batch)
    return settlement_table


def _extract_order_facts(orders: DataFrame) -> DataFrame:
    event_type = trimmed("event_type")
    payment = struct("ts", "seq", trimmed("tx_id").alias("tx_id"))
    return orders.filter(
        all_not_null("order_id", "ts") & event_type.isin(CREATE, PAY)
    ).select(
        "order_id",
        when(event_type == CREATE, col("ts")).alias("create_ts"),
        when(event_type == PAY, payment).alias("pay"),
    )


def _get_earliest_per_order(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    min_aggs = F.min("create_ts").alias("create_ts"), F.min("pay").alias("pay")
    return facts.groupBy("order_id").agg(*min_aggs, *extra_aggs)


def _explode_hours_in_tolerance(
    df: DataFrame, ts_col: str, tolerance: timedelta
) -> DataFrame:
    first_hour, last_hour = (
        time_bucket_index(add_duration(ts_col, offset), HOUR)
        for offset in (-tolerance, tolerance)
    )
    return df.select(explode(sequence(first_hour, last_hour)).alias("hour"))


def _select_receipts(receipts: DataFrame) -> DataFrame:
    return extract_receipt_transactions(receipts).select(*RECEIPT_COLUMNS)


def _compute_settlement_stages(
    facts: DataFrame, receipts: DataFrame, limit: timedelta, tolerance: timedelta
) -> DataFrame:
    created_orders = facts.filter("create_ts IS NOT NULL").select(
        "order_id",
        "create_ts",
        col("pay.ts").alias("pay_ts"),
        "pay.tx_id",
        # Unpaid orders never match; falling back to create_ts only avoids skew across tasks.
        coalesce(add_duration("pay.ts", -tolerance), "create_ts").alias("ts"),
    )
    receipt = when(col("next.ts") <= add_duration("pay_ts", tolerance), col("next"))
    status = (
        when(col("pay_ts").isNull(), "unpaid")
        .when(col("pay_ts") >= add_duration("create_ts", limit), "paid_late")
        .when(receipt.isNull(), "unconfirmed")
        .otherwise("settled")
    )
    return asof_join(created_orders, receipts, ["tx_id"], "next", forward=True).select(
        "order_id",
        "create_ts",
        "pay_ts",
        "tx_id",
        receipt["ts"].alias("receipt_ts"),
        receipt["pay_channel"].alias("pay_channel"),
        status.alias("status"),
    )
