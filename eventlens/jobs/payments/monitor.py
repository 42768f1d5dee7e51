"""Monitor order timeouts and reconciliation in one job, with labelled lines for console output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from eventlens.jobs.orders.events import (
    PAYMENT_TIMEOUT,
    PAID,
    TIMED_OUT,
    filter_create_and_pay_events,
)
from eventlens.jobs.orders.timeouts import resolve_order_batch
from eventlens.jobs.payments.bookings import (
    MATCHED,
    MATCH_TOLERANCE,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
    union_transactions,
    read_receipt_stream,
)
from eventlens.jobs.payments.matching import reconcile_transaction_batch
from eventlens.sinks.tables import Table
from eventlens.sources.feeds import ORDERS
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

# Fixed console label for each result status.
LABELS = {
    PAID: "payed",
    TIMED_OUT: "timeout",
    MATCHED: "matched",
    UNMATCHED_PAY: "unmatchedPays",
    UNMATCHED_RECEIPT: "unmatchedReceipts",
}
OUTPUT_FILTERS = {label: f"label = '{label}'" for label in LABELS.values()}


def stream_order_monitor(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    tolerance: timedelta = MATCH_TOLERANCE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Monitor order and receipt streams, typically two sockets, for timeouts and mismatches.

    Each source is read once for both checks. Every result is written as a ``label`` and a JSON
    ``line``. The ``console`` option also prints each line under its label.
    """
    job = StreamJob(spark, output, options)
    table = Table(spark, f"{output}/monitor", outputs=OUTPUT_FILTERS)
    order_state = job.carry("open_orders")
    tx_state = job.carry("bookings")

    def process_batch(batch: MicroBatch) -> None:
        events = batch.reused(batch.rows)
        order_events = events.filter("is_order")
        transactions = union_transactions(order_events, events.filter("NOT is_order"))
        timeout_results = resolve_order_batch(
            batch, filter_create_and_pay_events(order_events), order_state, limit
        )
        reconciliation_results = reconcile_transaction_batch(
            batch, transactions, tx_state, tolerance
        )
        batch.write(
            table,
            _label_results(timeout_results, "result_msg").union(
                _label_results(reconciliation_results, "status")
            ),
        )

    streams = [
        job.events(orders, ORDERS, required=["ts"]).withColumn("is_order", lit(True)),
        read_receipt_stream(job, receipts).withColumn("is_order", lit(False)),
    ]
    job.run_in_time_order(streams, process_batch)
    return table


def _label_results(results: DataFrame, status_col: str) -> DataFrame:
    json_line = to_json(struct(*results.columns), {"timeZone": "UTC"})
    labelled = results.select(col(status_col).alias("label"), json_line.alias("line"))
    return labelled.replace(LABELS, subset="label")
