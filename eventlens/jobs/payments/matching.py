"""Match payments to receipts with an interval join on ``tx_id``.

Matching is many-to-many: duplicate records produce every pair within the interval.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, when

from eventlens.functions.times import add_duration
from eventlens.jobs.payments.bookings import (
    MATCHED,
    MATCH_TOLERANCE,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
    is_payment,
    match_status,
    extract_payment_transactions,
    extract_receipt_transactions,
    read_payment_stream,
    read_receipt_stream,
)
from eventlens.operators.joins import interval_join, outer_interval_join
from eventlens.sinks.tables import Table
from eventlens.sources.streams import Source
from eventlens.streaming.batches import CarryoverState, MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

TIMESTAMP_COLUMNS = ("pay_ts", "receipt_ts")
PAIR_COLUMNS = (
    "tx_id",
    "pay_seq",
    "order_id",
    "pay_ts",
    "receipt_seq",
    "pay_channel",
    "receipt_ts",
)
OUTPUT_FILTERS = {
    status: f"status = '{status}'"
    for status in (MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT)
}


def tx_match(
    orders: DataFrame,
    receipts: DataFrame,
    *,
    lower: timedelta = -MATCH_TOLERANCE,
    upper: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """Join each payment on ``tx_id`` to receipts from ``pay_ts + lower`` to ``pay_ts + upper``.

    Both bounds are inclusive, and unmatched records are dropped.
    """
    return _match_payments_to_receipts(
        extract_payment_transactions(orders),
        extract_receipt_transactions(receipts),
        lower,
        upper,
    )


def stream_tx_match(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    *,
    lower: timedelta = -MATCH_TOLERANCE,
    upper: timedelta = MATCH_TOLERANCE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write each payment-receipt pair once both streams have advanced past its later timestamp."""
    job = StreamJob(spark, output, options)
    order_events = read_payment_stream(job, orders)
    receipt_events = read_receipt_stream(job, receipts)
    table = Table(spark, f"{output}/pairs")
    tx_state = job.carry("bookings")

    def process_batch(batch: MicroBatch) -> None:
        transactions = tx_state.added_to(batch, batch.rows)
        pairs = _match_payments_to_receipts(
            transactions.filter(is_payment()),
            transactions.filter(~is_payment()),
            lower,
            upper,
        )
        batch.write(
            table, pairs.filter(batch.just_passed(greatest(*TIMESTAMP_COLUMNS)))
        )
        tx_state.hand_on(
            batch,
            transactions.filter(~batch.passed(add_duration("ts", max(upper, -lower)))),
        )

    job.run_in_time_order(
        [
            extract_payment_transactions(order_events),
            extract_receipt_transactions(receipt_events),
        ],
        process_batch,
    )
    return table


def tx_reconcile(
    orders: DataFrame, receipts: DataFrame, *, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return all pairs within ``tolerance``, plus every unmatched payment and receipt.

    ``status`` is ``matched``, ``unmatched_pay`` or ``unmatched_receipt``, and the columns of a
    missing side are null. No record is both matched and unmatched.
    """
    return _reconcile(
        extract_payment_transactions(orders),
        extract_receipt_transactions(receipts),
        tolerance,
    )


def stream_tx_reconcile(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    *,
    tolerance: timedelta = MATCH_TOLERANCE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Reconcile two streams into ``matched``, ``unmatched_pay`` and ``unmatched_receipt``."""
    job = StreamJob(spark, output, options)
    order_events = read_payment_stream(job, orders)
    receipt_events = read_receipt_stream(job, receipts)
    table = Table(spark, f"{output}/reconciled", outputs=OUTPUT_FILTERS)
    tx_state = job.carry("bookings")

    def process_batch(batch: MicroBatch) -> None:
        batch.write(
            table, reconcile_transaction_batch(batch, batch.rows, tx_state, tolerance)
        )

    job.run_in_time_order(
        [
            extract_payment_transactions(order_events),
            extract_receipt_transactions(receipt_events),
        ],
        process_batch,
    )
    return table


def reconcile_transaction_batch(
    batch: MicroBatch,
    transactions: DataFrame,
    tx_state: CarryoverState,
    tolerance: timedelta,
) -> DataFrame:
    """Return the results finalized by a micro-batch of time-ordered transaction records.

    Records are kept in state for ``2 * tolerance``: each is pending for one ``tolerance`` interval
    and can match another pending record for one more.
    """
    transactions = tx_state.added_to(batch, transactions)
    tx_state.hand_on(
        batch, transactions.filter(~batch.passed(add_duration("ts", 2 * tolerance)))
    )
    results = _reconcile(
        transactions.filter(is_payment()), transactions.filter(~is_payment()), tolerance
    )
    latest_ts = greatest(*TIMESTAMP_COLUMNS)
    due_ts = when(col("status") == MATCHED, latest_ts).otherwise(
        add_duration(latest_ts, tolerance)
    )
    return results.filter(batch.just_passed(due_ts))


def _match_payments_to_receipts(
    payments: DataFrame, receipts: DataFrame, lower: timedelta, upper: timedelta
) -> DataFrame:
    joined = interval_join(
        _select_payment_columns(payments),
        _select_receipt_columns(receipts),
        "tx_id",
        TIMESTAMP_COLUMNS,
        lower,
        upper,
    )
    return joined.select(*PAIR_COLUMNS)


def _reconcile(
    payments: DataFrame, receipts: DataFrame, tolerance: timedelta
) -> DataFrame:
    joined = outer_interval_join(
        _select_payment_columns(payments),
        _select_receipt_columns(receipts),
        "tx_id",
        TIMESTAMP_COLUMNS,
        tolerance,
    )
    return joined.select(*PAIR_COLUMNS, match_status().alias("status"))


def _select_payment_columns(transactions: DataFrame) -> DataFrame:
    return transactions.selectExpr(
        "tx_id", "seq AS pay_seq", "order_id", "ts AS pay_ts"
    )


def _select_receipt_columns(transactions: DataFrame) -> DataFrame:
    return transactions.selectExpr(
        "tx_id", "seq AS receipt_seq", "pay_channel", "ts AS receipt_ts"
    )
