"""Normalize payments and receipts into transaction records with a common schema.

Columns: ``side``, ``tx_id``, ``seq``, ``ts``, ``order_id`` (payments only) and
``pay_channel`` (receipts only).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from eventlens.functions.text import trimmed
from eventlens.functions.times import SECOND
from eventlens.jobs.orders.events import PAY
from eventlens.sources.events import all_not_null
from eventlens.sources.feeds import ORDERS, RECEIPTS
from eventlens.sources.streams import Source
from eventlens.streaming.job import StreamJob

PAY_SIDE, RECEIPT_SIDE = "pay", "receipt"
MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
# Maximum time difference between a payment and its receipt, in either direction (inclusive).
MATCH_TOLERANCE = 5 * SECOND


def extract_payment_transactions(orders: DataFrame) -> DataFrame:
    """Return transaction records for order events of any type with a timestamp and ``tx_id``."""
    return _normalize_transactions(
        orders, PAY_SIDE, col("order_id"), lit(None).cast("string")
    )


def extract_receipt_transactions(receipts: DataFrame) -> DataFrame:
    """Return transaction records for receipts with a timestamp and ``tx_id``."""
    return _normalize_transactions(
        receipts, RECEIPT_SIDE, lit(None).cast("long"), trimmed("pay_channel")
    )


def union_transactions(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the union of payment and receipt transaction records."""
    return extract_payment_transactions(orders).union(
        extract_receipt_transactions(receipts)
    )


def is_payment() -> Column:
    """Return a predicate that is true for payment records."""
    return col("side") == PAY_SIDE


def match_status() -> Column:
    """Derive the match status from ``pay_seq`` and ``receipt_seq``, one of which may be null."""
    return (
        when(col("receipt_seq").isNull(), UNMATCHED_PAY)
        .when(col("pay_seq").isNull(), UNMATCHED_RECEIPT)
        .otherwise(MATCHED)
    )


def read_payment_stream(job: StreamJob, orders: Source) -> DataFrame:
    """Read the order event stream, requiring a ``tx_id`` on ``pay`` events."""
    rejection_reason = when(trimmed("event_type") == PAY, _missing_tx_id_reason())
    return job.events(orders, ORDERS, required=["ts"], fault=rejection_reason)


def read_receipt_stream(job: StreamJob, receipts: Source) -> DataFrame:
    """Read the receipt stream, requiring a ``tx_id`` on every receipt."""
    return job.events(
        receipts, RECEIPTS, required=["ts"], fault=_missing_tx_id_reason()
    )


def _missing_tx_id_reason() -> Column:
    return when(col("tx_id").isNull() | (trimmed("tx_id") == ""), "missing_tx_id")


def _normalize_transactions(
    events: DataFrame, side: str, order_id: Column, channel: Column
) -> DataFrame:
    return events.select(
        lit(side).alias("side"),
        trimmed("tx_id").alias("tx_id"),
        "seq",
        "ts",
        order_id.alias("order_id"),
        channel.alias("pay_channel"),
    ).filter(all_not_null("ts") & (col("tx_id") != ""))
