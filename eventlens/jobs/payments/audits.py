"""Batch reconciliation audits, run once all payments and receipts have arrived."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    when,
)

from eventlens.functions.times import seconds_between, utc_day
from eventlens.jobs.payments.bookings import (
    MATCHED,
    MATCH_TOLERANCE,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
    union_transactions,
    is_payment,
    match_status,
    extract_payment_transactions,
    extract_receipt_transactions,
)
from eventlens.operators.matching import match_one_to_one
from eventlens.operators.scans import over_following, over_preceding, by_time, scan
from eventlens.sinks.tables import UpsertTable, Table


def tx_unmatched(
    orders: DataFrame, receipts: DataFrame, *, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return records with no counterpart within ``tolerance``, with ``reason`` and ``nearest_ts``.

    ``reason`` distinguishes a missing payment or receipt (``no_counterpart``) from a delayed one
    (``outside_tolerance``). A counterpart counts even if it also matches another record.
    """
    has_no_counterpart = col("nearest_ts").isNull()
    reason = when(has_no_counterpart, "no_counterpart").otherwise("outside_tolerance")
    return (
        _with_nearest_counterpart(union_transactions(orders, receipts))
        .filter(has_no_counterpart | (col("distance") > tolerance.total_seconds()))
        .select("side", "seq", "tx_id", "ts", reason.alias("reason"), "nearest_ts")
    )


def pay_channel_daily(
    orders: DataFrame, receipts: DataFrame, *, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Aggregate receipt counts and mean lag per day and payment channel.

    Receipts are counted as within tolerance, outside tolerance or missing a payment, under their
    own UTC day. Lag is the absolute time difference to the nearest payment with the same ``tx_id``.
    """
    lag_seconds = col("distance")
    tolerance_seconds = tolerance.total_seconds()
    return (
        _with_nearest_counterpart(union_transactions(orders, receipts))
        .filter(~is_payment())
        .groupBy(utc_day("ts").alias("day"), "pay_channel")
        .agg(
            count("*").alias("receipts"),
            count_if(lag_seconds <= tolerance_seconds).alias("matched"),
            count_if(lag_seconds > tolerance_seconds).alias("off_time"),
            count_if(lag_seconds.isNull()).alias("without_pay"),
            avg(lag_seconds).alias("mean_abs_lag_seconds"),
        )
    )


def _with_nearest_counterpart(transactions: DataFrame) -> DataFrame:
    """Add the other side's ``nearest_ts`` (the earlier on ties) and its ``distance`` in seconds."""
    pay_ts = when(is_payment(), col("ts"))
    receipt_ts = when(~is_payment(), col("ts"))
    window_aggs = {
        "last_pay": over_preceding(F.max, pay_ts),
        "next_pay": over_following(F.min, pay_ts),
        "last_receipt": over_preceding(F.max, receipt_ts),
        "next_receipt": over_following(F.min, receipt_ts),
    }
    previous_ts = when(is_payment(), col("last_receipt")).otherwise(col("last_pay"))
    next_ts = when(is_payment(), col("next_receipt")).otherwise(col("next_pay"))
    next_is_closer = seconds_between("ts", next_ts) < seconds_between(previous_ts, "ts")
    return (
        scan(transactions, ["tx_id"], by_time("side", "seq"), **window_aggs)
        .withColumn(
            "nearest_ts", coalesce(when(next_is_closer, next_ts), previous_ts, next_ts)
        )
        .withColumn("distance", F.abs(seconds_between("ts", "nearest_ts")))
        .drop(*window_aggs)
    )


def tx_reconcile_by_id(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one row per ``tx_id``, classified as matched, unmatched or repeated.

    Timing is ignored, as this is the closing reconciliation where delays no longer matter.
    ``matched`` means exactly one payment and one receipt.
    """
    payment_count = col("pays")
    receipt_count = col("receipts")
    status = (
        when(receipt_count == 0, UNMATCHED_PAY)
        .when(payment_count == 0, UNMATCHED_RECEIPT)
        .when((payment_count == 1) & (receipt_count == 1), MATCHED)
        .otherwise("repeated")
    )
    return (
        union_transactions(orders, receipts)
        .groupBy("tx_id")
        .agg(
            count_if(is_payment()).alias("pays"),
            count_if(~is_payment()).alias("receipts"),
            count_distinct("order_id").alias("order_count"),
            F.min(when(is_payment(), col("ts"))).alias("first_pay_ts"),
            F.min(when(~is_payment(), col("ts"))).alias("first_receipt_ts"),
        )
        .withColumn("status", status)
    )


def save_tx_ledger(orders: DataFrame, receipts: DataFrame, output: str) -> Table:
    """Upsert the closing ledger into a table keyed by ``tx_id``."""
    ledger = UpsertTable(orders.sparkSession, f"{output}/ledger", ["tx_id"])
    ledger.write(tx_reconcile_by_id(orders, receipts))
    return ledger


def tx_match_one_to_one(
    orders: DataFrame, receipts: DataFrame, *, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Match each receipt to at most one payment, so that duplicates remain visible.

    Payments are matched greedily in time order, each to the earliest unmatched receipt within
    ``tolerance``. Every record appears exactly once. Columns: ``tx_id``, ``pay_seq``,
    ``receipt_seq``, ``status``.
    """
    pairs = match_one_to_one(
        extract_payment_transactions(orders),
        extract_receipt_transactions(receipts),
        "tx_id",
        tolerance,
    )
    renamed_pairs = pairs.selectExpr(
        "tx_id", "left_seq AS pay_seq", "right_seq AS receipt_seq"
    )
    return renamed_pairs.withColumn("status", match_status())
