"""Run the payment analytics with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import payments
from eventlens.jobs.replay import replay
from eventlens.plans.lineage import new_scratch_path
from eventlens.sources.feeds import CSV_LINES, ORDERS, RECEIPTS


def tx_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments matched to receipts within five seconds."""
    return replay(payments.stream_tx_match, spark, data_dir, ORDERS, RECEIPTS)


def tx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs, plus unmatched payments and receipts."""
    return replay(payments.stream_tx_reconcile, spark, data_dir, ORDERS, RECEIPTS)


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement stage of each created order."""
    return replay(payments.stream_order_settlement, spark, data_dir, ORDERS, RECEIPTS)


def order_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's labelled output, replaying stored CSV lines in place of its sockets."""
    return replay(payments.stream_order_monitor, spark, data_dir, CSV_LINES, CSV_LINES)


def tx_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched payment and receipt with the reason it did not match."""
    return payments.tx_unmatched(*_read_orders_and_receipts(spark, data_dir))


def tx_reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing ledger, keyed by ``tx_id``."""
    return payments.save_tx_ledger(
        *_read_orders_and_receipts(spark, data_dir), new_scratch_path(spark, "ledger")
    ).read()


def tx_match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reconciliation in which every payment and receipt appears exactly once."""
    return payments.tx_match_one_to_one(*_read_orders_and_receipts(spark, data_dir))


def pay_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily receipt counts and mean lag for each payment channel."""
    return payments.pay_channel_daily(*_read_orders_and_receipts(spark, data_dir))


def _read_orders_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ORDERS.read(spark, data_dir), RECEIPTS.read(spark, data_dir)
