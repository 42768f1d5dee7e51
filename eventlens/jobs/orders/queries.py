"""Run the order jobs with default settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import orders
from eventlens.jobs.replay import replay
from eventlens.sources.feeds import ORDERS


def order_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each create event as paid within 15 minutes or timed out."""
    return replay(orders.stream_order_timeout, spark, data_dir, ORDERS)


def order_pay_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as paid on time, paid late, unpaid, or paid without a create event."""
    return replay(orders.stream_order_pay_status, spark, data_dir, ORDERS)


def order_deadline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each created order's payment status at its deadline."""
    return replay(orders.stream_order_deadline_check, spark, data_dir, ORDERS)


def order_status_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses finalized after a one-minute grace period."""
    return replay(orders.stream_order_status_with_grace, spark, data_dir, ORDERS)


def order_conversion_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment conversion metrics by order creation hour."""
    return orders.order_conversion_hourly(ORDERS.read(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders awaiting payment per minute."""
    return orders.open_order_backlog(ORDERS.read(spark, data_dir))


def pay_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the time to payment."""
    return orders.pay_delay_quantiles(ORDERS.read(spark, data_dir))
