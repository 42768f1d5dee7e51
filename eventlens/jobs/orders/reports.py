"""Payment latency reports based on each order's earliest create and pay events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from eventlens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    add_duration,
    utc_day,
    window_end,
)
from eventlens.jobs.orders.events import PAYMENT_TIMEOUT, NEVER_PAID, PAID, PAID_LATE
from eventlens.jobs.orders.verdicts import order_pay_status
from eventlens.operators.scans import by_time, scan, through_current_row

PERCENTILES = (50, 90, 99)


def order_conversion_hourly(
    orders: DataFrame, *, limit: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return on-time, late and unpaid order counts, timeout rate and mean wait per creation hour.

    The mean wait covers only orders paid on time; a payment before creation counts as 0 seconds.
    """
    status = col("result_msg")
    wait_seconds = greatest(seconds_between("create_ts", "pay_ts"), lit(0.0))
    return (
        _get_created_order_statuses(orders, limit)
        .groupBy(window_end("create_ts", HOUR).alias("window_end"))
        .agg(
            count("*").alias("created"),
            count_if(status == PAID).alias("paid"),
            count_if(status == PAID_LATE).alias("paid_late"),
            count_if(status == NEVER_PAID).alias("unpaid"),
            (count_if(status != PAID) / count("*")).alias("timeout_rate"),
            avg(when(status == PAID, wait_seconds)).alias("mean_wait_seconds"),
        )
    )


def open_order_backlog(
    orders: DataFrame, *, limit: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Count orders opened, closed and still awaiting payment per minute.

    An order is open from creation until payment or its deadline, whichever comes first. Minutes
    with no changes are omitted. Columns: ``window_end``, ``opened``, ``closed``,
    ``still_open``.
    """
    close_ts = greatest("create_ts", least("pay_ts", add_duration("create_ts", limit)))
    transitions = explode(create_map(lit(True), "create_ts", lit(False), close_ts))
    minute_counts = (
        _get_created_order_statuses(orders, limit)
        .select(transitions.alias("opens", "at"))
        .groupBy(window_end("at", MINUTE).alias("ts"))
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    running_open_count = through_current_row(F.sum, col("opened") - col("closed"))
    backlog = scan(minute_counts, [], by_time(chunk=DAY), still_open=running_open_count)
    return backlog.withColumnRenamed("ts", "window_end")


def pay_delay_quantiles(orders: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate daily percentiles of the seconds from order creation to payment.

    The relative rank error is ``1 / accuracy``. Late payments are included to show whether the
    timeout fits actual payment behavior. Orders are grouped by UTC creation day.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        seconds_between("create_ts", "pay_ts"), probabilities, accuracy
    )
    return (
        _get_created_order_statuses(orders, PAYMENT_TIMEOUT)
        .filter("pay_ts IS NOT NULL")
        .groupBy(utc_day("create_ts").alias("day"))
        .agg(
            count("*").alias("order_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def _get_created_order_statuses(orders: DataFrame, limit: timedelta) -> DataFrame:
    return order_pay_status(orders, limit=limit).filter("create_ts IS NOT NULL")
