"""Event normalization and result messages shared by the order jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlens.functions.text import trimmed
from eventlens.functions.times import MINUTE
from eventlens.sources.events import all_not_null
from eventlens.sources.feeds import ORDERS
from eventlens.sources.streams import Source
from eventlens.streaming.job import StreamJob

# Values of the event_type column.
CREATE, PAY = "create", "pay"
# Time allowed to pay for an order. A payment exactly at the deadline is late.
PAYMENT_TIMEOUT = 15 * MINUTE

# Result messages. Downstream consumers match these exact strings, so do not change the spelling.
PAID = "payed successfully"
TIMED_OUT = "timeout"
PAID_LATE = "payed but order timeout"
NEVER_PAID = "created but not found pay"
NEVER_CREATED = "payed but not found create"
DEADLINE_MET = "order payed successfully"
DEADLINE_MISSED = "order payed fail"


def filter_create_and_pay_events(orders: DataFrame) -> DataFrame:
    """Return create and pay events with a non-null order ID and timestamp."""
    event_type = trimmed("event_type").alias("event_type")
    events = orders.filter(all_not_null("order_id", "ts")).select(
        "seq", "order_id", event_type, "ts"
    )
    return events.filter(col("event_type").isin(CREATE, PAY))


def read_create_and_pay_stream(job: StreamJob, source: Source) -> DataFrame:
    """Read the job's order stream and apply :func:`filter_create_and_pay_events`."""
    return filter_create_and_pay_events(
        job.events(source, ORDERS, required=["order_id", "event_type", "ts"])
    )


def get_order_timestamps(events: DataFrame) -> DataFrame:
    """Return each order's earliest ``create_ts`` and ``pay_ts``, either of which may be null."""
    return events.groupBy("order_id").agg(
        F.min(when(col("event_type") == CREATE, col("ts"))).alias("create_ts"),
        F.min(when(col("event_type") == PAY, col("ts"))).alias("pay_ts"),
    )
