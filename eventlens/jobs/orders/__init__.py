"""Order payment status, timeout and latency analytics."""

from eventlens.jobs.orders.reports import (
    open_order_backlog,
    order_conversion_hourly,
    pay_delay_quantiles,
)
from eventlens.jobs.orders.timeouts import order_timeout, stream_order_timeout
from eventlens.jobs.orders.verdicts import (
    order_deadline_check,
    order_pay_status,
    order_status_with_grace,
    stream_order_deadline_check,
    stream_order_pay_status,
    stream_order_status_with_grace,
)

__all__ = [
    "open_order_backlog",
    "order_conversion_hourly",
    "order_deadline_check",
    "order_pay_status",
    "order_status_with_grace",
    "order_timeout",
    "pay_delay_quantiles",
    "stream_order_deadline_check",
    "stream_order_pay_status",
    "stream_order_status_with_grace",
    "stream_order_timeout",
]
