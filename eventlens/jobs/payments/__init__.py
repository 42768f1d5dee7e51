"""Reconciliation of order payments against payment provider receipts."""

from eventlens.jobs.payments.audits import (
    pay_channel_daily,
    save_tx_ledger,
    tx_match_one_to_one,
    tx_reconcile_by_id,
    tx_unmatched,
)
from eventlens.jobs.payments.matching import (
    stream_tx_match,
    stream_tx_reconcile,
    tx_match,
    tx_reconcile,
)
from eventlens.jobs.payments.monitor import stream_order_monitor
from eventlens.jobs.payments.settlement import order_settlement, stream_order_settlement

__all__ = [
    "order_settlement",
    "pay_channel_daily",
    "save_tx_ledger",
    "stream_order_monitor",
    "stream_order_settlement",
    "stream_tx_match",
    "stream_tx_reconcile",
    "tx_match",
    "tx_match_one_to_one",
    "tx_reconcile",
    "tx_reconcile_by_id",
    "tx_unmatched",
]
