"""App marketing channel performance. String fields are compared without normalization."""

from eventlens.jobs.marketing.counts import (
    marketing_by_channel,
    marketing_total,
    stream_marketing_by_channel,
    stream_marketing_total,
)
from eventlens.jobs.marketing.journeys import install_attribution, marketing_funnel

__all__ = [
    "install_attribution",
    "marketing_by_channel",
    "marketing_funnel",
    "marketing_total",
    "stream_marketing_by_channel",
    "stream_marketing_total",
]
