"""Ad click analytics: click-fraud filtering and performance metrics for valid clicks."""

from eventlens.jobs.ads.cap import (
    ad_blacklist,
    ad_click_filter,
    ad_clicks_by_province,
    stream_ad_blacklist,
    stream_ad_click_filter,
    stream_ad_clicks_by_province,
)
from eventlens.jobs.ads.fraud import (
    ad_fraud_summary,
    click_fraud_scores,
    traffic_without_click_fraud,
)
from eventlens.jobs.ads.reach import (
    ad_audience_overlap,
    ad_geo_rollup,
    ad_purchase_attribution,
)

__all__ = [
    "ad_audience_overlap",
    "ad_blacklist",
    "ad_click_filter",
    "ad_clicks_by_province",
    "ad_fraud_summary",
    "ad_geo_rollup",
    "ad_purchase_attribution",
    "click_fraud_scores",
    "stream_ad_blacklist",
    "stream_ad_click_filter",
    "stream_ad_clicks_by_province",
    "traffic_without_click_fraud",
]
