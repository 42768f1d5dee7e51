"""Site traffic metrics: page views and unique visitors."""

from eventlens.jobs.traffic.backfill import backfill_traffic, merge_behavior_files
from eventlens.jobs.traffic.bitmaps import (
    bitmap_size_accuracy,
    running_unique_visitors,
    save_running_unique_visitors,
    stream_unique_visitors_bitmap,
    unique_visitors_bitmap,
)
from eventlens.jobs.traffic.forecast import save_traffic_forecast, traffic_forecast
from eventlens.jobs.traffic.overview import (
    stream_traffic_dashboard,
    traffic_dashboard,
    traffic_rollup,
)
from eventlens.jobs.traffic.sketches import (
    save_visitor_summaries,
    stream_new_visitors,
    stream_unique_visitors_approx,
    unique_visitors_approx,
    visitor_summary_rollup,
)
from eventlens.jobs.traffic.view_counts import (
    page_views,
    page_views_on_time,
    stream_page_views,
    stream_window_average,
    window_average,
)
from eventlens.jobs.traffic.visitors import (
    sliding_unique_visitors,
    stream_sliding_unique_visitors,
    stream_unique_visitors,
    unique_visitors,
    visitor_retention,
)

__all__ = [
    "backfill_traffic",
    "bitmap_size_accuracy",
    "merge_behavior_files",
    "page_views",
    "page_views_on_time",
    "running_unique_visitors",
    "save_running_unique_visitors",
    "save_traffic_forecast",
    "save_visitor_summaries",
    "sliding_unique_visitors",
    "stream_new_visitors",
    "stream_page_views",
    "stream_sliding_unique_visitors",
    "stream_traffic_dashboard",
    "stream_unique_visitors",
    "stream_unique_visitors_approx",
    "stream_unique_visitors_bitmap",
    "stream_window_average",
    "traffic_dashboard",
    "traffic_forecast",
    "traffic_rollup",
    "unique_visitors",
    "unique_visitors_approx",
    "unique_visitors_bitmap",
    "visitor_retention",
    "visitor_summary_rollup",
    "window_average",
]
