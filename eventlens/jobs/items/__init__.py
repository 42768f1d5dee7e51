"""Item popularity analytics."""

from eventlens.jobs.items.popularity import (
    hot_items_approx,
    hot_items_by_category,
    trending_items,
)
from eventlens.jobs.items.ranking import (
    hot_item_streaks,
    hot_items,
    hot_items_report,
    stream_hot_items,
    stream_hot_items_report,
)

__all__ = [
    "hot_item_streaks",
    "hot_items",
    "hot_items_approx",
    "hot_items_by_category",
    "hot_items_report",
    "stream_hot_items",
    "stream_hot_items_report",
    "trending_items",
]
