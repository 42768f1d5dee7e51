"""URL analytics over web server access logs. Every function takes raw log lines as input."""

from eventlens.jobs.weblog.lateness import (
    hot_urls_late_cutoff,
    save_hot_urls_late_cutoff,
    save_url_count_revisions,
    url_count_revisions,
)
from eventlens.jobs.weblog.ranking import hot_urls, hot_urls_report, stream_hot_urls

__all__ = [
    "hot_urls",
    "hot_urls_late_cutoff",
    "hot_urls_report",
    "save_hot_urls_late_cutoff",
    "save_url_count_revisions",
    "stream_hot_urls",
    "url_count_revisions",
]
