"""Event ingestion and export for files and topics, with data quality checks."""

from eventlens.jobs.ingest.delivery import (
    drop_resent_events,
    late_event_audit,
    stream_drop_resent_events,
)
from eventlens.jobs.ingest.files import (
    export_behavior_csv,
    load_access_log,
    load_csv_feeds,
    load_csv_files_strictly,
    quarantine_csv_lines,
)
from eventlens.jobs.ingest.topics import land_messages, publish_lines

__all__ = [
    "drop_resent_events",
    "export_behavior_csv",
    "land_messages",
    "late_event_audit",
    "load_access_log",
    "load_csv_feeds",
    "load_csv_files_strictly",
    "publish_lines",
    "quarantine_csv_lines",
    "stream_drop_resent_events",
]
