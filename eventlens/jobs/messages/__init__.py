"""JSON message jobs for apps and devices. Senders may replay rows, so each ``seq`` counts once."""

from eventlens.jobs.messages.devices import (
    device_json_extract,
    device_json_profile,
    device_sdk_adoption,
    latest_device_message,
    save_device_json_extract,
    stream_latest_device_message,
)
from eventlens.jobs.messages.typed_table import json_sql, stream_json_sql
from eventlens.jobs.messages.usage import (
    save_userlog_rejects,
    stream_userlog_usage,
    userlog_rejects,
    userlog_top_packages,
    userlog_usage,
)

__all__ = [
    "device_json_extract",
    "device_json_profile",
    "device_sdk_adoption",
    "json_sql",
    "latest_device_message",
    "save_device_json_extract",
    "save_userlog_rejects",
    "stream_json_sql",
    "stream_latest_device_message",
    "stream_userlog_usage",
    "userlog_rejects",
    "userlog_top_packages",
    "userlog_usage",
]
