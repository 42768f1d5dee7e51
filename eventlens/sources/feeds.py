"""Schema definitions for all input feeds.

Each schema starts with ``seq``, the arrival order. Event feeds end with ``ts``, the event time.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.hints import repartition_small_input
from eventlens.sinks import files


@dataclass(frozen=True)
class Feed:
    """An input feed definition: its name, backing table and fields in wire order."""

    name: str
    table: str
    fields: Mapping[str, str]
    raw_column: str = "line"

    @property
    def columns(self) -> list[str]:
        return ["seq", *self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["seq bigint", *(f"{name} {dtype}" for name, dtype in self.fields.items())]
        )

    @property
    def is_text(self) -> bool:
        """Whether the feed is stored as raw text, which every job has to parse."""
        return self.raw_column in self.fields

    def path(self, data_dir: str) -> str:
        """Return the path of this feed's table under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.table}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this feed's table from ``data_dir``."""
        path = self.path(data_dir)
        df = spark.read.schema(self.schema).parquet(path).select(*self.columns)
        return (
            repartition_small_input(df, files.total_size(spark, path))
            if self.is_text
            else df
        )


BEHAVIOR = Feed(
    "behavior",
    "user_behavior",
    dict(
        user_id="bigint",
        item_id="bigint",
        category_id="int",
        behavior="string",
        ts="timestamp",
    ),
)
AD_CLICKS = Feed(
    "ad_click",
    "ad_click",
    dict(
        user_id="bigint",
        ad_id="bigint",
        province="string",
        city="string",
        ts="timestamp",
    ),
)
LOGINS = Feed(
    "login",
    "login_event",
    dict(user_id="bigint", ip="string", event_type="string", ts="timestamp"),
)
ORDERS = Feed(
    "order",
    "order_event",
    dict(order_id="bigint", event_type="string", tx_id="string", ts="timestamp"),
)
RECEIPTS = Feed(
    "receipt",
    "receipt_event",
    dict(tx_id="string", pay_channel="string", ts="timestamp"),
)
MARKETING = Feed(
    "marketing",
    "marketing_event",
    dict(user_id="string", behavior="string", channel="string", ts="timestamp"),
)

ACCESS_LOG = Feed("access_log", "access_log", dict(line="string"))
USAGE_MESSAGES = Feed(
    "userlog", "userlog_message", dict(message="string"), raw_column="message"
)
DEVICE_MESSAGES = Feed(
    "device", "device_message", dict(message="string"), raw_column="message"
)
CSV_LINES = Feed(
    "csv_line", "csv_line", dict(feed="string", file_name="string", line="string")
)

CSV_FEEDS = (BEHAVIOR, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
EVENT_FEEDS = (*CSV_FEEDS, MARKETING)
FEEDS = {
    feed.name: feed
    for feed in (*EVENT_FEEDS, ACCESS_LOG, USAGE_MESSAGES, DEVICE_MESSAGES)
}
# Feeds that may redeliver exact duplicate rows, including the same seq.
AT_LEAST_ONCE_FEEDS = (USAGE_MESSAGES, DEVICE_MESSAGES)
