"""Run the JSON message jobs with default settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import messages
from eventlens.jobs.replay import replay
from eventlens.plans.lineage import new_scratch_path
from eventlens.sources.feeds import DEVICE_MESSAGES, USAGE_MESSAGES

# An ad hoc query whose schema declares only the fields it needs.
LAUNCH_SCHEMA = "day string, data array<struct<package: string>>"
DAILY_LAUNCHES = """
    SELECT day, entry.package, count(*) AS launches
    FROM userlog LATERAL VIEW explode(data) AS entry
    GROUP BY day, entry.package
"""


def userlog_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid usage message as a typed row with its ``is_insert`` flag."""
    changelog = replay(messages.stream_json_sql, spark, data_dir, USAGE_MESSAGES)
    return changelog.selectExpr("seq", "is_insert", "userId AS user_id", "day", "data")


def userlog_adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of a streaming query that counts entries per day and package."""
    query_kwargs = {
        "sql": DAILY_LAUNCHES,
        "schema": LAUNCH_SCHEMA,
        "keys": ["day", "package"],
    }
    return replay(
        messages.stream_json_sql, spark, data_dir, USAGE_MESSAGES, **query_kwargs
    )


def userlog_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active time per day."""
    return replay(messages.stream_userlog_usage, spark, data_dir, USAGE_MESSAGES)


def userlog_top_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five packages per day by active time."""
    return messages.userlog_top_packages(USAGE_MESSAGES.read(spark, data_dir))


def userlog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage messages that fail schema validation, with the rejection reason."""
    output = new_scratch_path(spark, "userlog_rejects")
    return messages.save_userlog_rejects(
        USAGE_MESSAGES.read(spark, data_dir), output
    ).read()


def device_json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, timestamps and device fields from each device message."""
    output = new_scratch_path(spark, "device_json_extract")
    return messages.save_device_json_extract(
        DEVICE_MESSAGES.read(spark, data_dir), output
    ).read()


def device_json_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field paths and value types in device messages."""
    return messages.device_json_profile(DEVICE_MESSAGES.read(spark, data_dir))


def latest_device_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message received from each device."""
    return replay(
        messages.stream_latest_device_message, spark, data_dir, DEVICE_MESSAGES
    )


def device_sdk_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per OS and SDK version."""
    return messages.device_sdk_adoption(DEVICE_MESSAGES.read(spark, data_dir))
