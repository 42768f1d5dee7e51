"""Run the ingestion jobs with default settings on a directory of tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlens.jobs import ingest
from eventlens.jobs.ingest.topics import DEFAULT_TOPIC
from eventlens.jobs.replay import replay, table_stream_source
from eventlens.plans.lineage import new_scratch_path
from eventlens.sinks.topics import FolderTopic
from eventlens.sources.feeds import (
    ACCESS_LOG,
    BEHAVIOR,
    CSV_FEEDS,
    CSV_LINES,
    EVENT_FEEDS,
)


def ingest_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines into five typed tables and return their union."""
    output = new_scratch_path(spark, "csv_feeds")
    tables = ingest.load_csv_feeds(CSV_LINES.read(spark, data_dir), output)
    feed_dfs = (
        tables[feed.name].read().withColumn("feed", lit(feed.name))
        for feed in CSV_FEEDS
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
    )
    return combined.select(
        "seq", "feed", *combined.drop("seq", "feed", "ts").columns, "ts"
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid CSV line with its rejection reason."""
    output = new_scratch_path(spark, "csv_quarantine")
    return ingest.quarantine_csv_lines(CSV_LINES.read(spark, data_dir), output).read()


def csv_strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files, rejecting any with invalid lines, and return the manifest."""
    output = new_scratch_path(spark, "csv_strict_load")
    tables = ingest.load_csv_files_strictly(CSV_LINES.read(spark, data_dir), output)
    return tables["manifest"].read()


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line's parse ``status``, with the request fields when it is ``ok``."""
    output = new_scratch_path(spark, "access_log")
    tables = ingest.load_access_log(ACCESS_LOG.read(spark, data_dir), output)
    parsed = tables["requests"].read().withColumn("status", lit("ok"))
    rejected = tables["quarantine"].read().selectExpr("seq", "reason AS status")
    combined = parsed.unionByName(rejected, allowMissingColumns=True)
    return combined.select("seq", "status", "ip", "user_id", "ts", "method", "url")


def export_behavior_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export behavior events as CSV and return the exported lines."""
    output = new_scratch_path(spark, "behavior_export")
    return ingest.export_behavior_csv(BEHAVIOR.read(spark, data_dir), output)


def publish_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish behavior lines to a folder-backed topic and return its messages."""
    scratch_dir = new_scratch_path(spark, "publish_behavior_lines")
    topic = FolderTopic(f"{scratch_dir}/topics", DEFAULT_TOPIC)
    ingest.publish_lines(
        spark,
        table_stream_source(CSV_LINES, data_dir),
        topic,
        f"{scratch_dir}/publisher",
    )
    return topic.read(spark).withColumnRenamed("key", "message_key")


def drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated behavior events."""
    return replay(ingest.stream_drop_resent_events, spark, data_dir, BEHAVIOR)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily out-of-order arrival statistics for each event table."""
    return ingest.late_event_audit(
        {feed.table: feed.read(spark, data_dir) for feed in EVENT_FEEDS}
    )
