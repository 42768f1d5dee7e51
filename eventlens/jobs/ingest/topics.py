"""Publish raw text to message topics and ingest it from them."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from eventlens.sinks.tables import Table
from eventlens.sinks.topics import Topic
from eventlens.sources.feeds import BEHAVIOR, Feed
from eventlens.sources.streams import Source
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

# Default topic for behavior lines.
DEFAULT_TOPIC = "sensor"


def publish_lines(
    spark: SparkSession,
    source: Source,
    topic: Topic,
    output: str,
    *,
    feed: Feed = BEHAVIOR,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> None:
    """Publish each line of a feed unchanged, as a message with a null key.

    Source progress is checkpointed under ``output``, so a rerun publishes only new lines.
    """
    job = StreamJob(spark, output, options)
    line = col(feed.raw_column)
    lines = job.open(source, feed).filter(line.isNotNull())
    messages = lines.select(lit(None).cast("string").alias("key"), line.alias("value"))
    job.run_stateless(
        messages, lambda batch: topic.publish(batch.rows, job.output, batch.id)
    )


def land_messages(
    spark: SparkSession,
    topic: Topic,
    output: str,
    *,
    feed: Feed = BEHAVIOR,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Copy a topic's messages into a landing table, numbered in arrival order.

    The table keeps them available for replay beyond the topic's retention period.
    """
    job = StreamJob(spark, output, options)
    job.open(topic, feed)
    job.run_landings()
    return job.landed(feed)
