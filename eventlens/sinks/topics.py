"""Message topics that act as both sinks and streaming sources."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, regexp_extract

from eventlens.sinks import files
from eventlens.sinks.tables import VERSION_PREFIX, Table
from eventlens.sources.streams import Source, Subscription, file_origin

MESSAGE_SCHEMA = "topic string, key string, value string"
BATCH_PATH_PATTERN = rf"([^/]+)/{VERSION_PREFIX}(\d+)/[^/]+$"


class Topic(Source, Protocol):
    """A source that can also be written to."""

    def publish(self, messages_df: DataFrame, publisher: str, batch_id: int) -> None:
        """Publish rows with ``key`` and ``value`` columns as the publisher's batch ``batch_id``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    Delivery is at-least-once: an interrupted batch is resent in full. ``options`` are passed
    through to the connector, e.g. for authentication or ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    from_latest: bool = True
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return the connector options for reading this topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if self.from_latest else "earliest",
            **self.options,
        }

    def stream(self, subscription: Subscription) -> DataFrame:
        reader = subscription.spark.readStream.format("kafka")
        return self.decode(reader.options(**self.read_options()).load())

    @staticmethod
    def decode(records_df: DataFrame) -> DataFrame:
        """Decode Kafka records to raw text, preserving order within each partition."""
        text = col("value").cast("string")
        return records_df.select(col("partition").alias("origin"), text.alias("text"))

    def publish(self, messages_df: DataFrame, publisher: str, batch_id: int) -> None:
        writer = (
            messages_df.select("key", "value")
            .write.format("kafka")
            .options(**self.options)
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files under ``<root>/<name>``, for deployments without a broker.

    Delivery is exactly-once, and any number of publishers and consumers may share the topic.
    """

    root: str
    name: str
    from_latest: bool = True

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def publish(self, messages_df: DataFrame, publisher: str, batch_id: int) -> None:
        publisher_dir = f"{self.path}/{uuid.uuid5(uuid.NAMESPACE_URL, publisher).hex}"
        records_df = messages_df.select(lit(self.name).alias("topic"), "key", "value")
        Table(messages_df.sparkSession, publisher_dir).write(records_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        files.make_dirs(spark, self.path)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, subscription: Subscription) -> DataFrame:
        files.make_dirs(subscription.spark, self.path)
        messages_df = subscription.read_files(self.path, "parquet", MESSAGE_SCHEMA)
        if self.from_latest:
            publisher, version = (
                regexp_extract("_metadata.file_path", BATCH_PATH_PATTERN, group)
                for group in (1, 2)
            )
            offsets = from_json(
                lit(self._ends_at_first_visit(subscription)), "map<string,bigint>"
            )
            messages_df = messages_df.filter(
                version.cast("long") > coalesce(offsets[publisher], lit(-1))
            )
        return messages_df.select(file_origin(), col("value").alias("text"))

    def _ends_at_first_visit(self, subscription: Subscription) -> str:
        """Return each publisher's latest batch ID as of this consumer's first run, as JSON."""
        spark = subscription.spark
        offsets_path = f"{subscription.folder}/last_batches"
        if not files.exists(spark, offsets_path):
            tables = (
                Table(spark, f"{self.path}/{n}")
                for n in files.list_dir(spark, self.path)
            )
            offsets = {
                table.name: max(table.versions(), default=-1) for table in tables
            }
            files.write_text_atomic(spark, offsets_path, json.dumps(offsets))
        return files.read_text(spark, offsets_path)
