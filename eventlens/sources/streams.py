"""Streaming sources.

A source emits one of three schemas: the feed's typed columns; sequenced text (``seq`` and the
feed's raw column); or raw text (``origin`` and ``text``). For raw text, the job assigns sequence
numbers and persists the rows before processing them. Line order is preserved within an ``origin``,
and origins sort oldest first.
"""

import re
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from eventlens.plans.hints import repartition_small_input
from eventlens.sinks import files
from eventlens.sources.csv_lines import filter_by_feed
from eventlens.sources.feeds import CSV_LINES, Feed


@dataclass(frozen=True)
class Subscription:
    """A job's read configuration for a source. The source may persist offsets in ``folder``.

    ``bytes_per_batch`` applies unless ``files_per_batch`` is set, and a file over the byte limit
    gets its own micro-batch. ``paths`` tracks the paths opened as file streams.
    """

    spark: SparkSession
    feed: Feed
    folder: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    paths: list[str] = field(default_factory=list, compare=False)

    def read_files(self, path: str, file_format: str, schema: str) -> DataFrame:
        """Stream the files under ``path``, which may also be a single file."""
        reader = self.spark.readStream.format(file_format).schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        self.paths.append(path)
        # Use partition discovery for directories like feed=login; otherwise list recursively.
        reader = reader.option(
            "recursiveFileLookup", not files.glob_exists(self.spark, f"{path}/*=*")
        )
        # By default, Spark skips newly arrived files modified over a week before the latest one.
        reader = reader.option("maxFileAge", "36500d")
        if files.is_file(self.spark, path):
            # File streams require a directory or glob, so build a glob that matches only this file.
            path = re.sub(r"([^/]+)$", r"{\1}", path)
        return reader.load(path).select(*StructType.fromDDL(schema).names)

    def read_numbered_text(self, path: str, schema: str) -> DataFrame:
        """Stream Parquet files that contain ``seq`` and unparsed text."""
        df = self.read_files(path, "parquet", schema)
        return repartition_small_input(df, files.total_size(self.spark, path))


class Source(Protocol):
    """Interface for streaming sources."""

    def stream(self, subscription: Subscription) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetSource:
    """Streams a Parquet file or directory using the feed's declared schema."""

    path: str

    def stream(self, subscription: Subscription) -> DataFrame:
        if subscription.feed.is_text:
            return subscription.read_numbered_text(self.path, subscription.feed.schema)
        return subscription.read_files(self.path, "parquet", subscription.feed.schema)


@dataclass(frozen=True)
class CsvLineSource:
    """Streams the subscribed feed's raw CSV lines from a mixed-feed Parquet table."""

    path: str

    def stream(self, subscription: Subscription) -> DataFrame:
        lines_df = subscription.read_numbered_text(self.path, CSV_LINES.schema)
        return filter_by_feed(lines_df, subscription.feed).select("seq", "line")


@dataclass(frozen=True)
class TextSource:
    """Streams a text file or directory with one event per line."""

    path: str

    def stream(self, subscription: Subscription) -> DataFrame:
        lines_df = subscription.read_files(self.path, "text", "value string")
        return lines_df.select(file_origin(), col("value").alias("text"))


@dataclass(frozen=True)
class SocketSource:
    """Streams lines from a TCP socket. Not replayable: unpersisted lines are lost on job exit."""

    host: str
    port: int

    def stream(self, subscription: Subscription) -> DataFrame:
        # With multiple partitions, Spark would distribute lines round-robin and lose their order.
        reader = subscription.spark.readStream.format("socket")
        lines_df = reader.options(
            host=self.host, port=self.port, numPartitions=1
        ).load()
        return lines_df.select(lit(0).alias("origin"), col("value").alias("text"))


def file_origin() -> Column:
    """Build the ``origin`` column, which identifies a row's file split and sorts oldest first."""
    return struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    ).alias("origin")
