"""Replay stored tables in full through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.lineage import new_scratch_path
from eventlens.sinks.tables import Table
from eventlens.sources.feeds import CSV_LINES, Feed
from eventlens.sources.streams import CsvLineSource, ParquetSource, Source


def table_stream_source(feed: Feed, data_dir: str) -> Source:
    """Return a streaming source for the feed's table in ``data_dir``."""
    return (CsvLineSource if feed is CSV_LINES else ParquetSource)(feed.path(data_dir))


def replay(
    job: Callable[..., Table],
    spark: SparkSession,
    data_dir: str,
    *feeds: Feed,
    **job_kwargs: object
) -> DataFrame:
    """Stream the ``feeds`` through ``job`` into a new scratch directory and return the result."""
    sources = [table_stream_source(feed, data_dir) for feed in feeds]
    return job(
        spark, *sources, new_scratch_path(spark, job.__name__), **job_kwargs
    ).read()
