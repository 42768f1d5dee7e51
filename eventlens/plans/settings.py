"""Spark configuration defaults and helpers for temporary overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARALLELISM_CONF = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Events compress to a few bytes each, so even a small micro-batch benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
}
MIN_FILE_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply unset ``defaults`` session-wide so they are in effect when a lazy plan executes."""
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_parallelism_conf(spark: SparkSession, min_tasks: int) -> dict[str, str]:
    """Return the overrides that raise scan and shuffle parallelism to at least ``min_tasks``."""
    scan_partitions = (
        spark.conf.get(MIN_FILE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    partition_counts = {
        MIN_FILE_PARTITIONS_KEY: int(scan_partitions),
        "spark.sql.shuffle.partitions": get_shuffle_partitions(spark),
    }
    return {
        key: str(min_tasks)
        for key, count in partition_counts.items()
        if count < min_tasks
    }
