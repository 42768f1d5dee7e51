"""Run the item analytics with default settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import items
from eventlens.jobs.replay import replay
from eventlens.sources.feeds import BEHAVIOR, CSV_LINES


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per one-hour window, sliding every five minutes."""
    return replay(items.stream_hot_items, spark, data_dir, BEHAVIOR)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`hot_items` ranking as text, computed from raw behavior lines."""
    return replay(items.stream_hot_items_report, spark, data_dir, CSV_LINES)


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks of consecutive windows in the top three."""
    return items.hot_item_streaks(BEHAVIOR.read(spark, data_dir))


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by distinct viewers per category and hour."""
    return items.hot_items_by_category(BEHAVIOR.read(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the largest hour-over-hour increase in views."""
    return items.trending_items(BEHAVIOR.read(spark, data_dir))


def hot_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which items have at least 0.5% of a day's views."""
    return items.hot_items_approx(BEHAVIOR.read(spark, data_dir))
