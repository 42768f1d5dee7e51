"""Entry points that run the traffic jobs on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import traffic
from eventlens.jobs.replay import replay
from eventlens.plans.lineage import new_scratch_path
from eventlens.sources.feeds import BEHAVIOR, CSV_LINES


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return replay(traffic.stream_page_views, spark, data_dir, BEHAVIOR)


def page_views_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the page views that arrived before and after each hourly window closed."""
    return traffic.page_views_on_time(BEHAVIOR.read(spark, data_dir))


def window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average view timestamps per category over one-hour windows sliding every five minutes."""
    return replay(traffic.stream_window_average, spark, data_dir, BEHAVIOR)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors per hour."""
    return replay(traffic.stream_unique_visitors, spark, data_dir, BEHAVIOR)


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors over one-hour windows sliding every five minutes."""
    return replay(traffic.stream_sliding_unique_visitors, spark, data_dir, BEHAVIOR)


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for daily cohorts of new visitors."""
    return traffic.visitor_retention(BEHAVIOR.read(spark, data_dir))


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique visitors per hour using a hashed bitmap."""
    return replay(traffic.stream_unique_visitors_bitmap, spark, data_dir, BEHAVIOR)


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's running bitmap visitor count after every view."""
    output = new_scratch_path(spark, "running_unique_visitors")
    return traffic.save_running_unique_visitors(
        BEHAVIOR.read(spark, data_dir), output
    ).read()


def bitmap_size_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly visitor undercount from hash collisions for five bitmap sizes."""
    return traffic.bitmap_size_accuracy(BEHAVIOR.read(spark, data_dir))


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per hour."""
    return replay(traffic.stream_unique_visitors_approx, spark, data_dir, BEHAVIOR)


def visitor_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors by day and category from stored hourly sketches."""
    output = new_scratch_path(spark, "visitor_summaries")
    summaries = traffic.save_visitor_summaries(BEHAVIOR.read(spark, data_dir), output)
    return traffic.visitor_summary_rollup(summaries.read())


def new_visitor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each hour's visitors with a Bloom filter."""
    return replay(traffic.stream_new_visitors, spark, data_dir, BEHAVIOR)


def traffic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page views, unique visitors and the most viewed item per hour."""
    return replay(traffic.stream_traffic_dashboard, spark, data_dir, BEHAVIOR)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and unique visitors at every time grain and category level."""
    return traffic.traffic_rollup(BEHAVIOR.read(spark, data_dir))


def traffic_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly views and visitors by merging all behavior files over several runs."""
    output = new_scratch_path(spark, "traffic_backfill")
    return traffic.backfill_traffic(CSV_LINES.read(spark, data_dir), output).read()


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual views per category for each hour of the last day."""
    output = new_scratch_path(spark, "traffic_forecast")
    return traffic.save_traffic_forecast(BEHAVIOR.read(spark, data_dir), output).read()
