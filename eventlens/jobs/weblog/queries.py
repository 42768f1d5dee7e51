"""Entry points that run the web log jobs on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import weblog
from eventlens.jobs.replay import replay
from eventlens.plans.lineage import new_scratch_path
from eventlens.sources.feeds import ACCESS_LOG


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most requested URLs over ten-minute windows sliding every five seconds."""
    return replay(weblog.stream_hot_urls, spark, data_dir, ACCESS_LOG)


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the URL ranking as one text report per window."""
    return weblog.hot_urls_report(ACCESS_LOG.read(spark, data_dir))


def hot_urls_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top URLs, excluding late requests that a live job would have dropped."""
    output = new_scratch_path(spark, "hot_urls_late_cutoff")
    return weblog.save_hot_urls_late_cutoff(
        ACCESS_LOG.read(spark, data_dir), output
    ).read()


def url_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count revisions that late requests make to closed windows."""
    output = new_scratch_path(spark, "url_count_revisions")
    return weblog.save_url_count_revisions(
        ACCESS_LOG.read(spark, data_dir), output
    ).read()
