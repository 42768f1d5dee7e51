"""Run the marketing jobs with default settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import marketing
from eventlens.jobs.replay import replay
from eventlens.sources.feeds import MARKETING


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events in one-hour windows that slide every ten seconds."""
    return replay(marketing.stream_marketing_total, spark, data_dir, MARKETING)


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per channel and behavior in one-hour windows that slide every ten seconds."""
    return replay(marketing.stream_marketing_by_channel, spark, data_dir, MARKETING)


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-to-install conversion funnel for each channel."""
    return marketing.marketing_funnel(MARKETING.read(spark, data_dir))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to the user's last click in the preceding 24 hours."""
    return marketing.install_attribution(MARKETING.read(spark, data_dir))
