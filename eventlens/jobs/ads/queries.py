"""Run the ad analytics jobs with default parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import ads
from eventlens.jobs.replay import replay
from eventlens.sources.feeds import AD_CLICKS, BEHAVIOR


def ad_click_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 clicks per user, ad and day."""
    return replay(ads.stream_ad_click_filter, spark, data_dir, AD_CLICKS)


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning for each user, ad and day with more than 100 clicks."""
    return replay(ads.stream_ad_blacklist, spark, data_dir, AD_CLICKS)


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid clicks per province in one-hour windows that slide every five seconds."""
    return replay(ads.stream_ad_clicks_by_province, spark, data_dir, AD_CLICKS)


def ad_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable and dropped clicks per ad and day."""
    return ads.ad_fraud_summary(AD_CLICKS.read(spark, data_dir))


def traffic_without_click_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic, excluding each day's blacklisted users."""
    behavior = BEHAVIOR.read(spark, data_dir)
    clicks = AD_CLICKS.read(spark, data_dir)
    return ads.traffic_without_click_fraud(behavior, clicks)


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user within the daily cap for bot-like click activity."""
    return ads.click_fraud_scores(
        AD_CLICKS.read(spark, data_dir), BEHAVIOR.read(spark, data_dir)
    )


def ad_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily valid clicks, reach and the top ad by location."""
    return ads.ad_geo_rollup(AD_CLICKS.read(spark, data_dir))


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last valid click in the preceding hour."""
    behavior = BEHAVIOR.read(spark, data_dir)
    clicks = AD_CLICKS.read(spark, data_dir)
    return ads.ad_purchase_attribution(behavior, clicks)


def ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of the ten most clicked ads."""
    return ads.ad_audience_overlap(AD_CLICKS.read(spark, data_dir))
