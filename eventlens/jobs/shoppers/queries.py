"""Run the shopper analytics jobs with default settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import shoppers
from eventlens.jobs.replay import replay
from eventlens.plans.lineage import new_scratch_path
from eventlens.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who view, consider and buy each item."""
    return shoppers.purchase_funnel(BEHAVIOR.read(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each add-to-cart event as bought within an hour or abandoned."""
    return replay(shoppers.stream_cart_abandonment, spark, data_dir, BEHAVIOR)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events into sessions separated by more than 30 minutes of inactivity."""
    return replay(shoppers.stream_user_sessions, spark, data_dir, BEHAVIOR)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of buying on the last day."""
    output = new_scratch_path(spark, "purchase_propensity")
    return shoppers.purchase_propensity(BEHAVIOR.read(spark, data_dir), output)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments."""
    output = new_scratch_path(spark, "user_segments")
    return shoppers.user_segments(BEHAVIOR.read(spark, data_dir), output)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unseen items for each user."""
    return shoppers.item_recommendations(BEHAVIOR.read(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in at least two baskets."""
    return shoppers.items_bought_together(BEHAVIOR.read(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's profile from their behavior, ad clicks and logins."""
    return replay(
        shoppers.stream_user_profiles, spark, data_dir, BEHAVIOR, AD_CLICKS, LOGINS
    )
