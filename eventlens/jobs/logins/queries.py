"""Run the login analytics with default settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import logins
from eventlens.jobs.replay import replay
from eventlens.plans.lineage import new_scratch_path
from eventlens.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS


def login_fail_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive failures within two seconds, in arrival order."""
    return replay(logins.stream_login_fail_consecutive, spark, data_dir, LOGINS)


def login_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive failures within two seconds, in event-time order."""
    return replay(logins.stream_login_fail_pattern, spark, data_dir, LOGINS)


def login_fail_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per two-second burst of failures."""
    return replay(logins.stream_login_fail_burst, spark, data_dir, LOGINS)


def login_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful logins that directly follow three or more failures."""
    return replay(logins.stream_login_takeover_alerts, spark, data_dir, LOGINS)


def login_fail_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs with failed logins on five or more accounts in a ten-minute window."""
    return replay(logins.stream_login_fail_by_ip, spark, data_dir, LOGINS)


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by failed logins from shared IPs."""
    return logins.login_attack_rings(LOGINS.read(spark, data_dir))


def user_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily watch list from login alerts and the ad blacklist."""
    feed_dfs = (feed.read(spark, data_dir) for feed in (LOGINS, AD_CLICKS, BEHAVIOR))
    return logins.save_user_risk_daily(
        *feed_dfs, new_scratch_path(spark, "user_risk_daily")
    ).read()
