"""Daily watch list of users flagged by the login and ad fraud rules."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from eventlens.functions.times import DAY, utc_day
from eventlens.jobs.ads.cap import DAILY_CLICK_CAP
from eventlens.jobs.ads.fraud import count_daily_clicks
from eventlens.jobs.logins.failures import FAILURE_WINDOW, login_fail_pattern
from eventlens.sinks.partitioned import PartitionedSnapshot
from eventlens.sinks.tables import Table
from eventlens.sources.events import BUY, clean_actions


def user_risk_daily(
    logins: DataFrame, clicks: DataFrame, behavior: DataFrame
) -> DataFrame:
    """Return each user and day with a login alert or blacklisted ad, plus the purchase count.

    Login alerts come from ``login_fail_pattern`` and are assigned to the UTC day of their second
    failure. Columns: ``user_id``, ``day``, ``login_alerts``, ``blacklisted_ads``, ``buys``.
    """
    purchases = clean_actions(behavior, "user_id", "ts").filter(col("behavior") == BUY)
    metric_sources = {
        "login_alerts": login_fail_pattern(logins).withColumn(
            "day", utc_day("last_fail_ts")
        ),
        "blacklisted_ads": count_daily_clicks(clicks).filter(
            col("clicks") > DAILY_CLICK_CAP
        ),
        "buys": purchases.withColumn("day", utc_day("ts")),
    }
    alerts, ads, buys = (
        df.select("user_id", "day", lit(metric).alias("kind"))
        for metric, df in metric_sources.items()
    )
    return (
        alerts.union(ads)
        .union(buys)
        .groupBy("user_id", "day")
        .agg(
            *(
                count_if(col("kind") == metric).alias(metric)
                for metric in metric_sources
            )
        )
        .filter("login_alerts > 0 OR blacklisted_ads > 0")
    )


def save_user_risk_daily(
    logins: DataFrame,
    clicks: DataFrame,
    behavior: DataFrame,
    output: str,
    *,
    day: date | None = None,
) -> Table:
    """Save the watch list. If ``day`` is given, compute and overwrite only that partition."""
    table = PartitionedSnapshot(logins.sparkSession, f"{output}/watch_list", "day")
    if day is None:
        table.write(user_risk_daily(logins, clicks, behavior))
        return table

    day_start = datetime.combine(day, time(), UTC)

    def filter_to_day(
        events: DataFrame, lookback: timedelta = timedelta(0)
    ) -> DataFrame:
        return events.filter(
            (col("ts") >= day_start - lookback) & (col("ts") < day_start + DAY)
        )

    # An alert just after midnight may start with a failure from the previous day.
    watch_list = user_risk_daily(
        filter_to_day(logins, FAILURE_WINDOW),
        filter_to_day(clicks),
        filter_to_day(behavior),
    )
    table.replace_partition(day.isoformat(), watch_list)
    return table
