"""Click-fraud metrics and anomaly scores for users within the cap."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    zeroifnull,
)

from eventlens.functions.numbers import sum_if
from eventlens.functions.times import (
    HOUR,
    MINUTE,
    time_bucket_index,
    add_duration,
    utc_day,
)
from eventlens.jobs.ads.cap import DAILY_CLICK_CAP, CLICK_FIELDS
from eventlens.operators.windows import count_per_window
from eventlens.plans.lineage import checkpoint
from eventlens.sources.events import all_not_null, views

FRAUD_SIGNALS = ("clicks_on_one_ad", "clicks_in_ten_minutes", "clicks_per_shop_action")
# Lower bound on the log-scale spread used to normalize a signal, equivalent to a doubling.
MIN_SPREAD = math.log(2)


def count_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Count ``clicks`` per ``user_id``, ``ad_id`` and UTC ``day``."""
    return (
        clicks.filter(all_not_null(*CLICK_FIELDS))
        .groupBy("user_id", "ad_id", utc_day("ts").alias("day"))
        .agg(count("*").alias("clicks"))
    )


def ad_fraud_summary(clicks: DataFrame, *, cap: int = DAILY_CLICK_CAP) -> DataFrame:
    """Summarize total, valid and dropped clicks, with user counts, per ad and day.

    ``kept`` is the number of billable clicks. It is derived from counts, so no sort is needed.
    """
    return (
        count_daily_clicks(clicks)
        .groupBy("ad_id", "day")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum(least("clicks", lit(cap))).alias("kept"),
            F.sum(greatest(col("clicks") - cap, lit(0))).alias("dropped"),
            count("*").alias("user_count"),
            count_if(col("clicks") > cap).alias("blacklisted_users"),
        )
        .withColumn("dropped_share", col("dropped") / col("click_count"))
    )


def traffic_without_click_fraud(
    behavior: DataFrame, clicks: DataFrame, *, cap: int = DAILY_CLICK_CAP
) -> DataFrame:
    """Count hourly page views and unique visitors, reporting blacklisted users separately.

    A user who exceeds the cap on any ad is excluded for the entire UTC day, including the hours
    before the cap was exceeded.
    """
    blacklist = count_daily_clicks(clicks).filter(col("clicks") > cap)
    blacklist = blacklist.select(
        "user_id", "day", lit(True).alias("removed")
    ).distinct()
    is_blacklisted = col("removed").isNotNull()
    return (
        count_per_window(views(behavior, "user_id"), HOUR, "user_id")
        .withColumn("day", utc_day(add_duration("window_end", -HOUR)))
        .join(blacklist, ["user_id", "day"], "left")
        .groupBy("window_end")
        .agg(
            sum_if(~is_blacklisted, "cnt").alias("pv"),
            count_if(~is_blacklisted).alias("uv"),
            sum_if(is_blacklisted, "cnt").alias("removed_pv"),
            count_if(is_blacklisted).alias("removed_uv"),
        )
    )


def click_fraud_scores(
    clicks: DataFrame,
    behavior: DataFrame,
    *,
    cap: int = DAILY_CLICK_CAP,
    threshold: float = 4.0
) -> DataFrame:
    """Compute a daily click anomaly score for each user within the cap.

    The signals are clicks on the user's most clicked ad, clicks in their peak ten-minute window,
    and clicks per shop action. Each signal's baseline is estimated from the same data as its median
    and the spread from the median to the 95th percentile, which are robust to a few bots.
    ``score`` is the distance above the baseline in units of that spread, and ``suspicious`` flags
    scores of at least ``threshold``.
    """
    daily_signals = checkpoint(
        _compute_fraud_signals(clicks, behavior).filter(col("clicks_on_one_ad") <= cap)
    )
    baselines = daily_signals.agg(
        *(percentile_approx(name, [0.5, 0.95]) for name in FRAUD_SIGNALS)
    ).first()
    squared_deviations = []
    for signal, quantiles in zip(FRAUD_SIGNALS, baselines, strict=True):
        log_median, log_p95 = map(math.log1p, quantiles or (0, 0))
        deviation = (log1p(signal) - log_median) / max(log_p95 - log_median, MIN_SPREAD)
        squared_deviations.append(greatest(deviation, lit(0.0)) ** 2)
    scored_df = daily_signals.withColumn("score", sqrt(sum(squared_deviations)))
    return scored_df.withColumn("suspicious", col("score") >= threshold)


def _compute_fraud_signals(clicks: DataFrame, behavior: DataFrame) -> DataFrame:
    day = utc_day("ts").alias("day")
    window_counts = (
        clicks.filter(all_not_null(*CLICK_FIELDS))
        .groupBy("user_id", day, time_bucket_index("ts", 10 * MINUTE).alias("spell"))
        .agg(count("*").alias("spell_clicks"))
    )
    action_counts = (
        behavior.filter(all_not_null("user_id", "ts")).groupBy("user_id", day).count()
    )
    return (
        count_daily_clicks(clicks)
        .unionByName(window_counts, allowMissingColumns=True)
        .unionByName(action_counts, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.max("clicks").alias("clicks_on_one_ad"),
            F.max("spell_clicks").alias("clicks_in_ten_minutes"),
            (F.sum("clicks") / (1 + zeroifnull(F.sum("count")))).alias(
                "clicks_per_shop_action"
            ),
        )
        .filter(col("click_count").isNotNull())
    )
