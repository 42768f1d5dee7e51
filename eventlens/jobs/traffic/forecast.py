"""Forecast one day of hourly page views per category."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    get,
    least,
    lit,
    percentile_approx,
    zeroifnull,
)

from eventlens.functions.numbers import sum_if
from eventlens.functions.times import (
    DAY,
    HOUR,
    time_bucket_index,
    bucket_start,
    utc_hour,
)
from eventlens.plans.lineage import checkpoint_with_metric
from eventlens.sinks.tables import Table, save_snapshot
from eventlens.sources.events import views

HOURS = list(range(24))
# Prior strength: above this many expected views, a category's own count for an hour outweighs
# the site-wide seasonality.
TRUSTED_VIEWS = 500
# Damping exponent and cap for the latest day-over-day change in volume.
TREND_DAMPING = 0.5
MAX_DAILY_CHANGE = 1.25
# An hourly count is an outlier above this multiple of its median, plus slack for random noise.
SPIKE_FACTOR, SPIKE_SLACK = 2, 20


class _SiteForecast(NamedTuple):
    rhythm: list[float]
    """Hourly seasonality: each hour's share of daily views."""

    scale: float
    """Expected views on the forecast day, as a fraction of total historical views."""


def traffic_forecast(behavior: DataFrame) -> DataFrame:
    """Return the last day's ``actual`` and ``forecast`` views per category and hour.

    The model uses earlier days to distribute an expected daily volume over categories and hours.
    Each category's hourly seasonality is shrunk towards the site-wide seasonality, with less
    shrinkage the more views it has.
    """
    counts = (
        views(behavior, "category_id")
        .groupBy(
            "category_id",
            time_bucket_index("ts", DAY).alias("day"),
            utc_hour("ts").alias("hour"),
        )
        .agg(F.count("*").alias("views"))
    )
    counts, forecast_day = checkpoint_with_metric(counts, zeroifnull(F.max("day")))
    is_history = col("day") < forecast_day
    history = _clip_spikes(counts.filter(is_history))
    site_forecast = _forecast_site_traffic(history, forecast_day)

    categories = history.select("category_id").distinct()
    category_hour_grid = categories.withColumn("hour", explode(lit(HOURS)))
    category_hour_counts = (
        history.union(counts.filter(~is_history))
        .unionByName(category_hour_grid, allowMissingColumns=True)
        .groupBy("category_id", "hour")
        .agg(
            sum_if(is_history, "views").alias("seen"),
            sum_if(~is_history, "views").alias("actual"),
        )
        .withColumn(
            "category_views", F.sum("seen").over(Window.partitionBy("category_id"))
        )
        .filter(col("category_views") > 0)
    )
    expected = col("category_views") * get(
        lit(site_forecast.rhythm), col("hour").cast("int")
    )
    smoothed = expected * (col("seen") + TRUSTED_VIEWS) / (expected + TRUSTED_VIEWS)
    return category_hour_counts.select(
        "category_id",
        bucket_start(forecast_day * len(HOURS) + col("hour") + 1, HOUR).alias(
            "window_end"
        ),
        "actual",
        (smoothed * site_forecast.scale).alias("forecast"),
    )


def save_traffic_forecast(behavior: DataFrame, output: str) -> Table:
    """Save the forecast for the last day in the input."""
    return save_snapshot(traffic_forecast(behavior), f"{output}/traffic_forecast")


def _clip_spikes(history: DataFrame) -> DataFrame:
    """Clip hourly spikes from crawlers or promotions so they are not mistaken for seasonality."""
    median_views = percentile_approx("views", 0.5).over(
        Window.partitionBy("category_id", "hour")
    )
    return history.withColumn(
        "views", least("views", SPIKE_FACTOR * median_views + SPIKE_SLACK)
    )


def _forecast_site_traffic(history: DataFrame, forecast_day: int) -> _SiteForecast:
    """Estimate hourly seasonality and project the previous day's volume with a damped trend."""
    *hourly_views, lag1_views, lag2_views, num_days = history.agg(
        *(zeroifnull(sum_if(col("hour") == hour, "views")) for hour in HOURS),
        *(
            zeroifnull(sum_if(col("day") == forecast_day - lag, "views"))
            for lag in (1, 2)
        ),
        count_distinct("day"),
    ).first()
    total_views = max(sum(hourly_views), 1)
    daily_volume = lag1_views or total_views / max(num_days, 1)
    if lag1_views and lag2_views:
        growth_factor = min(
            max(lag1_views / lag2_views, 1 / MAX_DAILY_CHANGE), MAX_DAILY_CHANGE
        )
        daily_volume *= growth_factor**TREND_DAMPING
    return _SiteForecast(
        [count / total_views for count in hourly_views], daily_volume / total_views
    )
