"""Item popularity by category, view growth and share of daily views."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lag,
    lit,
    when,
)

from eventlens.functions.times import HOUR, add_duration, utc_day
from eventlens.operators.ranking import top_n
from eventlens.operators.windows import count_per_window, aggregate_per_window
from eventlens.sources.events import views


def hot_items_by_category(
    behavior: DataFrame, *, top: int = 3, size: timedelta = HOUR
) -> DataFrame:
    """Return the top items per category and window, by distinct viewers to discount reloads.

    Ties go to the item with more views, then to the lower id. Each view counts toward the category
    on its own row, so an item may rank in several categories.
    """
    item_stats = aggregate_per_window(
        views(behavior, "user_id", "item_id", "category_id"),
        size,
        ["category_id", "item_id"],
        count_distinct("user_id").alias("viewers"),
        count("*").alias("cnt"),
    )
    sort_keys = [desc("viewers"), desc("cnt"), "item_id"]
    ranked = top_n(item_stats, ["window_end", "category_id"], sort_keys, top)
    return ranked.select(
        "window_end", "category_id", "rank", "item_id", "viewers", "cnt"
    )


def trending_items(
    behavior: DataFrame, *, top: int = 3, size: timedelta = HOUR
) -> DataFrame:
    """Return the items with the largest increase in views over the previous window.

    Ranking by growth surfaces trending items, whereas the same best sellers lead on views all day.
    An item with no views in the previous window has a baseline of 0. Only increases are returned.
    """
    counts = count_per_window(views(behavior, "item_id"), size, "item_id")
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    is_consecutive = lag("window_end").over(item_window) == add_duration(
        "window_end", -size
    )
    trending = (
        counts.withColumn(
            "previous_cnt",
            when(is_consecutive, lag("cnt").over(item_window)).otherwise(0),
        )
        .withColumn("gain", col("cnt") - col("previous_cnt"))
        .filter(col("gain") > 0)
    )
    ranked = top_n(trending, ["window_end"], [desc("gain"), "item_id"], top)
    return ranked.select("window_end", "rank", "item_id", "cnt", "previous_cnt", "gain")


def hot_items_approx(
    behavior: DataFrame, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find items with at least ``share`` of each day's views, using a fixed-memory sketch.

    No item below ``share - error`` is reported, and counts are off by at most ``error`` of the
    day's views. Only one sketch per task and day is shuffled, regardless of item cardinality.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and smaller than the share")
    # A frequent-items sketch with m counters has an error below 3 / m of the total. Size it for
    # half the error budget, leaving the other half as a margin around the threshold.
    num_counters = math.ceil(3 / (error / 2))
    max_items = math.ceil(1 / (share - error))
    frequent_items = call_function(
        "approx_top_k",
        col("item_id"),
        lit(max_items),
        lit(max(num_counters, max_items)),
    )
    return (
        views(behavior, "item_id")
        .groupBy(utc_day("ts").alias("day"))
        .agg(frequent_items.alias("frequent"), count("*").alias("day_views"))
        .select("day", inline("frequent").alias("item_id", "cnt_estimate"), "day_views")
        .filter(col("cnt_estimate") >= (share - error / 2) * col("day_views"))
    )
