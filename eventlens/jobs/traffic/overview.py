"""Combined traffic metrics computed from a single scan of the events."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from eventlens.functions.numbers import sum_if
from eventlens.functions.times import DAY, HOUR, window_start
from eventlens.operators.windows import count_per_window
from eventlens.plans.lineage import checkpoint
from eventlens.plans.settings import using_settings, get_min_parallelism_conf
from eventlens.sinks.tables import UpsertTable, Table
from eventlens.sources.events import views
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.streams import Source
from eventlens.streaming.batches import make_table_writer
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

# A rollup task holds up to six grouping keys in memory per event.
ROLLUP_EVENTS_PER_TASK = 250_000
# Prevents AQE from coalescing the rollup partitions, whose shuffle size is small.
SMALL_PARTITIONS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}


def traffic_dashboard(behavior: DataFrame, *, size: timedelta = HOUR) -> DataFrame:
    """Compute page views, unique visitors, distinct items viewed and the top item per window.

    Views with a null user or item count as page views but not as visitors or items. Ties for the
    most viewed item go to the lowest id. The top item is null if no view has an item id.
    """
    return _compute_dashboard_metrics(_count_user_and_item_views(views(behavior), size))


def stream_traffic_dashboard(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: timedelta = HOUR,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write each window's dashboard row when the window closes."""
    job = StreamJob(spark, output, options)
    behavior = job.events(source, BEHAVIOR, required=["behavior", "ts"])
    table = UpsertTable(spark, f"{output}/dashboard", ["window_end"])
    views_df = views(behavior).select("user_id", "item_id", "ts")
    job.run_settled(
        [views_df],
        partial(_count_user_and_item_views, size=size),
        make_table_writer(table, _compute_dashboard_metrics),
    )
    return table


def _count_user_and_item_views(viewed: DataFrame, size: timedelta) -> DataFrame:
    """Count views per user and per item in a single aggregation so both see the same input."""
    exploded_ids = explode(create_map(lit(True), "user_id", lit(False), "item_id"))
    return count_per_window(
        viewed.select("*", exploded_ids.alias("is_user", "id")), size, "is_user", "id"
    )


def _compute_dashboard_metrics(tallies: DataFrame) -> DataFrame:
    is_user = col("is_user")
    has_id = col("id").isNotNull()
    item_views = when(~is_user & has_id, col("cnt"))
    item_sort_key = when(~is_user & has_id, struct(-col("cnt"), "id"))
    return tallies.groupBy("window_end").agg(
        sum_if(is_user, "cnt").alias("pv"),
        count_if(is_user & has_id).alias("uv"),
        count(item_views).alias("items_viewed"),
        F.min(item_sort_key)["id"].alias("top_item_id"),
        zeroifnull(F.max(item_views)).alias("top_item_views"),
    )


def traffic_rollup(behavior: DataFrame) -> DataFrame:
    """Count page views and exact unique visitors by hour, day and all time, per category and total.

    Distinct counts are not additive, so every level is computed from the views. ``grain`` is the
    time granularity. A null ``category_id`` is treated as a separate category unless
    ``all_categories`` is true.

    The result is computed eagerly and checkpointed, with parallelism scaled to the event count.
    """
    visits = (
        views(behavior)
        .groupBy(window_start("ts", HOUR).alias("hour"), "category_id", "user_id")
        .agg(count("*").alias("views"))
    )
    group_cols = ["grain", "period_start", "all_categories", "category_id"]
    # Each user has at most one row per hour and category. Partitioning by user lets Spark
    # deduplicate visitors at every level without shuffling the visits once per level.
    visitors = (
        visits.repartition("user_id")
        .select(inline(_rollup_levels()), "user_id", "views")
        .groupBy(*group_cols, "user_id")
        .agg(F.sum("views").alias("views"))
    )
    totals = visitors.groupBy(*group_cols).agg(
        F.sum("views").alias("pv"), count("user_id").alias("uv")
    )
    spark = behavior.sparkSession
    parallelism_conf = get_min_parallelism_conf(
        spark, behavior.count() // ROLLUP_EVENTS_PER_TASK
    )
    with using_settings(spark, parallelism_conf | SMALL_PARTITIONS):
        return checkpoint(totals)


def _rollup_levels() -> Column:
    """Build an array of the six rollup grouping keys that a visit contributes to."""
    periods = {"hour": col("hour"), "day": window_start("hour", DAY), "all": lit(None)}
    scopes = {False: col("category_id"), True: lit(None)}
    levels = (
        struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            lit(is_total).alias("all_categories"),
            category.alias("category_id"),
        )
        for grain, start in periods.items()
        for is_total, category in scopes.items()
    )
    return array(*levels)
