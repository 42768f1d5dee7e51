"""Build one profile per user from behavior, ad click and login events."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from eventlens.jobs.logins.attempts import extract_login_attempts
from eventlens.sinks.tables import UpsertTable, Table
from eventlens.sources.events import BUY, VIEW, clean_actions, all_not_null
from eventlens.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

REQUIRED_COLUMNS = ("user_id", "ts")
COUNT_COLUMNS = ("pv", "buys", "ad_clicks")


def user_profiles(
    behavior: DataFrame, clicks: DataFrame, logins: DataFrame
) -> DataFrame:
    """Return each user's first and last event times and view, purchase and ad click counts.

    ``top_category_id`` is the user's most viewed category, with ties broken by lowest ID.
    ``last_login_ip`` comes from their latest successful login with a non-empty IP address.
    """
    return _build_profiles(
        _merge_partial_aggregates(_to_partial_aggregates(behavior, clicks, logins))
    )


def stream_user_profiles(
    spark: SparkSession,
    behavior: Source,
    clicks: Source,
    logins: Source,
    output: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Incrementally upsert profiles into a table keyed by user. No event is dropped as late.

    Partial aggregates per user and viewed category are stored in a separate table. Each
    micro-batch updates them only for the users it contains.
    """
    job = StreamJob(spark, output, options)
    sources = (behavior, BEHAVIOR), (clicks, AD_CLICKS), (logins, LOGINS)
    events = _to_partial_aggregates(
        *(job.events(source, feed, REQUIRED_COLUMNS) for source, feed in sources)
    )
    profiles_table = UpsertTable(spark, f"{output}/profiles", ["user_id"])
    aggregates_table = UpsertTable(spark, f"{output}/tallies", ["user_id"])

    def process_batch(batch: MicroBatch) -> None:
        updates = _merge_partial_aggregates(batch.rows)
        existing = aggregates_table.stored(before=batch.id)
        if existing is not None:
            incoming = batch.reused(updates)
            updates = _merge_partial_aggregates(
                incoming.unionByName(existing.join(incoming, "user_id", "left_semi"))
            )
        aggregates_table.write(updates, batch.id)
        batch.write(
            profiles_table, _build_profiles(aggregates_table.read_version(batch.id))
        )

    job.run_stateless(events, process_batch)
    return profiles_table


def _to_partial_aggregates(
    behavior: DataFrame, clicks: DataFrame, logins: DataFrame
) -> DataFrame:
    """Convert each event to a partial aggregate row. Only views have a ``category_id``."""
    common_columns = (
        "user_id",
        col("ts").alias("first_seen"),
        col("ts").alias("last_seen"),
    )
    is_view = col("behavior") == VIEW
    is_success_with_ip = col("succeeded") & (col("ip") != "")
    source_aggregates = [
        clean_actions(behavior, *REQUIRED_COLUMNS).select(
            *common_columns,
            when(is_view, col("category_id")).alias("category_id"),
            is_view.cast("long").alias("pv"),
            (col("behavior") == BUY).cast("long").alias("buys"),
        ),
        clicks.filter(all_not_null(*REQUIRED_COLUMNS)).select(
            *common_columns, lit(1).alias("ad_clicks")
        ),
        extract_login_attempts(logins).select(
            *common_columns,
            when(is_success_with_ip, struct("ts", "seq", "ip")).alias("login"),
        ),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_aggregates
    )


def _profile_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS),
    ]


def _merge_partial_aggregates(aggregates: DataFrame) -> DataFrame:
    return aggregates.groupBy("user_id", "category_id").agg(
        *_profile_aggregates(), F.max("login").alias("login")
    )


def _build_profiles(aggregates: DataFrame) -> DataFrame:
    category_sort_key = when(
        col("category_id").isNotNull(), struct(-col("pv"), "category_id")
    )
    return aggregates.groupBy("user_id").agg(
        *_profile_aggregates(),
        F.min(category_sort_key)["category_id"].alias("top_category_id"),
        F.max("login")["ip"].alias("last_login_ip"),
    )
