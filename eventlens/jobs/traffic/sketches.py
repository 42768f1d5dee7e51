"""Approximate visitor metrics using HyperLogLog sketches and Bloom filters."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from eventlens.functions.times import HOUR, add_duration, utc_day
from eventlens.jobs.traffic.visitors import read_visit_stream
from eventlens.operators.windows import aggregate_per_window
from eventlens.sinks.tables import UpsertTable, Table, save_snapshot
from eventlens.sources.events import views
from eventlens.sources.streams import Source
from eventlens.streaming.bloom import approx_deduplicate
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

# A HyperLogLog sketch with 2^14 registers takes 16 KiB and has a standard error of 0.8%.
REGISTERS_LOG2 = 14


def unique_visitors_approx(behavior: DataFrame, *, size: timedelta = HOUR) -> DataFrame:
    """Compute exact page views (``pv``) and estimated visitors (``uv_estimate``) per window."""
    return _estimate_unique_visitors(views(behavior, "user_id"), size)


def stream_unique_visitors_approx(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: timedelta = HOUR,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Upsert each window's unique visitor estimate, keeping one sketch per window as state."""
    job = StreamJob(spark, output, options)
    estimates = _estimate_unique_visitors(
        job.expiring(read_visit_stream(job, source)), size
    )
    table = UpsertTable(spark, f"{output}/visitor_estimates", ["window_end"])
    return job.run_into(table, estimates, mode="update")


def save_visitor_summaries(behavior: DataFrame, output: str) -> Table:
    """Store a view count and a visitor sketch per hour and category."""
    visits = views(behavior, "user_id", "category_id")
    agg_exprs = count("*").alias("pv"), _user_hll_sketch().alias("visitors")
    summaries = aggregate_per_window(visits, HOUR, ["category_id"], *agg_exprs)
    return save_snapshot(summaries, f"{output}/visitor_summaries")


def visitor_summary_rollup(summaries: DataFrame) -> DataFrame:
    """Cube stored summaries into views and estimated visitors by day and category (null = all)."""
    uv_estimate = hll_sketch_estimate(hll_union_agg("visitors"))
    return (
        summaries.withColumn("day", utc_day(add_duration("window_end", -HOUR)))
        .cube("day", "category_id")
        .agg(F.sum("pv").alias("pv"), uv_estimate.alias("uv_estimate"))
    )


def stream_new_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: timedelta = HOUR,
    shards: int | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Emit each visitor at most once per window. Bloom filter false positives drop a few visitors.

    Each window's filter is split into ``shards``, one per core by default. A task holds a whole
    shard in memory, so use more shards if traffic or the cluster is expected to grow.
    """
    job = StreamJob(spark, output, options)
    # A visitor must hash to the same shard in every run, so persist the first run's shard count.
    shards = job.remembered("shards", shards or spark.sparkContext.defaultParallelism)
    new_visitors = approx_deduplicate(
        read_visit_stream(job, source), "user_id", size, shards, job.wait()
    )
    table = Table(spark, f"{output}/new_visitors")
    return job.run_into(table, new_visitors)


def _user_hll_sketch() -> Column:
    return hll_sketch_agg("user_id", REGISTERS_LOG2)


def _estimate_unique_visitors(visits: DataFrame, size: timedelta) -> DataFrame:
    estimate = hll_sketch_estimate(_user_hll_sketch())
    return aggregate_per_window(
        visits, size, [], count("*").alias("pv"), estimate.alias("uv_estimate")
    )
