"""Tests for physical plan properties that query results alone would not reveal."""

import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from eventlens.functions.times import MINUTE, SECOND
from eventlens.jobs import (
    ads,
    items,
    logins,
    marketing,
    orders,
    payments,
    shoppers,
    traffic,
    weblog,
)
from eventlens.operators.bursts import bursts
from eventlens.operators.floods import with_time_chunks
from eventlens.operators.graphs import connected_components
from eventlens.operators.joins import outer_interval_join
from eventlens.operators.scans import by_arrival, by_time, scan, through_current_row
from eventlens.plans.hints import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    repartition_small_input,
)
from eventlens.plans.lineage import new_scratch_path
from eventlens.plans.settings import using_settings
from eventlens.sources import feeds
from tests.builders import InputDirectory, make_df, collect_sorted_rows

RULES = [
    (items.hot_items, [feeds.BEHAVIOR]),
    (traffic.running_unique_visitors, [feeds.BEHAVIOR]),
    (traffic.sliding_unique_visitors, [feeds.BEHAVIOR]),
    (shoppers.purchase_funnel, [feeds.BEHAVIOR]),
    (weblog.hot_urls, [feeds.ACCESS_LOG]),
    (marketing.marketing_total, [feeds.MARKETING]),
    (ads.ad_clicks_by_province, [feeds.AD_CLICKS]),
    (ads.ad_purchase_attribution, [feeds.BEHAVIOR, feeds.AD_CLICKS]),
    (logins.login_fail_burst, [feeds.LOGINS]),
    (orders.order_timeout, [feeds.ORDERS]),
    (payments.tx_reconcile, [feeds.ORDERS, feeds.RECEIPTS]),
    (payments.tx_unmatched, [feeds.ORDERS, feeds.RECEIPTS]),
]


@pytest.fixture
def read(spark, data_root):
    return lambda feed: feed.read(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("rule", "inputs"), RULES, ids=[rule.__name__ for rule, _ in RULES]
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    read, plan_of, rule, inputs
):
    plan = plan_of(rule(*map(read, inputs)))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_hot_items_uses_column_pruning_and_predicate_pushdown(read, plan_of):
    plan = plan_of(items.hot_items(read(feeds.BEHAVIOR)))
    read_schemas = re.findall("ReadSchema: (.*)", plan)
    assert read_schemas == ["struct<item_id:bigint,behavior:string,ts:timestamp>"]
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(item_id)]" in plan


def test_click_cap_is_applied_before_shuffle(read, plan_of):
    assert "row_number(), 101, Partial" in plan_of(
        ads.ad_blacklist(read(feeds.AD_CLICKS))
    )


@pytest.mark.parametrize(
    ("order", "second"), [("time", "id"), ("time", "7"), ("arrival", "7")]
)
def test_scan_splits_hot_key_across_tasks_even_with_identical_timestamps(
    spark, order, second
):
    df = spark.range(50_000).selectExpr(
        "id * 50000 seq", f"timestamp({second}) ts", "1 key"
    )
    ordering = by_time("seq") if order == "time" else by_arrival()
    numbered_df = scan(df, ["key"], ordering, number=through_current_row(F.sum, lit(1)))
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = (
            numbered_df.groupBy(spark_partition_id()).agg(F.count("number")).collect()
        )
    assert max(count for _, count in partition_sizes) < 50_000 / 4


def test_time_chunks_split_every_hot_timestamp_within_a_minute(spark):
    df = spark.range(150_000).selectExpr("id seq", "timestamp(id % 3 * 7) ts", "1 key")
    chunk_sizes_df = (
        with_time_chunks(df, ["key"], ["seq"], MINUTE, "chunk").groupBy("chunk").count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 5000


def test_bursts_processes_a_year_of_one_key_within_time_limit(spark):
    df = spark.range(52_000).selectExpr("id seq", "timestamp(id * 600) ts", "1 key")
    start = time.monotonic()
    assert bursts(df, ["key"], lit(True), 2 * SECOND).count() == 52_000
    assert time.monotonic() - start < 30


def test_outer_interval_join_splits_skewed_key_across_tasks(spark):
    left_df = spark.range(2000).selectExpr("1 key", "id a", "timestamp(id % 5) ts")
    right_df = left_df.toDF("key", "b", "other_ts")
    joined_df = outer_interval_join(
        left_df, right_df, "key", ("ts", "other_ts"), 5 * SECOND
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000**2
    assert max(partition_sizes) < 2000**2 / 2.5


def test_running_counts_do_not_rescan_events(read, plan_of):
    assert "user_id" not in plan_of(
        traffic.running_unique_visitors(read(feeds.BEHAVIOR))
    )


def test_streaming_join_evicts_expired_state(spark, tmp_path):
    def create_stream(feed, *fields):
        input_dir = InputDirectory(tmp_path, feed)
        input_dir.deliver(*((*fields, ts) for ts in range(0, 10_000, 100)))
        df = spark.readStream.schema(feed.schema).parquet(str(input_dir.folder))
        return df.withWatermark("ts", "1 second")

    pairs_df = payments.tx_match(
        create_stream(feeds.ORDERS, 1, "pay", "t"),
        create_stream(feeds.RECEIPTS, "t", "c"),
    )
    writer = pairs_df.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/state"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert 0 < query.lastProgress.stateOperators[0].numRowsTotal <= 3


def test_broadcast_applies_only_up_to_row_count_threshold(spark, plan_of):
    def explain_join(row_count):
        return plan_of(
            spark.range(9).join(broadcast_if_small(spark.range(9), row_count), "id")
        )

    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in explain_join(MAX_BROADCAST_ROWS)
        assert "BroadcastHashJoin" not in explain_join(MAX_BROADCAST_ROWS + 1)


def test_size_estimates_stay_bounded_during_graph_contraction(spark):
    labels_df = connected_components(
        spark.range(300).selectExpr("id src", "id + 1 dst")
    )
    estimated_bytes = (
        labels_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert estimated_bytes.bit_length() < 500
    assert [count for _, count in labels_df.groupBy("component").count().collect()] == [
        301
    ]


def test_labels_of_many_components_are_not_broadcast(spark, plan_of):
    # Three-node paths take two iterations to contract.
    edges_df = (
        spark.range(180_000).where("id % 3 > 0").selectExpr("id - 1 src", "id dst")
    )
    labels_df = connected_components(edges_df)
    assert "Broadcast" not in plan_of(labels_df)
    assert labels_df.groupBy("component").count().where("count = 3").count() == 60_000


def test_rollup_parallelism_scales_with_event_count(spark, monkeypatch):
    monkeypatch.setattr(traffic.overview, "ROLLUP_EVENTS_PER_TASK", 10, raising=False)
    behavior_df = make_df(
        spark, feeds.BEHAVIOR, *((n % 100, 1, None, "pv", n) for n in range(400))
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "rollup")
    try:
        with using_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            assert (
                collect_sorted_rows(traffic.traffic_rollup(behavior_df), "pv", "uv")
                == [(400, 100)] * 6
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("rollup"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert 40 in {stage.numTasks for stage in stages if stage}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_large_text_input_is_not_shuffled_for_parsing(read):
    log_df = read(feeds.ACCESS_LOG)
    assert repartition_small_input(log_df, stored_bytes=10**12) is log_df


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second
    assert second.startswith(checkpoint_dir or spark.sparkContext.getCheckpointDir())
