"""Tests that approximate results stay within their stated error bounds."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length

from eventlens.functions.times import utc_day
from eventlens.jobs import ads, items, orders, traffic
from eventlens.sources import feeds
from eventlens.sources.events import views
from eventlens.sources.streams import ParquetSource
from eventlens.streaming.bloom import ScalableBloomFilter
from tests.awkward import EdgeCaseTables
from tests.builders import MIDNIGHT, collect_sorted_rows

NUM_USERS = 400_000
EVENT_TIME_EXPR = f"timestamp_seconds({int(MIDNIGHT.timestamp())} - 3600 + id % 7200)"


def crowd(spark, feed, *field_exprs):
    """Generate enough rows to put every sketch in estimation mode, plus the edge-case rows."""
    generated_df = (
        spark.range(NUM_USERS).selectExpr("id", *field_exprs).toDF(*feed.columns)
    )
    edge_cases_df = spark.createDataFrame(EdgeCaseTables(MIDNIGHT).table(feed))
    return generated_df.to(edge_cases_df.schema).union(edge_cases_df)


@pytest.fixture(scope="module")
def behavior_path(spark, tmp_path_factory):
    item_expr = "if(id % 2 = 0, id, pmod(hash(id), 1 + pmod(hash(-id), 200)))"
    df = crowd(
        spark,
        feeds.BEHAVIOR,
        "pmod(hash(id, 1), 150000)",
        item_expr,
        "id % 7",
        "'pv'",
        EVENT_TIME_EXPR,
    )
    path = str(tmp_path_factory.mktemp("crowd") / "behavior")
    df.write.parquet(path)
    return path


@pytest.fixture
def behavior(spark, behavior_path):
    return spark.read.parquet(behavior_path)


def test_hourly_visitor_estimates(behavior):
    exact = dict(collect_sorted_rows(traffic.unique_visitors(behavior)))
    estimates = collect_sorted_rows(
        traffic.unique_visitors_approx(behavior), "window_end", "uv_estimate"
    )
    assert dict(estimates) == pytest.approx(exact, rel=0.05, abs=2)


def test_visitor_rollup_from_stored_sketches(behavior, tmp_path):
    views_df = views(behavior, "user_id", "category_id").withColumn(
        "day", utc_day("ts")
    )
    cube = views_df.cube("day", "category_id")
    exact = collect_sorted_rows(cube.agg(F.count("*"), count_distinct("user_id")))
    sketches_df = traffic.save_visitor_summaries(behavior, str(tmp_path)).read()
    estimates = collect_sorted_rows(traffic.visitor_summary_rollup(sketches_df))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], 0.05, 2
    )
    assert sketches_df.agg(F.max(length("visitors"))).first()[0] < 17_000


def test_new_visitor_stream_emits_distinct_users_with_few_misses(
    spark, behavior_path, tmp_path
):
    views_df = views(spark.read.parquet(behavior_path), "user_id")
    expected = defaultdict(set)
    emitted = defaultdict(list)
    for ts, user in collect_sorted_rows(views_df, "ts", "user_id"):
        expected[(ts // 3600 + 1) * 3600].add(user)
    table = traffic.stream_new_visitors(
        spark, ParquetSource(behavior_path), str(tmp_path)
    )
    for hour, user in collect_sorted_rows(table.read()):
        emitted[hour].append(user)
    assert emitted.keys() == expected.keys()
    for hour, users in emitted.items():
        assert len(set(users)) == len(users) and set(users) <= expected[hour]
        assert len(expected[hour]) - len(users) <= max(2, 0.01 * len(expected[hour]))


def test_bloom_filter_stays_accurate_and_compact_as_it_scales():
    digests = np.random.default_rng(1).integers(-(2**63), 2**63, 300_000)
    bloom = ScalableBloomFilter(0, [])
    num_added = sum(bloom.add(batch).sum() for batch in np.array_split(digests, 100))
    restored = ScalableBloomFilter(
        bloom.members, [layer.tobytes() for layer in bloom.layers]
    )
    assert num_added >= 0.99 * len(digests)
    assert not restored.add(digests).any()
    assert sum(map(len, bloom.layers)) < 3 * len(digests)


def test_hot_items_approx_finds_all_heavy_hitters_and_excludes_rare_items(behavior):
    counts_df = (
        views(behavior, "item_id")
        .groupBy(utc_day("ts").alias("day"), "item_id")
        .count()
    )
    exact = {(day, item): count for day, item, count in collect_sorted_rows(counts_df)}
    totals = dict(
        collect_sorted_rows(counts_df.groupBy("day").agg(F.sum("count").alias("views")))
    )
    estimates = collect_sorted_rows(items.hot_items_approx(behavior))
    for day, item, estimate, day_views in estimates:
        assert day_views == totals[day]
        assert exact[day, item] >= 0.004 * day_views
        assert abs(estimate - exact[day, item]) <= 0.001 * day_views
    heavy_hitters = {
        key for key, count in exact.items() if count >= 0.005 * totals[key[0]]
    }
    assert len(heavy_hitters) > 20 and heavy_hitters <= {row[:2] for row in estimates}


def test_audience_overlap_estimates(spark):
    user_expr = "pmod(hash(id, 1), 250000)"
    ad_expr = "if(id % 10 < 8, id % 2, pmod(hash(id), 14))"
    clicks_df = crowd(
        spark, feeds.AD_CLICKS, user_expr, ad_expr, "'p'", "'c'", EVENT_TIME_EXPR
    )
    users_by_ad = defaultdict(list)
    valid_df = clicks_df.dropna(subset=["user_id", "ad_id", "ts"])
    for ad_id, user_id in collect_sorted_rows(valid_df, "ad_id", "user_id"):
        users_by_ad[ad_id].append(user_id)
    top_ads = sorted(
        sorted(users_by_ad, key=lambda ad_id: (-len(users_by_ad[ad_id]), ad_id))[:10]
    )
    estimates = collect_sorted_rows(ads.ad_audience_overlap(clicks_df))
    assert [row[:2] for row in estimates] == list(combinations(top_ads, 2))
    for ad_a, ad_b, union_size, intersection_size in estimates:
        a = set(users_by_ad[ad_a])
        b = set(users_by_ad[ad_b])
        assert (union_size, intersection_size) == pytest.approx(
            (len(a | b), len(a & b)), abs=0.03 * len(a | b)
        )


def test_payment_delay_percentiles(spark):
    event_type_expr = "if(id % 2 = 0, 'create', 'pay')"
    ts_expr = f"{EVENT_TIME_EXPR} + make_interval(0, 0, 0, 0, 0, 0, id % 2 * (pmod(hash(id), 5000) - 100))"
    events_df = crowd(spark, feeds.ORDERS, "id div 2", event_type_expr, "''", ts_expr)
    delays_by_day = defaultdict(list)
    for create_ts, pay_ts in collect_sorted_rows(
        orders.order_pay_status(events_df).dropna(), "create_ts", "pay_ts"
    ):
        delays_by_day[create_ts // 86400].append(pay_ts - create_ts)
    estimates = collect_sorted_rows(orders.pay_delay_quantiles(events_df))
    assert len(estimates) == len(delays_by_day)
    for day, order_count, *percentiles in estimates:
        exact = np.array(delays_by_day[(day - MIDNIGHT.date()).days])
        assert order_count == len(exact)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert np.isclose(exact, value).any()
            assert (exact < value).mean() <= quantile + 0.005
            assert (exact <= value).mean() >= quantile - 0.005
