"""Tests for model outputs, using holdout data and brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlens.functions.times import DAY, HOUR, add_duration, utc_day
from eventlens.jobs import ads, shoppers, traffic
from eventlens.operators.windows import count_per_window
from eventlens.sinks.tables import SnapshotTable
from eventlens.sources import feeds
from eventlens.sources.events import views
from tests.builders import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def behavior(spark, data_root):
    return feeds.BEHAVIOR.read(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def is_last_day(behavior):
    return utc_day("ts") == behavior.agg(F.max(utc_day("ts"))).first()[0]


def test_purchase_propensity_meets_auc_threshold_without_leakage(
    behavior, is_last_day, tmp_path
):
    scored_df = shoppers.purchase_propensity(behavior, f"{tmp_path}/real")
    buyers, non_buyers = (
        np.array(collect_sorted_rows(scored_df.filter(c), "score"))
        for c in ("bought", "NOT bought")
    )
    assert ((buyers > non_buyers.T) + (buyers == non_buyers.T) / 2).mean() >= 0.65

    relabeled_df = behavior.withColumn(
        "behavior", when(is_last_day, "buy").otherwise(col("behavior"))
    )
    rescored_df = shoppers.purchase_propensity(
        relabeled_df.repartition(5), f"{tmp_path}/spree"
    )
    assert collect_sorted_rows(rescored_df, "user_id", "score") == collect_sorted_rows(
        scored_df, "user_id", "score"
    )


def test_purchase_propensity_handles_single_event_history(spark, tmp_path):
    rows = (
        (1, 1, 1, None, -5),
        (1, 1, 1, "buy ", 5),
        (2, 1, 1, "buy", 5),
        (None, 1, 1, "pv", -5),
    )
    scored_df = shoppers.purchase_propensity(
        make_df(spark, feeds.BEHAVIOR, *rows), str(tmp_path)
    )
    assert collect_sorted_rows(scored_df) == [(1, True, 0.5)]


def test_user_segments_match_nearest_centroid_regardless_of_partitioning(
    spark, behavior, tmp_path
):
    users = collect_sorted_rows(shoppers.user_segments(behavior, str(tmp_path)))
    features = np.log1p(np.array(users)[:, 1:5])
    segments = np.array(users)[:, 5]
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.98
    stored = collect_sorted_rows(SnapshotTable(spark, f"{tmp_path}/segments").read())
    assert np.array(stored)[:, 2:] == pytest.approx(centroids)
    assert (
        collect_sorted_rows(
            shoppers.user_segments(behavior.repartition(5), str(tmp_path))
        )
        == users
    )


@pytest.mark.parametrize("user_kinds", [2, 4, 5])
def test_segment_count_is_min_of_k_and_distinct_feature_vectors(
    spark, tmp_path, user_kinds
):
    rows = [
        (user, 1, 1, "pv", None) for user in range(user_kinds) for _ in range(user + 1)
    ]
    rows += [(user, 1, 1, "pv", None) for user in range(100, 2000)]
    users_df = shoppers.user_segments(
        make_df(spark, feeds.BEHAVIOR, *rows), str(tmp_path)
    )
    assert {segment for (segment,) in collect_sorted_rows(users_df, "segment")} == set(
        range(min(user_kinds, 4))
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(behavior, is_last_day):
    forecast_df = traffic.traffic_forecast(behavior)
    counts_df = count_per_window(views(behavior), HOUR, "category_id")
    baseline_df = counts_df.withColumn("window_end", add_duration("window_end", DAY))
    error, naive_error = (
        forecast_df.join(baseline_df, ["category_id", "window_end"], "left")
        .selectExpr(
            "sum(abs(actual - forecast))", "sum(abs(actual - coalesce(cnt, 0)))"
        )
        .first()
    )
    assert error < naive_error
    perturbed_forecast_df = traffic.traffic_forecast(
        behavior.union(behavior.filter(is_last_day))
    )
    assert collect_sorted_rows(
        perturbed_forecast_df.drop("actual")
    ) == collect_sorted_rows(forecast_df.drop("actual"))


def test_forecast_is_robust_to_historical_spike(spark):
    normal_rows = [(1, 1, 7, "pv", day * 86400) for day in (-2, -1, 0)] * 100
    behavior_df = make_df(
        spark, feeds.BEHAVIOR, *normal_rows, *[(1, 1, 7, "pv", -86400)] * 5000
    )
    assert max(
        collect_sorted_rows(traffic.traffic_forecast(behavior_df), "forecast")
    ) < (300,)


def test_forecast_covers_every_hour_of_known_categories_only(spark):
    rows = (1, 1, 7, "pv", -3 * 86400), (1, 1, 7, "pv", 3600), (1, 1, 8, "pv", 0)
    forecast = collect_sorted_rows(
        traffic.traffic_forecast(make_df(spark, feeds.BEHAVIOR, *rows))
    )
    assert forecast == [(7, 3600 * hour, hour == 2, hour == 1) for hour in range(1, 25)]


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(1)
    weights = {"pv": 1, "fav": 2, "cart": 3, "buy": 4}
    categories = {item: item % 4 or None for item in range(40)}
    events = [
        (rng.choice([0, rng.randrange(30)]), int(40 * rng.random() ** 2), event_type)
        for event_type in rng.choices(list(weights), k=400)
    ]
    ratings = defaultdict(Counter)
    for user, item, event_type in events:
        ratings[user][item] = max(ratings[user][item], weights[event_type])
    popularity = sum(ratings.values(), Counter())

    def sum_over_category(item, item_weights):
        return sum(
            weight
            for other, weight in item_weights.items()
            if categories[other] == categories[item]
        )

    def score(user, item):
        user_ratings = ratings[user]
        affinity = (
            sum_over_category(item, user_ratings) / user_ratings.total()
            if categories[item]
            else 0
        )
        category_share = popularity[item] / sum_over_category(item, popularity)
        return (
            0.7 * affinity * category_share
            + 0.3 * popularity[item] / popularity.total()
        )

    rows = [
        (user, item, categories[item], event_type, None)
        for user, item, event_type in events
    ]
    rows += [(None, 1, 1, "buy", 0), (1, None, 1, "buy", 0), (1, 99, 1, "share", 0)]
    actual = collect_sorted_rows(
        shoppers.item_recommendations(make_df(spark, feeds.BEHAVIOR, *rows), top=5)
    )
    for user, seen in ratings.items():
        expected_scores = sorted(
            (score(user, item) for item in popularity if item not in seen), reverse=True
        )
        recommended = [
            (item, value) for row_user, _, item, value in actual if row_user == user
        ]
        assert [value for _, value in recommended] == pytest.approx(expected_scores[:5])
        assert [score(user, item) for item, _ in recommended] == pytest.approx(
            expected_scores[:5]
        )
        assert not any(item in seen for item, _ in recommended)


def test_recommendations_beat_popularity_baseline_on_holdout_day(behavior, is_last_day):
    def count_hits(explore):
        recommendations_df = shoppers.item_recommendations(
            behavior.filter(~is_last_day), explore=explore
        )
        return recommendations_df.join(
            behavior.filter(is_last_day), ["user_id", "item_id"], "left_semi"
        ).count()

    assert count_hits(explore=0.3) > count_hits(explore=1.0)


def test_click_fraud_flags_bots_under_the_cap_but_not_active_shoppers(spark):
    rng, clicks, page_views = random.Random(2), [], []
    for user in range(300):
        num_clicks = 25 if user == 0 else rng.choice([1, 1, 2, 3, 5])
        times = rng.sample(range(86400), num_clicks)
        clicks += [(user, rng.randrange(20), "p", "c", ts) for ts in times]
        views_per_click = rng.choice([0, 2, 4] if user else [4])
        page_views += [(user, 1, 1, "pv", ts) for ts in times * views_per_click]
    clicks += [(1000, 1, "p", "c", 3 * n) for n in range(90)]
    clicks += [(1001, n % 10, "p", "c", 200 * n) for n in range(400)]
    clicks += [(1002, 1, "p", "c", n) for n in range(101)] + [
        (None, 1, "p", "c", 0)
    ] * 50
    input_dfs = make_df(spark, feeds.AD_CLICKS, *clicks), make_df(
        spark, feeds.BEHAVIOR, *page_views
    )
    scores_df = ads.click_fraud_scores(*input_dfs)
    day = date(2024, 3, 1)
    assert collect_sorted_rows(scores_df.filter("suspicious"), "user_id", "day") == [
        (1000, day),
        (1001, day),
    ]
    assert scores_df.count() == 302
