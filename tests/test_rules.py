"""Boundary tests for each business rule, using inputs small enough to verify by hand."""

import json

import pytest

from eventlens.functions.times import HOUR, SECOND
from eventlens.jobs import (
    ads,
    items,
    logins,
    messages,
    orders,
    payments,
    shoppers,
    traffic,
)
from eventlens.jobs.messages.sql import DEVICE_SCALAR_FIELDS
from eventlens.sources import feeds
from tests.awkward import EdgeCaseTables
from tests.builders import MIDNIGHT, make_df, collect_sorted_rows
from tests.comparison import assert_same_rows, run_duckdb_query


def create_logins_df(spark, *events):
    return make_df(
        spark,
        feeds.LOGINS,
        *((7, "10.0.0.1", event_type, ts) for event_type, ts in events),
    )


def test_hot_items_breaks_ties_by_item_id(spark):
    behavior_df = make_df(
        spark, feeds.BEHAVIOR, *((1, item, 1, "pv", 0) for item in (4, 3, 2, 1))
    )
    ranking_df = items.hot_items(behavior_df, slide=HOUR)
    assert collect_sorted_rows(ranking_df, "rank", "item_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_bitmap_counts_colliding_visitors_once(spark):
    behavior_df = make_df(
        spark, feeds.BEHAVIOR, *((user, 1, 1, "pv", 0) for user in (1, 3, 1, 2))
    )
    assert collect_sorted_rows(traffic.unique_visitors(behavior_df), "uv") == [(3,)]
    assert collect_sorted_rows(
        traffic.unique_visitors_bitmap(behavior_df, bits=2), "uv"
    ) == [(2,)]
    running_counts_df = traffic.running_unique_visitors(behavior_df, bits=2)
    assert collect_sorted_rows(running_counts_df, "seq", "uv") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_window_average_supports_custom_key_and_value_columns(spark):
    behavior_df = make_df(
        spark, feeds.BEHAVIOR, *((1, item, 1, "pv", 0) for item in (-3, -4, None))
    )
    averages_df = traffic.window_average(
        behavior_df, key="user_id", value="item_id", slide=HOUR
    )
    assert collect_sorted_rows(
        averages_df, "user_id", "cnt", "mean", "mean_truncated"
    ) == [(1, 2, -3.5, -3)]


def test_session_continues_when_inactivity_equals_gap(spark):
    behavior_df = make_df(
        spark, feeds.BEHAVIOR, *((1, 1, 1, None, ts) for ts in (-900, 900, 2701))
    )
    sessions_df = shoppers.user_sessions(behavior_df)
    assert collect_sorted_rows(sessions_df) == [
        (1, -900, 900, 2, 0, 0),
        (1, 2701, 2701, 1, 0, 0),
    ]


def test_click_cap_resets_each_period_unless_period_is_none(spark):
    clicks_df = make_df(
        spark, feeds.AD_CLICKS, *((7, 30, "p", "c", ts) for ts in (1, 2, 3, 4, 86400))
    )
    assert collect_sorted_rows(ads.ad_click_filter(clicks_df, cap=2), "ts") == [
        (1,),
        (2,),
        (86400,),
    ]
    assert collect_sorted_rows(
        ads.ad_click_filter(clicks_df, cap=2, period=None), "ts"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(ads.ad_blacklist(clicks_df, cap=2), "ts") == [(3,)]
    assert collect_sorted_rows(ads.ad_blacklist(clicks_df, cap=4)) == []


@pytest.mark.parametrize(
    ("events", "on_arrival", "in_event_time"),
    [
        ([("fail", 0), ("fail", 2)], 0, 0),
        ([("fail", 0), ("fail", 1), ("fail", 2)], 2, 2),
        ([("fail", 0), ("success", 2), ("fail", 1)], 0, 1),
        ([("fail", 100), ("fail", 0)], 1, 0),
        ([("fail", 0), (None, 0), ("fail", 0)], 0, 0),
    ],
)
def test_login_failure_alerts_in_arrival_and_event_time_order(
    spark, events, on_arrival, in_event_time
):
    logins_df = create_logins_df(spark, *events)
    assert logins.login_fail_consecutive(logins_df).count() == on_arrival
    assert logins.login_fail_pattern(logins_df).count() == in_event_time


def test_login_fail_pattern_requires_all_failures_within_window(spark):
    logins_df = create_logins_df(spark, *(("fail", ts) for ts in (58, 59, 60, 62, 63)))
    alerts_df = logins.login_fail_pattern(logins_df, fails=3, within=3 * SECOND)
    assert collect_sorted_rows(alerts_df, "first_fail_ts", "last_fail_ts") == [(58, 60)]


def test_login_fail_burst_includes_window_end_and_resets_on_non_failure(spark):
    failures = [(" fail", ts) for ts in (0, 1, 2, 3, 5, 10, 11, 20, 30, 30, None)]
    logins_df = create_logins_df(spark, *failures, (None, 12), ("success", 33))
    assert collect_sorted_rows(logins.login_fail_burst(logins_df)) == [
        (7, 0, 2, 3, "login fail in 2 seconds for 3 times"),
        (7, 3, 5, 2, "login fail in 2 seconds for 2 times"),
        (7, 30, 30, 2, "login fail in 2 seconds for 2 times"),
    ]
    longer_bursts_df = logins.login_fail_burst(logins_df, fails=4, within=3 * SECOND)
    assert collect_sorted_rows(longer_bursts_df, "msg") == [
        ("login fail in 3 seconds for 4 times",)
    ]


def test_attack_rings_link_accounts_transitively_by_shared_ip(spark):
    linked_logins = [
        (5, "a"),
        (3, "a"),
        (3, "b "),
        (9, "b"),
        (9, "b"),
        (9, "own"),
        (20, "c"),
        (21, "c"),
    ]
    isolated_logins = [
        (30, "d"),
        (31, ""),
        (32, ""),
        (33, None),
        (34, None),
        (None, "d"),
    ]
    rows = [
        (user, ip, "fail", None) for user, ip in linked_logins + isolated_logins
    ] + [(30, "a", "success", 0)]
    rings_df = logins.login_attack_rings(make_df(spark, feeds.LOGINS, *rows))
    assert collect_sorted_rows(rings_df) == [(u, 3, 3, 3) for u in (3, 5, 9)] + [
        (u, 20, 2, 1) for u in (20, 21)
    ]


def test_payment_is_late_at_deadline_and_unmatched_outside_grace_period(spark):
    pay_ts_by_order = {1: 0, 2: 899, 3: 900, 4: 960, 5: 961, 6: -61}
    rows = [(order, "create", "", 0) for order in pay_ts_by_order]
    rows += [(order, "pay", "t", ts) for order, ts in pay_ts_by_order.items()]
    events_df = make_df(spark, feeds.ORDERS, *rows)
    assert collect_sorted_rows(
        orders.order_timeout(events_df).dropna(), "order_id"
    ) == [(1,), (2,)]
    paid_on_time_df = orders.order_deadline_check(events_df).filter("paid")
    assert collect_sorted_rows(paid_on_time_df, "order_id") == [(1,), (2,), (6,)]
    unmatched_df = orders.order_status_with_grace(events_df).filter(
        "create_ts IS NULL OR pay_ts IS NULL"
    )
    assert collect_sorted_rows(unmatched_df, "order_id") == [(5,), (5,), (6,), (6,)]


def test_receipt_matches_within_five_seconds_and_settles_one_payment(spark):
    payments_df = make_df(
        spark, feeds.ORDERS, *[(1, "pay", "t ", 10)] * 3, (2, "pay", "", 10)
    )
    receipts_df = make_df(
        spark, feeds.RECEIPTS, *(("t", "card", ts) for ts in (4, 5, 15, 16, None))
    )
    assert (
        collect_sorted_rows(payments.tx_match(payments_df, receipts_df), "receipt_ts")
        == [(5,)] * 3 + [(15,)] * 3
    )
    assert collect_sorted_rows(
        payments.tx_match_one_to_one(payments_df, receipts_df)
    ) == [
        ("t", None, 0, "unmatched_receipt"),
        ("t", None, 3, "unmatched_receipt"),
        ("t", 0, 1, "matched"),
        ("t", 1, 2, "matched"),
        ("t", 2, None, "unmatched_pay"),
    ]


def test_device_fields_match_sql_and_nested_object_round_trips(spark, tmp_path):
    data_dir = EdgeCaseTables(MIDNIGHT).write(tmp_path)
    raw_df = feeds.DEVICE_MESSAGES.read(spark, str(data_dir))
    extracted_df = messages.device_json_extract(raw_df)
    assert_same_rows(
        extracted_df.drop("device"), run_duckdb_query(data_dir, DEVICE_SCALAR_FIELDS)
    )
    objects_df = extracted_df.filter("is_object").join(raw_df, "seq")
    for message, device_json in collect_sorted_rows(objects_df, "message", "device"):
        device = json.loads(message).get("device")
        assert (device_json and json.loads(device_json)) == (
            device if isinstance(device, dict) else None
        )


def test_nested_object_preserves_numeric_types(spark):
    raw_df = make_df(
        spark, feeds.DEVICE_MESSAGES, '{"device": {"density": 2.0, "cores": 2}}'
    )
    assert collect_sorted_rows(messages.device_json_extract(raw_df), "device") == [
        ('{"density":2.0,"cores":2}',)
    ]


def test_extracts_custom_json_paths(spark):
    raw_df = make_df(
        spark, feeds.DEVICE_MESSAGES, '{"tags": ["a", 2], "screen": {"dpi": 1.5}}'
    )
    fields = {
        "tag": "$.tags[0]:string",
        "dpi": "$.screen.dpi:double",
        "whole": "$.screen.dpi:int",
    }
    assert collect_sorted_rows(messages.device_json_extract(raw_df, fields=fields)) == [
        (0, True, "a", 1.5, None)
    ]


def test_overflowing_totals_rank_by_exact_value(spark):
    max_long = 2**63 - 1
    active_times = [("a", max_long)] * 2 + [("b", max_long)] * 3 + [("c", 5)]
    data = [{"package": package, "activetime": time} for package, time in active_times]
    usage_df = make_df(
        spark, feeds.USAGE_MESSAGES, json.dumps({"userId": 1, "day": "d", "data": data})
    )
    ranking = collect_sorted_rows(
        messages.userlog_top_packages(usage_df), "rank", "package", "active_time"
    )
    assert ranking == [(1, "b", max_long), (2, "a", max_long), (3, "c", 5)]
    assert collect_sorted_rows(messages.userlog_usage(usage_df), "active_time") == [
        (max_long,)
    ]


def test_oversized_basket_is_counted_without_generating_its_pairs(spark):
    oversized_basket = ((1, item, 1, "buy", 0) for item in range(100_000))
    behavior_df = make_df(
        spark,
        feeds.BEHAVIOR,
        *oversized_basket,
        (2, 5, 1, "buy", 0),
        (2, 6, 1, "buy", 9),
    )
    assert collect_sorted_rows(shoppers.items_bought_together(behavior_df)) == [
        (5, 6, 2, 1, 1),
        (6, 5, 2, 1, 1),
    ]
