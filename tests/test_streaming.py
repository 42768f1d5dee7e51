"""Tests for shared streaming behavior: late data, end of input, invalid rows and source types."""

import json
import os
import threading
import time
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from eventlens.functions.times import MINUTE, SECOND
from eventlens.jobs import (
    ads,
    ingest,
    items,
    logins,
    messages,
    orders,
    payments,
    shoppers,
    traffic,
    weblog,
)
from eventlens.sinks.tables import UpsertTable, SnapshotTable, Table
from eventlens.sinks.topics import FolderTopic, KafkaTopic
from eventlens.sources import feeds
from eventlens.sources.streams import (
    CsvLineSource,
    ParquetSource,
    SocketSource,
    Subscription,
    TextSource,
)
from eventlens.streaming.options import StreamOptions, StopCondition
from tests.builders import (
    MIDNIGHT,
    InputDirectory,
    make_df,
    corrupt_partition,
    collect_sorted_rows,
)

LIVE_OPTIONS = StreamOptions(until=StopCondition.CAUGHT_UP, live=True)
CATCH_UP_OPTIONS = StreamOptions(until=StopCondition.CAUGHT_UP)
STRICT_OPTIONS = StreamOptions(strict=True)
NOW = int(MIDNIGHT.timestamp())


@pytest.fixture
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def behavior(tmp_path):
    return InputDirectory(tmp_path, feeds.BEHAVIOR)


def view(ts, user=1, item=1):
    return user, item, 1, "pv", ts


def test_live_job_writes_closed_windows_and_warns_on_late_rows(
    spark, behavior, output, caplog
):
    behavior.deliver(view(0), view(3599), view(3601))
    table = traffic.stream_page_views(
        spark, behavior.source, output, options=LIVE_OPTIONS
    )
    assert collect_sorted_rows(table.read()) == [(3600, 2)]
    behavior.deliver(view(10), view(3600))
    traffic.stream_page_views(
        spark, behavior.source, output, options=StreamOptions(live=True)
    )
    assert collect_sorted_rows(table.read()) == [(3600, 2), (7200, 2)]
    assert "at least 1 late rows" in caplog.text
    with pytest.raises(ValueError, match="started with live=True"):
        traffic.stream_page_views(spark, behavior.source, output)


def test_non_live_job_counts_all_out_of_order_rows(spark, behavior, output):
    pre_epoch_ts = -2 * NOW
    behavior.deliver(view(0), view(90_000))
    table = traffic.stream_page_views(
        spark, behavior.source, output, options=CATCH_UP_OPTIONS
    )
    assert collect_sorted_rows(table.read()) == []
    behavior.deliver(view(5))
    behavior.deliver(view(pre_epoch_ts))
    single_file_options = StreamOptions(files_per_batch=1)
    traffic.stream_page_views(
        spark, behavior.source, output, options=single_file_options
    )
    assert collect_sorted_rows(table.read()) == [
        (pre_epoch_ts + 3600, 1),
        (3600, 2),
        (93_600, 1),
    ]


@pytest.mark.parametrize("options", [StreamOptions(), StreamOptions(files_per_batch=1)])
def test_completed_job_can_rerun_but_rejects_new_input(
    spark, behavior, output, options
):
    behavior.deliver(view(0))
    for _ in range(2):
        table = traffic.stream_page_views(
            spark, behavior.source, output, options=options
        )
    behavior.deliver(view(1))
    with pytest.raises(StreamingQueryException, match="declared complete"):
        traffic.stream_page_views(spark, behavior.source, output, options=options)
    assert collect_sorted_rows(table.read()) == [(3600, 1)]


def test_job_runs_until_stopped(spark, behavior, output):
    options = StreamOptions(
        until=StopCondition.STOPPED, live=True, every=timedelta(milliseconds=200)
    )
    job_thread = threading.Thread(
        target=lambda: traffic.stream_page_views(
            spark, behavior.source, output, options=options
        )
    )
    job_thread.start()
    behavior.deliver(view(0), view(4000))
    table = Table(spark, f"{output}/page_views")
    deadline = time.monotonic() + 120
    while (
        job_thread.is_alive()
        and not collect_sorted_rows(table.stored())
        and time.monotonic() < deadline
    ):
        time.sleep(0.5)
    was_running = job_thread.is_alive()
    for query in spark.streams.active:
        query.stop()
    job_thread.join()
    assert was_running
    assert collect_sorted_rows(table.read()) == [(3600, 1)]


def test_wait_option_requires_live_mode():
    with pytest.raises(ValueError, match="live"):
        StreamOptions(wait=SECOND)


def test_incomplete_rows_are_rejected_with_reason(spark, behavior, output):
    behavior.deliver(view(0), view(None), view(0, item=None), view(0, user=None))
    table = items.stream_hot_items(spark, behavior.source, output, slide=60 * MINUTE)
    assert collect_sorted_rows(table.read()) == [(3600, 1, 1, 2)]
    rejects_df = spark.read.parquet(f"{output}/rejects/behavior")
    assert collect_sorted_rows(rejects_df, "seq", "reason") == [
        (1, "missing_ts"),
        (2, "missing_item_id"),
    ]


def test_strict_mode_fails_on_invalid_row_even_if_filtered_out(spark, behavior, output):
    behavior.deliver(view(0), (1, 1, 1, "buy", None))
    with pytest.raises(
        StreamingQueryException, match="bad behavior row at seq 1: missing_ts"
    ):
        traffic.stream_page_views(
            spark, behavior.source, output, options=STRICT_OPTIONS
        )
    assert Table(spark, f"{output}/page_views").stored() is None


def test_source_can_be_partitioned_by_schema_and_extra_columns(spark, tmp_path, output):
    events_df = make_df(spark, feeds.BEHAVIOR, view(0), (1, 1, 1, "buy", 0)).selectExpr(
        "*", "7 AS shop"
    )
    events_df.write.partitionBy("shop", "behavior").parquet(f"{tmp_path}/events")
    table = traffic.stream_page_views(
        spark, ParquetSource(f"{tmp_path}/events"), output
    )
    assert collect_sorted_rows(table.read()) == [(3600, 1)]


def test_text_source_assigns_sequence_numbers_in_arrival_order(spark, tmp_path, output):
    def write_file_and_run(filename, until, *events):
        lines = (f"7,10.0.0.1,{event_type},{NOW + ts}\r\n" for event_type, ts in events)
        (input_dir / filename).write_text("".join(lines) + "not a login\n")
        source = TextSource(str(input_dir))
        options = StreamOptions(until=until)
        return logins.stream_login_fail_consecutive(
            spark, source, output, options=options
        )

    input_dir = tmp_path / "logins"
    input_dir.mkdir()
    write_file_and_run(
        "b.csv",
        StopCondition.CAUGHT_UP,
        ("fail", 0),
        ("success", 2),
        ("fail", 1),
        ("fail", 100),
    )
    alerts = write_file_and_run(
        "a.csv", StopCondition.END, ("fail", 50), ("success", 51)
    )
    assert collect_sorted_rows(alerts.read(), "first_fail_ts", "last_fail_ts") == [
        (100, 50)
    ]
    rejects_df = spark.read.parquet(f"{output}/rejects/login")
    assert (
        collect_sorted_rows(rejects_df, "line", "reason")
        == [("not a login", "too_few_fields")] * 2
    )


def test_publisher_rerun_sends_each_line_once_and_consumer_starts_from_latest(
    spark, tmp_path
):
    def publish(*lines):
        input_dir.deliver(
            *(("behavior", "file", line) for line in lines), ("login", "file", "other")
        )
        ingest.publish_lines(
            spark, CsvLineSource(str(input_dir.folder)), topic, f"{tmp_path}/sender"
        )

    input_dir = InputDirectory(tmp_path, feeds.CSV_LINES)
    topic = FolderTopic(str(tmp_path), "clicks")
    publish("old")
    ingest.land_messages(spark, topic, f"{tmp_path}/consumer")
    publish(" é\r", "", "twice", "twice", None)
    landed_df = ingest.land_messages(spark, topic, f"{tmp_path}/consumer").read()
    assert collect_sorted_rows(landed_df, "line") == [
        ("",),
        (" é\r",),
        ("twice",),
        ("twice",),
    ]
    assert landed_df.select("seq").distinct().count() == 4
    assert (
        collect_sorted_rows(topic.read(spark), "topic", "key") == [("clicks", None)] * 5
    )


def test_job_reads_topic_and_writes_reports_to_console_and_files(
    spark, tmp_path, output, capsys
):
    topic = FolderTopic(str(tmp_path), "clicks", from_latest=False)
    records = [(None, f"1,{item},1,pv,{NOW}") for item in (5, 6, 6)]
    topic.publish(spark.createDataFrame(records, "key string, value string"), "shop", 0)
    options = StreamOptions(console=True, label="hot")
    items.stream_hot_items_report(
        spark, topic, output, slide=60 * MINUTE, options=options
    )
    ranking_text = "No1: 商品ID=6 浏览量=2\nNo2: 商品ID=5 浏览量=1"
    expected_report = f"时间，2024-03-01 01:00:00.0\n{ranking_text}\n{'=' * 36}\n"
    stdout = capsys.readouterr().out
    assert stdout.startswith("hot> ") and stdout.endswith(expected_report)
    report_files = (tmp_path / "output" / "report_text").glob("*/*.txt")
    assert "".join(path.read_text("utf-8") for path in report_files) == expected_report


def test_kafka_options_and_decoding(spark):
    topic = KafkaTopic("broker.example:9092", "clicks")
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
    }
    records_df = spark.createDataFrame(
        [(3, "é".encode()), (0, None)], "partition int, value binary"
    )
    assert collect_sorted_rows(topic.decode(records_df), "origin", "text") == [
        (0, None),
        (3, "é"),
    ]


def test_socket_source_returns_raw_text_and_connects_lazily(spark, output):
    lines_df = SocketSource("orders.example", 5555).stream(
        Subscription(spark, feeds.ORDERS, output)
    )
    assert lines_df.isStreaming and lines_df.columns == ["origin", "text"]


def test_url_ranking_is_updated_only_within_allowed_lateness(spark, tmp_path, output):
    def run_and_get_first_ranking(*requests):
        input_dir.deliver(
            *(f"ip - - 01/03/2024:00:{mm_ss} +0 GET {url}" for mm_ss, url in requests)
        )
        table = weblog.stream_hot_urls(
            spark,
            input_dir.source,
            output,
            size=10 * SECOND,
            report=True,
            options=LIVE_OPTIONS,
        )
        return [row[1:] for row in collect_sorted_rows(table.read()) if row[0] == 5]

    input_dir = InputDirectory(tmp_path, feeds.ACCESS_LOG)
    assert run_and_get_first_ranking(("00:01", "/a"), ("00:30", "/x")) == [(1, "/a", 1)]
    updated_ranking = [(1, "/b", 2), (2, "/a", 1)]
    assert (
        run_and_get_first_ranking(("00:02", "/b"), ("00:03", "/b"), ("01:07", "/x"))
        == updated_ranking
    )
    assert run_and_get_first_ranking(("00:04", "/c")) == updated_ranking
    reports = dict(
        collect_sorted_rows(
            UpsertTable(spark, f"{output}/reports", ["window_end"]).read()
        )
    )
    assert reports[5].splitlines()[1:3] == [
        "NO1: URL=/b 访问量=2",
        "NO2: URL=/a 访问量=1",
    ]


@pytest.mark.parametrize(("slide", "untouched"), [(5, {5, 10}), (4, {4, 8, 12})])
def test_late_request_does_not_rewrite_earlier_url_rankings(
    spark, tmp_path, output, slide, untouched
):
    def run_and_count_writes(*requests):
        input_dir.deliver(
            *(
                f"ip - - 01/03/2024:00:00:{second:02} +0 GET {url}"
                for second, url in requests
            )
        )
        weblog.stream_hot_urls(
            spark, input_dir.source, output, options=LIVE_OPTIONS, **window_kwargs
        )
        rows_per_version = (
            collect_sorted_rows(table.read_version(version))
            for version in table.versions()
        )
        return Counter(
            window_end
            for rows in rows_per_version
            for window_end, rank, *_ in rows
            if rank == 1
        )

    input_dir = InputDirectory(tmp_path, feeds.ACCESS_LOG)
    table = UpsertTable(spark, f"{output}/hot_urls", ["window_end"])
    window_kwargs = {"size": 10 * SECOND, "slide": slide * SECOND}
    assert set(run_and_count_writes((3, "/a"), (12, "/a"), (30, "/x")).values()) == {1}
    write_counts = run_and_count_writes((13, "/b"), (13, "/b"), (55, "/x"))
    assert {write_counts[window_end] for window_end in untouched} == {
        1
    } and write_counts[20] == 2
    expected = collect_sorted_rows(
        weblog.hot_urls(spark.read.parquet(str(input_dir.folder)), **window_kwargs)
    )
    assert collect_sorted_rows(table.read()) == [row for row in expected if row[0] < 54]


def test_resumed_visitor_filter_keeps_initial_shard_count(spark, behavior, output):
    for users, num_shards in [(range(20), 3), (range(30), 50)]:
        behavior.deliver(*((user, 1, 1, "pv", 0) for user in users))
        table = traffic.stream_new_visitors(
            spark, behavior.source, output, shards=num_shards, options=CATCH_UP_OPTIONS
        )
    assert collect_sorted_rows(table.read(), "user_id") == [
        (user,) for user in range(30)
    ]


def test_order_status_is_emitted_once_after_deadline(spark, tmp_path, output):
    def run_and_get_statuses(*events):
        input_dir.deliver(
            *((order, event_type, "", ts) for order, event_type, ts in events)
        )
        table = orders.stream_order_deadline_check(
            spark, input_dir.source, output, options=LIVE_OPTIONS
        )
        return collect_sorted_rows(table.stored(), "order_id", "paid")

    input_dir = InputDirectory(tmp_path, feeds.ORDERS)
    assert (
        run_and_get_statuses((1, "create", 0), (1, "pay", 5), (2, "create", 800)) == []
    )
    assert run_and_get_statuses((2, "create", -5000), (1, "create", 1000)) == [
        (1, True)
    ]
    assert run_and_get_statuses((3, "create", 9000)) == [(1, True), (2, False)]


def test_unpaid_order_is_routed_to_timeout_side_output(spark, tmp_path, output):
    input_dir = InputDirectory(tmp_path, feeds.ORDERS)
    input_dir.deliver((1, "create", "", 0), (2, "create", "", 2), (2, "pay", "t", 9))
    input_dir.deliver((3, "pay", "", 901))
    table = orders.stream_order_timeout(
        spark, input_dir.source, output, options=LIVE_OPTIONS
    )
    assert collect_sorted_rows(table.read_output("timeouts"), "order_id") == [(1,)]
    assert collect_sorted_rows(table.read_output("paid"), "order_id", "pay_ts") == [
        (2, 9)
    ]


def test_payments_and_receipts_without_tx_id_are_rejected(spark, tmp_path, output):
    orders_dir = InputDirectory(tmp_path, feeds.ORDERS)
    receipts_dir = InputDirectory(tmp_path, feeds.RECEIPTS)
    orders_dir.deliver(
        (1, "create", "", 0), (1, "pay", " ", 1), (None, "refund", "t", 2)
    )
    receipts_dir.deliver((None, "card", 2), ("u", None, 2))
    table = payments.stream_tx_reconcile(
        spark, orders_dir.source, receipts_dir.source, output
    )
    assert collect_sorted_rows(table.read_output("unmatched_pay"), "tx_id") == [("t",)]
    assert collect_sorted_rows(table.read_output("unmatched_receipt"), "tx_id") == [
        ("u",)
    ]
    for feed, seq in (("order", 1), ("receipt", 0)):
        rejects_df = spark.read.parquet(f"{output}/rejects/{feed}")
        assert collect_sorted_rows(rejects_df, "seq", "reason") == [
            (seq, "missing_tx_id")
        ]


def test_ad_clicks_by_province_writes_counts_and_blacklist(spark, tmp_path, output):
    input_dir = InputDirectory(tmp_path, feeds.AD_CLICKS)
    input_dir.deliver(*((7, 30, "north", "port", ts) for ts in (4, 3, 2, 1)))
    counts = ads.stream_ad_clicks_by_province(
        spark, input_dir.source, output, cap=2, size=10 * SECOND
    )
    assert collect_sorted_rows(counts.read()) == [(5, "north", 2), (10, "north", 2)]
    blacklist_df = Table(spark, f"{output}/blacklist").read()
    assert collect_sorted_rows(blacklist_df, "ts", "msg") == [
        (3, "Click Over 2 times today.")
    ]


def test_bitmap_count_is_emitted_before_window_closes(spark, behavior, output):
    for users, expected_count in (([1, 2], 2), ([2, 3], 3)):
        behavior.deliver(*(view(0, user) for user in users))
        table = traffic.stream_unique_visitors_bitmap(
            spark, behavior.source, output, options=LIVE_OPTIONS
        )
        assert collect_sorted_rows(table.read()) == [(3600, expected_count)]


@pytest.mark.parametrize("options", [LIVE_OPTIONS, CATCH_UP_OPTIONS])
def test_new_visitors_are_deduplicated_across_restarts(
    spark, behavior, output, options
):
    behavior.deliver(view(0, 1), view(1, 1), view(2, 2**63 - 1))
    traffic.stream_new_visitors(spark, behavior.source, output, options=options)
    behavior.deliver(view(3, 1), view(4, -3), view(4000, 1))
    table = traffic.stream_new_visitors(spark, behavior.source, output, options=options)
    assert collect_sorted_rows(table.read()) == [
        (3600, -3),
        (3600, 1),
        (3600, 2**63 - 1),
        (7200, 1),
    ]


def test_continuous_sql_retracts_updated_rows_and_ignores_replays(
    spark, tmp_path, output
):
    input_dir = InputDirectory(tmp_path, feeds.USAGE_MESSAGES)
    query_kwargs = {
        "sql": "SELECT shop, sum(price) AS total FROM sales GROUP BY shop",
        "schema": "shop string, price double",
        "table": "sales",
        "keys": ["shop"],
    }
    input_dir.deliver(
        '{"shop": null, "price": 1}', '{"shop": "b", "price": 2}', '{"shop": "b"}'
    )
    messages.stream_json_sql(spark, input_dir.source, output, **query_kwargs)
    input_dir.deliver_table(spark.read.parquet(str(input_dir.folder)).toArrow())
    input_dir.deliver('{"shop": null, "price": 0.5}')
    changelog = messages.stream_json_sql(
        spark, input_dir.source, output, **query_kwargs
    )
    assert collect_sorted_rows(changelog.read_version(1)) == [
        (False, None, 1.0),
        (True, None, 1.5),
    ]
    current_table = UpsertTable(spark, f"{output}/current", ["shop"])
    assert collect_sorted_rows(current_table.read()) == [(None, 1.5), ("b", 2.0)]


def test_order_monitor_labels_timeout_and_reconciliation_results(
    spark, tmp_path, output
):
    def make_text_source(filename, *lines):
        (tmp_path / filename).write_text(
            "".join(f"{text},{NOW + ts}\n" for text, ts in lines)
        )
        return TextSource(str(tmp_path / filename))

    sources = (
        make_text_source(
            "orders", ("1,create,", 0), ("2,create,", 0), ("1,pay,a", 9), ("3,pay,b", 9)
        ),
        make_text_source("receipts", ("a,card", 14), ("c,card", 14)),
    )
    options = StreamOptions(live=True, files_per_batch=1)
    table = payments.stream_order_monitor(spark, *sources, output, options=options)
    assert [
        (label, json.loads(line).get("order_id"))
        for label, line in collect_sorted_rows(table.read())
    ] == [
        ("matched", 1),
        ("payed", 1),
        ("timeout", 2),
        ("unmatchedPays", 3),
        ("unmatchedReceipts", None),
    ]


def test_order_monitor_prints_each_result_once_with_label(
    spark, tmp_path, output, capsys
):
    orders_dir = InputDirectory(tmp_path, feeds.ORDERS)
    receipts_dir = InputDirectory(tmp_path, feeds.RECEIPTS)
    orders_dir.deliver(*((order, "create", "", 0) for order in range(350)))
    orders_dir.deliver(*((order, "pay", f"t{order}", 9) for order in range(200)))
    receipts_dir.deliver(*((f"t{order}", "card", 9) for order in range(80, 210)))
    options = StreamOptions(console=True)
    payments.stream_order_monitor(
        spark, orders_dir.source, receipts_dir.source, output, options=options
    )
    lines = capsys.readouterr().out.splitlines()
    assert len(set(lines)) == len(lines)
    assert Counter(line.partition("> ")[0] for line in lines) == Counter(
        payed=200, timeout=150, matched=120, unmatchedPays=80, unmatchedReceipts=10
    )


def test_run_without_input_does_not_mark_job_complete(spark, behavior, output):
    assert (
        collect_sorted_rows(
            traffic.stream_page_views(spark, behavior.source, output).read()
        )
        == []
    )
    behavior.deliver(view(0))
    behavior.deliver(view(1))
    single_file_options = StreamOptions(
        until=StopCondition.CAUGHT_UP, files_per_batch=1
    )
    traffic.stream_page_views(
        spark, behavior.source, output, options=single_file_options
    )
    assert collect_sorted_rows(
        traffic.stream_page_views(spark, behavior.source, output).read()
    ) == [(3600, 2)]


def test_interrupted_backlog_resumes_from_last_batch(spark, behavior, output):
    behavior.deliver(view(0))
    (first_file,) = behavior.folder.iterdir()
    os.utime(first_file, (NOW, NOW))
    behavior.deliver(view(None))
    with pytest.raises(StreamingQueryException, match="missing_ts"):
        options = StreamOptions(strict=True, files_per_batch=1)
        traffic.stream_page_views(spark, behavior.source, output, options=options)
    # Truncate the processed file so that a job restarting from scratch would miss its page view.
    pq.write_table(pq.read_table(first_file).slice(0, 0), first_file)
    behavior.deliver(view(1))
    assert collect_sorted_rows(
        traffic.stream_page_views(spark, behavior.source, output).read()
    ) == [(3600, 2)]


def test_live_job_quarantines_logins_out_of_order_across_batches(
    spark, tmp_path, output, caplog
):
    input_dir = InputDirectory(tmp_path, feeds.LOGINS)
    failures = make_df(
        spark, feeds.LOGINS, *((7, "ip", "fail", ts) for ts in (0, 1, 2))
    ).toArrow()
    for row_indices in ([1], [0, 2]):
        input_dir.deliver_table(failures.take(row_indices))
        alerts = logins.stream_login_fail_consecutive(
            spark, input_dir.source, output, options=LIVE_OPTIONS
        )
    assert collect_sorted_rows(alerts.read(), "last_seq") == [(2,)]
    assert collect_sorted_rows(
        Table(spark, f"{output}/out_of_order").read(), "seq"
    ) == [(0,)]
    assert "from before seq 1" in caplog.text


def test_filtered_out_rows_still_advance_watermark(spark, tmp_path, behavior, output):
    orders_dir = InputDirectory(tmp_path, feeds.ORDERS)
    orders_dir.deliver((1, "create", "", 0), (2, "modify", "", 6000))
    table = orders.stream_order_timeout(
        spark, orders_dir.source, f"{output}/orders", options=LIVE_OPTIONS
    )
    assert collect_sorted_rows(table.read(), "order_id", "result_msg") == [
        (1, "timeout")
    ]
    behavior.deliver((1, 1, 1, "cart", 0), view(20_000))
    table = shoppers.stream_cart_abandonment(
        spark, behavior.source, output, options=LIVE_OPTIONS
    )
    assert collect_sorted_rows(table.read(), "status") == [("abandoned",)]


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT shop, sum(price) AS total FROM sales GROUP BY shop HAVING total < 10",
        "SELECT count(*) AS sold FROM sales",
        "SELECT shop, count(DISTINCT price) AS prices FROM sales GROUP BY shop",
        "SELECT shop, price FROM sales ORDER BY price DESC LIMIT 2",
    ],
)
def test_continuous_sql_matches_batch_query(spark, tmp_path, output, sql):
    input_dir = InputDirectory(tmp_path, feeds.USAGE_MESSAGES)
    query_kwargs = {"sql": sql, "schema": "shop string, price bigint", "table": "sales"}
    keys = ["shop"] if "GROUP BY" in sql else []
    for sales in ([("a", 1), ("b", 2)], [("a", 100)]):
        input_dir.deliver(
            *(json.dumps({"shop": shop, "price": price}) for shop, price in sales)
        )
        changelog = messages.stream_json_sql(
            spark, input_dir.source, output, keys=keys, **query_kwargs
        )
        expected = collect_sorted_rows(
            messages.json_sql(spark.read.parquet(str(input_dir.folder)), **query_kwargs)
        )
        assert (
            collect_sorted_rows(SnapshotTable(spark, f"{output}/current").read())
            == expected
        )
    net_counts = Counter()
    for is_insert, *row in collect_sorted_rows(changelog.read()):
        net_counts[tuple(row)] += 1 if is_insert else -1
    assert net_counts == Counter(expected)


def test_duplicate_json_keys_are_valid_and_replayed_rejects_are_deduplicated(
    spark, tmp_path, output
):
    input_dir = InputDirectory(tmp_path, feeds.USAGE_MESSAGES)
    input_dir.deliver(
        '{"x": 1, "x": 1, "userId": 7, "day": "a", "day": "b", "data": null}', "{"
    )
    input_dir.deliver_table(spark.read.parquet(str(input_dir.folder)).toArrow())
    changelog = messages.stream_json_sql(spark, input_dir.source, output)
    assert collect_sorted_rows(changelog.read(), "userId", "day") == [(7, "b")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/rejects/userlog"), "seq"
    ) == [(1,)]
    assert not Table(spark, f"{output}/messages").versions()


def test_consumer_reads_new_batch_with_older_file_mtimes(spark, tmp_path, output):
    def publish(text, batch_id):
        message_df = spark.createDataFrame([(None, text)], "key string, value string")
        topic.publish(message_df, "shop", batch_id)

    topic = FolderTopic(str(tmp_path), "clicks")
    publish("old", 0)
    ingest.land_messages(spark, topic, output)
    publish("new", 1)
    for path in tmp_path.glob("clicks/*/version=1/*.parquet"):
        os.utime(path, (NOW, NOW))
    assert collect_sorted_rows(
        ingest.land_messages(spark, topic, output).read(), "line"
    ) == [("new",)]


def test_live_window_size_need_not_be_multiple_of_slide(spark, behavior, output):
    behavior.deliver(view(1), view(3))
    window_kwargs = {"size": 10 * SECOND, "slide": 4 * SECOND}
    options = StreamOptions(live=True)
    table = items.stream_hot_items(
        spark, behavior.source, output, options=options, **window_kwargs
    )
    assert collect_sorted_rows(table.read(), "window_end", "cnt") == [
        (4, 2),
        (8, 2),
        (12, 1),
    ]


def test_settlement_applies_late_rows_and_reads_only_nearby_hour_partitions(
    spark, tmp_path, output
):
    orders_dir = InputDirectory(tmp_path, feeds.ORDERS)
    receipts_dir = InputDirectory(tmp_path, feeds.RECEIPTS)

    def run_and_get_statuses():
        sources = orders_dir.source, receipts_dir.source
        table = payments.stream_order_settlement(
            spark, *sources, output, options=CATCH_UP_OPTIONS
        )
        return collect_sorted_rows(table.read(), "order_id", "pay_ts", "status")

    orders_dir.deliver(
        *[(1, "create", "", 0), (1, "pay", "a", 1)],
        *[(2, "create", "", 10_790), (2, "pay", "b", 10_799)],
        *[(3, "create", "", 20_000), (3, "pay", "c", 30_000)],
    )
    receipts_dir.deliver(("a", "card", 2), ("d", "card", 20_003))
    assert run_and_get_statuses() == [
        (1, 1, "settled"),
        (2, 10_799, "unconfirmed"),
        (3, 30_000, "paid_late"),
    ]

    corrupt_partition(tmp_path, f"hour={NOW // 3600}")
    orders_dir.deliver((3, "pay", "d", 20_001))
    receipts_dir.deliver(("b", "card", 10_804))
    all_settled = [(1, 1, "settled"), (2, 10_799, "settled"), (3, 20_001, "settled")]
    assert run_and_get_statuses() == all_settled
    # A receipt must not reinstate a payment that is no longer the order's earliest.
    receipts_dir.deliver(("c", "card", 30_000))
    assert run_and_get_statuses() == all_settled


def usage_message(user):
    usage = [{"package": "example.app", "activetime": 60}]
    return json.dumps({"userId": user, "day": "2024-03-01", "data": usage})


def device_message(number):
    return json.dumps({"device": {"tid": f"t{number}"}})


def view_line(user):
    return f"{user},1,1,pv,{NOW + 3600 * user}"


@pytest.mark.parametrize(
    ("job", "message", "column", "expected"),
    [
        (traffic.stream_page_views, view_line, "window_end", [10_800, 14_400]),
        (messages.stream_json_sql, usage_message, "userId", [2, 3]),
        (messages.stream_latest_device_message, device_message, "tid", ["t2", "t3"]),
    ],
)
def test_topic_job_starts_from_latest_and_reads_all_subsequent_messages(
    spark, tmp_path, output, job, message, column, expected
):
    topic = FolderTopic(str(tmp_path), "traffic")
    for number, options in enumerate(
        [CATCH_UP_OPTIONS, CATCH_UP_OPTIONS, StreamOptions()], 1
    ):
        message_df = spark.createDataFrame(
            [(None, message(number))], "key string, value string"
        )
        topic.publish(message_df, "shop", number)
        table = job(spark, topic, output, options=options)
    assert collect_sorted_rows(table.read(), column) == [(value,) for value in expected]


@pytest.mark.parametrize("name", ["drop_resent_events", "unique_visitors_bitmap"])
def test_backlog_is_split_into_batches_that_fit_state_partitions(
    spark, behavior, output, monkeypatch, name
):
    for first_user in (0, 50, 100):
        behavior.deliver(
            *((user, 1, 1, "pv", 0) for user in range(first_user, first_user + 100))
        )
    file_size = max(file.stat().st_size for file in behavior.folder.iterdir())
    monkeypatch.setattr("eventlens.streaming.job.BYTES_PER_TASK", file_size * 3 // 4)
    package = ingest if name == "drop_resent_events" else traffic
    table = getattr(package, f"stream_{name}")(spark, behavior.source, output)
    assert table.versions() == [0, 1, 2]
    expected_df = getattr(package, name)(spark.read.parquet(str(behavior.folder)))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(expected_df)


def test_oversized_file_increases_state_partition_count(
    spark, behavior, output, monkeypatch
):
    events = [(user, None, 1, "pv", 0) for user in range(100)]
    behavior.deliver(*events[:-1])
    (file,) = behavior.folder.iterdir()
    monkeypatch.setattr(
        "eventlens.streaming.job.BYTES_PER_TASK", file.stat().st_size // 5
    )
    ingest.stream_drop_resent_events(
        spark, behavior.source, output, options=CATCH_UP_OPTIONS
    )
    assert (
        sum(name.isdigit() for name in os.listdir(f"{output}/state/main/state/0")) == 5
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    behavior.deliver(*events)
    table = ingest.stream_drop_resent_events(spark, behavior.source, output)
    assert collect_sorted_rows(table.read()) == events
