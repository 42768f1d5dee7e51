"""Idempotency tests: rerunning a batch job that writes tables must not duplicate or lose data."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from eventlens.jobs import ingest, logins, traffic, weblog
from eventlens.sinks.tables import UpsertTable, SnapshotTable, Table
from eventlens.sources import feeds
from eventlens.sources.csv_lines import parse_lines
from tests.builders import MIDNIGHT, make_df, corrupt_partition, collect_sorted_rows

NOW = int(MIDNIGHT.timestamp())


def create_behavior_lines_df(spark, **files):
    rows = (("behavior", name, line) for name, lines in files.items() for line in lines)
    return make_df(spark, feeds.CSV_LINES, *rows)


def make_page_view_line(user_id, ts=0):
    return f"{user_id},1,1,pv,{NOW + ts}"


def test_load_csv_feeds_is_idempotent(spark, tmp_path):
    lines_df = make_df(
        spark,
        feeds.CSV_LINES,
        ("order", "f", f"9,create,,{NOW}"),
        ("login", "f", "1,2"),
    )
    for _ in range(2):
        tables = ingest.load_csv_feeds(lines_df, str(tmp_path))
    assert collect_sorted_rows(tables["order"].read()) == [(0, 9, "create", "", 0)]
    assert collect_sorted_rows(tables["quarantine"].read(), "line", "reason") == [
        ("1,2", "too_few_fields")
    ]


def test_rejected_file_writes_no_rows_and_loads_once_fixed(spark, tmp_path):
    initial_df = create_behavior_lines_df(
        spark,
        good=[make_page_view_line(1)],
        bad=[make_page_view_line(2), "x"],
        worse=[None],
    )
    tables = ingest.load_csv_files_strictly(initial_df, str(tmp_path))
    assert collect_sorted_rows(tables["behavior"].read(), "user_id") == [(1,)]
    fixed_df = create_behavior_lines_df(
        spark,
        good=[make_page_view_line(1)],
        bad=[make_page_view_line(2), make_page_view_line(3)],
    )
    ingest.load_csv_files_strictly(fixed_df, str(tmp_path))
    assert collect_sorted_rows(tables["behavior"].read(), "user_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(tables["manifest"].read()) == [
        ("bad", 2, 0, None, "loaded", 2),
        ("good", 1, 0, None, "loaded", 1),
        ("worse", 1, 1, 1, "refused", 0),
    ]


def test_late_file_updates_only_affected_hours_and_processed_files_are_skipped(
    spark, tmp_path
):
    early_files = {
        "early": [make_page_view_line(1), make_page_view_line(1, 3600), "junk"]
    }
    all_files_df = create_behavior_lines_df(
        spark, **early_files, late=[make_page_view_line(1), make_page_view_line(2)]
    )
    for batch_df in (
        create_behavior_lines_df(spark, **early_files),
        all_files_df,
        all_files_df,
    ):
        hourly_table = traffic.merge_behavior_files(batch_df, str(tmp_path))
    assert collect_sorted_rows(hourly_table.read()) == [(3600, 3, 2), (7200, 1, 1)]
    assert collect_sorted_rows(
        hourly_table.read_version(hourly_table.versions()[-1])
    ) == [(3600, 3, 2)]
    assert collect_sorted_rows(
        Table(spark, str(tmp_path), part="rejects").read(), "line"
    ) == [("junk",)]


def test_late_file_does_not_read_visitor_partitions_of_other_days(spark, tmp_path):
    early_df = create_behavior_lines_df(
        spark, early=[make_page_view_line(1, -1), make_page_view_line(1)]
    )
    traffic.merge_behavior_files(early_df, str(tmp_path))
    corrupt_partition(tmp_path, "day=2024-02-29")
    late_df = create_behavior_lines_df(
        spark, late=[make_page_view_line(1), make_page_view_line(2)]
    )
    hourly_table = traffic.merge_behavior_files(late_df, str(tmp_path))
    assert collect_sorted_rows(hourly_table.read()) == [(0, 1, 1), (3600, 3, 2)]


def test_log_timestamps_are_parsed_in_given_time_zone(spark, tmp_path):
    log_df = make_df(
        spark, feeds.ACCESS_LOG, "ip u - 01/03/24:08:00:07 +0000 GET /", "cut short"
    )
    for _ in range(2):
        tables = ingest.load_access_log(log_df, str(tmp_path), zone="Asia/Shanghai")
    assert collect_sorted_rows(tables["requests"].read()) == [
        (0, "ip", "u", 7, "GET", "/")
    ]
    assert collect_sorted_rows(tables["quarantine"].read()) == [
        (1, "cut short", "too_short")
    ]


def test_csv_export_round_trips_valid_events(spark, tmp_path):
    valid_rows = [(-1, 2, 3, "看", 4), (1, 2, 3, "", 5)]
    behavior_df = make_df(
        spark, feeds.BEHAVIOR, *valid_rows, (1, 2, 3, "a,b", 4), (1, None, 3, "pv", 4)
    )
    for _ in range(2):
        ingest.export_behavior_csv(behavior_df, str(tmp_path))
    lines_df = SnapshotTable(
        spark, str(tmp_path), part="lines", file_format="text"
    ).read()
    parsed_df = parse_lines(lines_df.select(col("value").alias("line")), feeds.BEHAVIOR)
    assert collect_sorted_rows(parsed_df, *feeds.BEHAVIOR.fields) == valid_rows
    rejects_df = SnapshotTable(spark, str(tmp_path), part="rejects").read()
    assert collect_sorted_rows(rejects_df, "seq", "reason") == [
        (2, "separator_in_text"),
        (3, "missing_item_id"),
    ]


def test_stale_revision_does_not_overwrite_newer_count(spark, tmp_path):
    lines = [f"ip - - 01/03/24:00:00:{s:02} +0 GET /a" for s in (1, 6, 2, 3)]
    for num_lines in (4, 3):
        log_df = make_df(spark, feeds.ACCESS_LOG, *lines[:num_lines])
        weblog.save_url_count_revisions(log_df, str(tmp_path))
    counts_table = UpsertTable(
        spark, f"{tmp_path}/revised_counts", ["window_end", "url"]
    )
    assert collect_sorted_rows(counts_table.read(), "window_end", "seq", "cnt") == [
        (5, 3, 3)
    ]


def test_rerunning_a_day_overwrites_only_that_partition(spark, tmp_path):
    def run_job(*times, day=None):
        failures_df = make_df(
            spark, feeds.LOGINS, *((7, "ip", "fail", ts) for ts in times)
        )
        empty_dfs = make_df(spark, feeds.AD_CLICKS), make_df(spark, feeds.BEHAVIOR)
        table = logins.save_user_risk_daily(
            failures_df, *empty_dfs, str(tmp_path), day=day
        )
        return collect_sorted_rows(table.read(), "day", "login_alerts")

    yesterday = date(2024, 2, 29)
    today = date(2024, 3, 1)
    assert run_job(-2, -1, 0, 1) == [(yesterday, 1), (today, 2)]
    assert run_job(-1, 0, day=today) == [(yesterday, 1), (today, 1)]
    assert run_job(0, day=today) == [(yesterday, 1)]
    assert len(list(tmp_path.glob(f"watch_list/*/day={yesterday}"))) == 1
    assert run_job(0, 1) == [(today, 1)]


def test_running_counts_quarantine_incomplete_rows_or_fail_in_strict_mode(
    spark, tmp_path
):
    behavior_df = make_df(
        spark, feeds.BEHAVIOR, (1, 1, 1, "pv", 0), (None, 1, 1, "pv", 0)
    )
    assert (
        traffic.save_running_unique_visitors(behavior_df, str(tmp_path)).read().count()
        == 1
    )
    rejects_df = SnapshotTable(spark, f"{tmp_path}/rejects/behavior").read()
    assert collect_sorted_rows(rejects_df, "reason") == [("missing_user_id",)]
    with pytest.raises(PySparkException, match="missing_user_id"):
        traffic.save_running_unique_visitors(behavior_df, str(tmp_path), strict=True)
