"""Tests for wire format parsing. All inputs are synthetic, and many are deliberately malformed."""

import json
from collections import Counter

from eventlens.functions.times import HOUR, format_utc_timestamp
from eventlens.jobs import ingest, items, messages
from eventlens.jobs.messages.queries import userlog_adhoc_sql
from eventlens.sources import feeds
from eventlens.sources.csv_lines import validate_lines, parse_valid_lines
from tests.awkward import EdgeCaseTables
from tests.builders import MIDNIGHT, make_df, collect_sorted_rows

USAGE_SCHEMA = {
    "userId": int,
    "day": str,
    "data": [{"package": str, "activetime": int}],
}


def find_schema_violations(value, schema) -> set[str]:
    if value is None:
        return set()
    if isinstance(schema, dict) and isinstance(value, dict):
        violations = (
            find_schema_violations(value[key], schema[key])
            for key in schema.keys() & value.keys()
        )
        return set().union(
            *violations, ["missing_field"] * bool(schema.keys() - value.keys())
        )
    if isinstance(schema, list) and isinstance(value, list):
        return set().union(
            *(find_schema_violations(element, schema[0]) for element in value)
        )
    is_valid = type(value) is schema and (
        schema is not int or -(2**63) <= value < 2**63
    )
    return set() if is_valid else {"wrong_type"}


def reason(message, schema) -> str | None:
    try:
        document = json.loads(message or "")
    except ValueError:
        return "not_an_object"
    if not isinstance(document, dict):
        return "not_an_object"
    return min(find_schema_violations(document, schema), default=None)


def test_invalid_usage_messages_are_rejected_with_reasons(spark):
    raw_df = spark.createDataFrame(EdgeCaseTables(MIDNIGHT).table(feeds.USAGE_MESSAGES))
    expected = {
        seq: error
        for seq, payload in collect_sorted_rows(raw_df)
        if (error := reason(payload, USAGE_SCHEMA))
    }
    assert len(set(expected.values())) == 3
    assert collect_sorted_rows(
        messages.userlog_rejects(raw_df), "seq", "reason"
    ) == sorted(expected.items())


def test_narrower_schema_accepts_messages_rejected_by_full_schema(spark, tmp_path):
    input_dir = str(EdgeCaseTables(MIDNIGHT).write(tmp_path))
    payloads = dict(
        collect_sorted_rows(feeds.USAGE_MESSAGES.read(spark, input_dir))
    ).values()
    schema = {"day": str, "data": [{"package": str}]}
    expected = Counter(
        (document["day"], entry and entry["package"])
        for document in (
            json.loads(payload) for payload in payloads if not reason(payload, schema)
        )
        for entry in document["data"] or []
    )
    changes = collect_sorted_rows(userlog_adhoc_sql(spark, input_dir))
    assert {(day, package): count for _, day, package, count in changes} == expected


def test_json_keys_with_delimiters_or_different_case_do_not_collide(spark):
    payloads = '{"a": "x", "b": "x"}', '{"a: STRING, b": "x"}', '{"A": "x", "b": "x"}'
    profile_df = messages.device_json_profile(
        make_df(spark, feeds.DEVICE_MESSAGES, *payloads)
    )
    expected_counts = {"$.A": 1, "$.a": 1, "$.a: STRING, b": 1, "$.b": 2}
    assert dict(collect_sorted_rows(profile_df, "path", "messages")) == expected_counts
    raw_df = make_df(spark, feeds.USAGE_MESSAGES, *payloads)
    rejects_df = messages.userlog_rejects(raw_df, schema="a string, b string")
    assert collect_sorted_rows(rejects_df, "seq", "reason") == [
        (1, "missing_field"),
        (2, "missing_field"),
    ]


def test_csv_validation_reports_first_applicable_reason(spark):
    reasons = {
        ("Order", ""): "unknown_feed",
        ("order", " \r"): "blank",
        ("order", "x,pay,1"): "too_few_fields",
        ("order", "x,pay,,"): "bad_id",
        ("order", "1,pay,,-1"): "bad_time",
        ("order", '+1,"pay,,0 ,surplus'): None,
        ("behavior", "1,1,2147483648,pv,0"): "bad_id",
    }
    lines_df = make_df(
        spark, feeds.CSV_LINES, *((feed, "file", line) for feed, line in reasons)
    )
    assert collect_sorted_rows(validate_lines(lines_df), "seq", "reason") == list(
        enumerate(reasons.values())
    )


def test_reports_handle_min_and_max_valid_timestamps(spark):
    rows = (("behavior", "file", f"1,2,3,pv,{ts}") for ts in (0, 253402300799))
    behavior_df = parse_valid_lines(
        make_df(spark, feeds.CSV_LINES, *rows), feeds.BEHAVIOR
    )
    reports = collect_sorted_rows(
        items.hot_items_report(behavior_df, slide=HOUR), "report"
    )
    headings = [report.splitlines()[0] for (report,) in reports]
    assert headings == ["时间，10000-01-01 00:00:00.0", "时间，1970-01-01 01:00:00.0"]


def test_access_log_accepts_only_valid_timestamps(spark, tmp_path):
    valid = {
        "29/02/00:23:59:59": "2000-02-29 23:59:59.0",
        "31/12/99:00:00:00": "2099-12-31 00:00:00.0",
        "10/10/1582:00:00:00": "1582-10-10 00:00:00.0",
        "01/01/0001:00:00:00": "0001-01-01 00:00:00.0",
        "10/03/2024:02:30:00": "2024-03-10 02:30:00.0",
    }
    invalid = [
        "29/02/1900:00:00:00",
        "01/01/024:00:00:00",
        "01/13/24:00:00:00",
        "01/01/24:00:60:00",
    ]
    log_df = make_df(
        spark, feeds.ACCESS_LOG, *(f"ip - - {ts} +0 GET /" for ts in [*valid, *invalid])
    )
    requests_df = ingest.load_access_log(log_df, str(tmp_path))["requests"].read()
    timestamps_df = requests_df.select("seq", format_utc_timestamp("ts").alias("time"))
    assert collect_sorted_rows(timestamps_df) == list(enumerate(valid.values()))
