"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from eventlens import cli
from eventlens.sinks.tables import SnapshotTable, Table
from eventlens.sinks.topics import FolderTopic, KafkaTopic
from eventlens.sources import feeds
from eventlens.sources.streams import (
    CsvLineSource,
    ParquetSource,
    SocketSource,
    TextSource,
)
from tests.builders import InputDirectory, collect_sorted_rows


@pytest.fixture(autouse=True)
def existing_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.fixture
def clicks(tmp_path):
    input_dir = InputDirectory(tmp_path, feeds.AD_CLICKS)
    input_dir.deliver(*((7, 30, "north", "port", ts) for ts in (0, 1, 86400)))
    return str(input_dir.folder)


@pytest.mark.parametrize(
    ("text", "source"),
    [
        ("hdfs://name/clicks", ParquetSource("hdfs://name/clicks")),
        ("text:hdfs://name/logs", TextSource("hdfs://name/logs")),
        ("csv-lines:/lines", CsvLineSource("/lines")),
        ("socket://orders.example:5555", SocketSource("orders.example", 5555)),
        ("kafka://a:9092,b:9092/clicks", KafkaTopic("a:9092,b:9092", "clicks")),
        (
            "kafka://a:9092/clicks?earliest&kafka.client.id=a%26b",
            KafkaTopic(
                "a:9092",
                "clicks",
                from_latest=False,
                options={"kafka.client.id": "a&b"},
            ),
        ),
        (
            "topic:/topics/clicks?earliest",
            FolderTopic("/topics", "clicks", from_latest=False),
        ),
    ],
)
def test_parses_sources(text, source):
    assert cli.parse_source(text) == source


def test_parses_durations():
    assert cli.parse_duration("15m") == timedelta(minutes=15)
    assert cli.parse_duration("-500ms") == timedelta(seconds=-0.5)


def test_runs_streaming_job_with_options(spark, clicks, tmp_path):
    output_dir = f"{tmp_path}/out"
    options = "--cap 1 --period none --live --wait 5s --until end"
    cli.main(
        [
            "stream-ad-click-filter",
            "--source",
            clicks,
            "--output",
            output_dir,
            *options.split(),
        ]
    )
    assert collect_sorted_rows(
        Table(spark, f"{output_dir}/kept_clicks").read(), "ts"
    ) == [(0,)]


def test_runs_batch_job_with_list_and_named_table_arguments(spark, clicks, tmp_path):
    output_dir = f"{tmp_path}/audit"
    cli.main(
        [
            "late-event-audit",
            "--streams",
            f"ads={clicks}",
            "--waits",
            "9",
            "--save",
            output_dir,
        ]
    )
    assert (
        collect_sorted_rows(
            SnapshotTable(spark, output_dir).read(), "source", "over_9s"
        )
        == [("ads", 0)] * 2
    )


def test_query_command_prints_results(data_root, capsys):
    cli.main(
        [
            "query",
            "--name",
            "visitor_retention",
            "--data-dir",
            str(data_root / "sf0.001"),
        ]
    )
    assert "cohort_day" in capsys.readouterr().out


def test_invalid_argument_exits_with_usage_error(clicks, capsys):
    with pytest.raises(SystemExit):
        cli.main(["ad-blacklist", "--clicks", clicks, "--period", "daily"])
    assert "not a duration" in capsys.readouterr().err


def test_help_shows_defaults_in_cli_syntax(capsys):
    with pytest.raises(SystemExit):
        cli.main(["tx-match", "--help"])
    assert "default: -5s" in capsys.readouterr().out


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for command in cli.jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([command, "--help"])
        assert f"usage: eventlens {command}" in capsys.readouterr().out
