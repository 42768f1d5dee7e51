"""Test that each streaming job's final output matches its batch result, however input arrives."""

from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest

from eventlens.jobs import (
    ads,
    ingest,
    items,
    logins,
    marketing,
    messages,
    orders,
    payments,
    shoppers,
    traffic,
    weblog,
)
from eventlens.sources import feeds
from eventlens.streaming.options import StreamOptions, StopCondition
from tests.awkward import MAX_OUT_OF_ORDERNESS, EdgeCaseTables
from tests.builders import MIDNIGHT, InputDirectory
from tests.comparison import assert_same_rows

INPUTS = {
    items: [feeds.BEHAVIOR],
    traffic: [feeds.BEHAVIOR],
    shoppers: [feeds.BEHAVIOR],
    ingest: [feeds.BEHAVIOR],
    weblog: [feeds.ACCESS_LOG],
    marketing: [feeds.MARKETING],
    ads: [feeds.AD_CLICKS],
    logins: [feeds.LOGINS],
    orders: [feeds.ORDERS],
    payments: [feeds.ORDERS, feeds.RECEIPTS],
}
JOBS = {
    name: (package, input_feeds)
    for package, input_feeds in INPUTS.items()
    for name in package.__all__
    if f"stream_{name}" in package.__all__
} | {
    "user_profiles": (shoppers, [feeds.BEHAVIOR, feeds.AD_CLICKS, feeds.LOGINS]),
    "userlog_usage": (messages, [feeds.USAGE_MESSAGES]),
    "latest_device_message": (messages, [feeds.DEVICE_MESSAGES]),
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output_dir / "state" / "main" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


class StreamJobHarness:
    """Run a streaming job on edge-case tables delivered through its input directories."""

    def __init__(self, spark, name, folder, midnight):
        package, input_feeds = JOBS[name]
        self.spark = spark
        self.stream = getattr(package, f"stream_{name}")
        self.batch = getattr(package, name)
        self.tables = [EdgeCaseTables(midnight).table(feed) for feed in input_feeds]
        self.inboxes = [InputDirectory(folder / name, feed) for feed in input_feeds]
        self.output = folder / name / "output"

    def run(self, options, select_rows):
        for input_dir, table in zip(self.inboxes, self.tables, strict=True):
            input_dir.deliver_table(select_rows(table))
        sources = (input_dir.source for input_dir in self.inboxes)
        return self.stream(self.spark, *sources, str(self.output), options=options)

    def batch_result(self):
        return self.batch(*map(self.spark.createDataFrame, self.tables))


def check_live(spark, name, folder):
    def run_slice(until, start_frac, end_frac):
        options = StreamOptions(until=until, live=True, wait=MAX_OUT_OF_ORDERNESS)
        return harness.run(
            options,
            lambda rows: rows[int(start_frac * len(rows)) : int(end_frac * len(rows))],
        )

    harness = StreamJobHarness(spark, name, folder, MIDNIGHT)
    assert not run_slice(StopCondition.CAUGHT_UP, 0, 0.4).read().isEmpty()
    delete_last_commit(harness.output)
    run_slice(StopCondition.CAUGHT_UP, 0.4, 0.55)
    assert_same_rows(
        run_slice(StopCondition.END, 0.55, 1).read(), harness.batch_result()
    )


def check_unordered(spark, name, folder):
    harness = StreamJobHarness(spark, name, folder, datetime(1970, 1, 1, tzinfo=UTC))
    harness.run(StreamOptions(until=StopCondition.CAUGHT_UP), lambda rows: rows[1::2])
    result = harness.run(StreamOptions(until=StopCondition.END), lambda rows: rows[::2])
    assert_same_rows(result.read(), harness.batch_result())


@pytest.fixture(scope="module")
def live_runs(side_by_side, tmp_path_factory):
    check = partial(check_live, folder=tmp_path_factory.mktemp("live"))
    return side_by_side(test_a_live_job_that_is_stopped_replayed_and_resumed, check)


@pytest.fixture(scope="module")
def unordered_runs(side_by_side, tmp_path_factory):
    check = partial(check_unordered, folder=tmp_path_factory.mktemp("unordered"))
    return side_by_side(test_a_job_that_gets_half_of_its_rows_a_run_late, check)


@pytest.mark.parametrize("name", JOBS)
def test_a_live_job_that_is_stopped_replayed_and_resumed(live_runs, name):
    live_runs[(name,)].result()


@pytest.mark.parametrize("name", JOBS)
def test_a_job_that_gets_half_of_its_rows_a_run_late(unordered_runs, name):
    unordered_runs[(name,)].result()
