"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventlens.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session with a half-hour UTC offset to catch time zone dependencies."""
    session = build_session(
        "eventlens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that holds the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable]:
    """Run ``check(session, **params)`` concurrently for the selected cases of a parametrized test.

    Jobs on tiny inputs are mostly idle, so running a few at a time is several times faster. Each
    case then waits for its own future, which is keyed by its parameter values.
    """

    def submit_cases(test: Callable, check: Callable) -> dict[tuple, Future]:
        selected = (item for item in request.session.items if item.function is test)
        cases = [item.callspec.params for item in selected]
        return {
            tuple(case.values()): pool.submit(check, make_session(), **case)
            for case in cases
        }

    def make_session() -> SparkSession:
        isolated_session = spark.newSession()
        isolated_session.conf.set("spark.sql.shuffle.partitions", "2")
        return isolated_session

    pool = ThreadPoolExecutor(max_workers=5)
    yield submit_cases
    pool.shutdown(cancel_futures=True)
