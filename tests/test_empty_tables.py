"""Test that every query handles empty input tables."""

import pyarrow.parquet as pq
import pytest

from eventlens.cli import queries
from eventlens.sources.feeds import CSV_LINES, FEEDS
from tests.builders import make_arrow_table

QUERIES = queries()


@pytest.fixture(scope="module")
def results(side_by_side, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for feed in (*FEEDS.values(), CSV_LINES):
        pq.write_table(make_arrow_table(feed, []), feed.path(data_dir))

    def run_query(spark, name):
        return QUERIES[name](spark, data_dir).collect()

    return side_by_side(test_no_rows_in_gives_no_rows_out, run_query)


@pytest.mark.parametrize("name", QUERIES)
def test_no_rows_in_gives_no_rows_out(results, name):
    assert results[(name,)].result() == []
