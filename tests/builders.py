"""Helpers for building test input and collecting results. Times are seconds from a UTC midnight."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.feeds import Feed
from eventlens.sources.streams import ParquetSource

MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(feed: Feed, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the feed's schema from rows that include ``seq``."""
    fields = [
        (name, ARROW_TYPES[dtype])
        for name, dtype in ({"seq": "bigint"} | feed.fields).items()
    ]
    return pa.Table.from_pylist(
        [dict(zip(feed.columns, row)) for row in rows], pa.schema(fields)
    )


def make_sequenced_table(
    feed: Feed, rows: Sequence[tuple | str | None], first_seq: int = 0
) -> pa.Table:
    """Build an Arrow table with the feed's schema, assigning ``seq`` to rows in arrival order."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    if "ts" in feed.fields:
        tuples = [(*row[:-1], at(row[-1])) for row in tuples]
    return make_arrow_table(
        feed, [(seq, *row) for seq, row in enumerate(tuples, first_seq)]
    )


def make_df(spark: SparkSession, feed: Feed, *rows: tuple | str | None) -> DataFrame:
    return spark.createDataFrame(make_sequenced_table(feed, rows))


def collect_sorted_rows(df: DataFrame | None, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps converted to seconds."""
    if df is None:
        return []
    records = df.select(*columns or df.columns).toArrow().to_pylist()
    rows = [
        tuple(
            (v - MIDNIGHT).total_seconds() if isinstance(v, datetime) else v
            for v in r.values()
        )
        for r in records
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def corrupt_partition(table: Path, partition: str) -> None:
    """Overwrite a test partition's Parquet files with invalid bytes so that reading them fails."""
    parquet_files = list(table.glob(f"**/{partition}/*.parquet"))
    assert parquet_files
    for file in parquet_files:
        file.write_bytes(b"junk")


class InputDirectory:
    """A source directory to which a test writes a feed's rows, one file at a time."""

    def __init__(self, parent: Path, feed: Feed) -> None:
        self.folder = parent / feed.table
        self.folder.mkdir(parents=True)
        self.source = ParquetSource(str(self.folder))
        self._feed = feed
        self._delivered = 0

    def deliver(self, *rows: tuple | str | None) -> None:
        self.deliver_table(make_sequenced_table(self._feed, rows, self._delivered))

    def deliver_table(self, table: pa.Table) -> None:
        pq.write_table(table, self.folder / f"{uuid.uuid4().hex}.parquet")
        self._delivered += table.num_rows
