"""Skew-resistant running aggregates (parallel prefix scans) over each key's ordered rows.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. :func:`scan` splits them into
ordered chunks instead. It aggregates each chunk, scans those partial results to get the aggregate
of the preceding or following chunks, and adds that to each chunk as a seed row. Chunks can then be
processed independently. Any aggregate that can merge its own partial results is supported: ``sum``
numbers rows, ``max`` of a struct finds the previous matching row, and ``min`` the next one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_first, shiftright

from eventlens.functions.times import MINUTE
from eventlens.operators.floods import with_time_chunks

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True, eq=False)
class Order:
    """Non-null sort columns, and chunk expressions (fine to coarse) non-decreasing along them."""

    columns: Sequence[str]
    chunks: Sequence[Column]

    def with_chunks(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Add the chunk columns and return the DataFrame with the new column names."""
        chunks = {f"_chunk_{level}": chunk for level, chunk in enumerate(self.chunks)}
        return df.withColumns(chunks), list(chunks)


@dataclass(frozen=True)
class TimeOrder:
    """Ordering by ``ts``, then the tiebreakers ``ties``, in chunks spanning at most ``width``."""

    ties: Sequence[str]
    width: timedelta

    @property
    def columns(self) -> list[str]:
        return ["ts", *self.ties]

    def with_chunks(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Add the chunk column and return the DataFrame with the new column name."""
        return with_time_chunks(df, keys, self.ties, self.width, "_chunk"), ["_chunk"]


def by_time(*tiebreakers: str, chunk: timedelta = MINUTE) -> TimeOrder:
    """Order by event time. Without ``tiebreakers``, timestamps must be unique per key."""
    return TimeOrder(tiebreakers, chunk)


def by_arrival(*tiebreakers: str) -> Order:
    """Order by ``seq``, then ``tiebreakers``. No group at any level spans more than 2^22 values."""
    return Order(["seq", *tiebreakers], [shiftright("seq", 22), shiftright("seq", 43)])


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the rows preceding or following each row."""

    aggregate: Aggregate
    value: Column
    looks_ahead: bool
    includes_own: bool


def through_current_row(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over all preceding rows and the current row."""
    return RunningAggregate(aggregate, value, looks_ahead=False, includes_own=True)


def over_preceding(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over all preceding rows, excluding the current row."""
    return RunningAggregate(aggregate, value, looks_ahead=False, includes_own=False)


def over_following(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over all following rows, excluding the current row."""
    return RunningAggregate(aggregate, value, looks_ahead=True, includes_own=False)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Order | TimeOrder,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a running aggregate column per keyword, partitioned by ``keys``, sorted by ``order``."""
    chunked, chunk_cols = order.with_chunks(df, keys)
    staged = chunked.withColumns({name: spec.value for name, spec in aggs.items()})
    return _scan_chunks(staged, keys, order.columns, chunk_cols, aggs).drop(*chunk_cols)


def _scan_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk_cols: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    if not chunk_cols:
        return _scan_groups(df, keys, order_by, aggs)
    chunk, *coarser = chunk_cols
    partials = df.groupBy(*keys, *chunk_cols).agg(
        *(spec.aggregate(name).alias(name) for name, spec in aggs.items())
    )
    exclusive = {name: spec._replace(includes_own=False) for name, spec in aggs.items()}
    seeds = _scan_chunks(partials, keys, [chunk], coarser, exclusive).dropna(
        "all", None, list(aggs)
    )
    # Seed rows have null sort columns, so they sort first in either direction.
    seeded = df.unionByName(seeds, allowMissingColumns=True)
    scanned = _scan_groups(seeded, [*keys, chunk], order_by, aggs)
    return scanned.filter(col(order_by[0]).isNotNull())


def _scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_window_expr(name: str, spec: RunningAggregate) -> Column:
        direction = desc_nulls_first if spec.looks_ahead else asc_nulls_first
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        frame_end = Window.currentRow if spec.includes_own else -1
        return spec.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return df.withColumns(
        {name: build_window_expr(name, spec) for name, spec in aggs.items()}
    )
