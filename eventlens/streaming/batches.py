"""Micro-batch context and carryover state for ``foreachBatch`` handlers."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from eventlens.sinks.console import print_version
from eventlens.sinks.tables import SnapshotTable, Table
from eventlens.streaming.options import StreamOptions
from eventlens.streaming.watermarks import Watermark


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, with its current and previous watermarks.

    ``known_empty`` is true if the rows have been counted and there are none. ``cached`` tracks the
    DataFrames to unpersist when the batch completes.
    """

    id: int
    rows: DataFrame
    options: StreamOptions
    watermark: Watermark = Watermark()
    previous_watermark: Watermark = Watermark()
    known_empty: bool = False
    cached: list[DataFrame] = field(default_factory=list)

    def passed(self, ts: Column | str) -> Column:
        """Return true where the watermark has passed ``ts``."""
        return self.watermark.passed(ts)

    def just_passed(self, ts: Column | str) -> Column:
        """Return true only in the first micro-batch whose watermark has passed ``ts``."""
        return self.watermark.passed(ts) & ~self.previous_watermark.passed(ts)

    def reused(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` for the duration of this batch to avoid recomputation."""
        if not df.is_cached:
            self.cached.append(df.persist())
        return df

    def also_carried(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` for use in both the output and the carryover state.

        Caching is skipped at end of input, when no state is carried over.
        """
        return df if self.watermark.input_ended else self.reused(df)

    def write(self, table: Table, df: DataFrame) -> bool:
        """Write ``df`` to ``table``. Return False if an earlier attempt committed this batch."""
        is_first_attempt = table.write(df, self.id)
        if is_first_attempt and self.options.console:
            print_version(table, self.id, self.options.label)
        return is_first_attempt


BatchHandler = Callable[[MicroBatch], None]
Transform = Callable[[DataFrame], DataFrame]


def make_table_writer(
    table: Table, transform: Transform = lambda df: df
) -> BatchHandler:
    """Return a handler that applies ``transform`` to each micro-batch and writes to ``table``."""

    def write_batch(batch: MicroBatch) -> None:
        if batch.id == 0 or not batch.known_empty:
            batch.write(table, transform(batch.rows))

    return write_batch


class CarryoverState:
    """State carried from one micro-batch to the next, such as open orders.

    State is versioned by batch ID, so a replayed batch starts from the same state as before.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path)

    def received(self, batch: MicroBatch) -> DataFrame | None:
        """Load the previous batch's state, or return None if there is none yet."""
        return self._table.stored(before=batch.id)

    def added_to(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous batch's state, if any."""
        state_df = self.received(batch)
        return df if state_df is None else df.unionByName(state_df)

    def hand_on(self, batch: MicroBatch, df: DataFrame) -> None:
        """Save ``df`` as state for the next batch, unless the input has ended."""
        if not batch.watermark.input_ended:
            self._table.write(df, batch.id)
