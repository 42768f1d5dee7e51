"""Shared setup for all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import DataStreamWriter

from eventlens.functions.times import format_interval
from eventlens.operators.windows import EVENT_CLOCK
from eventlens.plans.settings import (
    get_shuffle_partitions,
    using_settings,
    get_unset_defaults,
)
from eventlens.sinks import files
from eventlens.sinks.tables import Table
from eventlens.sources.csv_lines import parse_lines
from eventlens.sources.events import all_not_null, missing_field, fail_on_invalid_rows
from eventlens.sources.feeds import AT_LEAST_ONCE_FEEDS, Feed
from eventlens.sources.streams import Source, Subscription
from eventlens.streaming.batches import (
    CarryoverState,
    MicroBatch,
    BatchHandler,
    Transform,
)
from eventlens.streaming.landing import land
from eventlens.streaming.options import StreamOptions, StopCondition
from eventlens.streaming.queries import run_queries, stream_defaults
from eventlens.streaming.watermarks import (
    END_OF_INPUT,
    Watermark,
    mark_end_of_input,
    has_input_ended,
    with_watermark,
)

NO_DELAY = timedelta(0)
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Target input size per shuffle task in a batch handler, in rows or in bytes on disk.
ROWS_PER_TASK = 1_000_000
BYTES_PER_TASK = 8 * 2**20


class StreamJob:
    """Manages a job's streaming queries. Results, rejects and checkpoints go under ``output``.

    Rerunning a job with the same ``output`` resumes it from its checkpoints.

    A streaming aggregation holds all keys of a micro-batch in memory, in a fixed number of tasks. A
    ``paced`` job is therefore rate-limited: it processes a backlog in micro-batches sized to fit
    its state partitions. Use this for high-cardinality jobs whose result does not depend on
    micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        options: StreamOptions,
        *,
        paced: bool = False,
    ) -> None:
        self.spark = spark
        self.output = output.rstrip("/")
        self.options = options
        self._paced = paced
        self._input_paths: list[str] = []
        self._landings: list[DataStreamWriter] = []
        self._queries: list[DataStreamWriter] = []
        self._sound_rows: list[DataFrame] = []

    def open(self, source: Source, feed: Feed) -> DataFrame:
        """Read the source as a stream with ``seq`` and either typed columns or a raw text column."""
        state_dir = self._state_path(f"source_{feed.name}")
        limits = self.options.files_per_batch, self._bytes_per_batch()
        subscription = Subscription(
            self.spark, feed, state_dir, *limits, self._input_paths
        )
        df = source.stream(subscription)
        if "seq" in df.columns:
            return df
        table = self.landed(feed)
        writer = self._writer(df, f"landing_{feed.name}")
        files.make_dirs(self.spark, table.path)
        self._landings.append(
            writer.foreachBatch(partial(land, table, feed.raw_column))
        )
        # A file limit could split a landed batch out of order, which only a paced job tolerates.
        landing = replace(subscription, files_per_batch=None)
        return landing.read_numbered_text(
            table.path, f"seq bigint, {feed.raw_column} string"
        )

    def landed(self, feed: Feed) -> Table:
        """Return the landing table that stores the feed's raw text with sequence numbers."""
        return Table(self.spark, f"{self.output}/landed/{feed.name}")

    def events(
        self,
        source: Source,
        feed: Feed,
        required: Sequence[str],
        fault: Column | None = None,
    ) -> DataFrame:
        """Read typed events from rows or CSV lines, rejecting any missing a ``required`` field.

        ``fault`` is an optional extra check: a rejection reason, or null for a valid event.
        """
        df = self.open(source, feed)
        if feed.raw_column in df.columns:
            checked_df = parse_lines(df, feed)
            is_valid = col("reason").isNull()
        else:
            # Simple null checks are pushed down, so the scan can skip files with no incomplete rows.
            checked_df = df.withColumn("reason", missing_field(*required))
            is_valid = all_not_null(*required)
        if fault is not None:
            checked_df = checked_df.withColumn("reason", coalesce("reason", fault))
            is_valid &= fault.isNull()
        return self._sift(checked_df, is_valid, feed, df.columns).select(*feed.columns)

    def parsed(self, source: Source, feed: Feed, parse: Transform) -> DataFrame:
        """Apply ``parse`` to a text source, rejecting rows with a non-null ``reason``."""
        raw_df = self.open(source, feed)
        return self._sift(parse(raw_df), col("reason").isNull(), feed, raw_df.columns)

    def wait(self, default: timedelta = NO_DELAY) -> timedelta | None:
        """Return this run's watermark delay, or None if it waits until the end of the input."""
        if not self.options.live:
            return None
        return default if self.options.wait is None else self.options.wait

    def expiring(self, events: DataFrame) -> DataFrame:
        """Add a watermark in live mode so that update-mode queries can evict closed windows."""
        if not self.options.live:
            return events
        return self._watermarked(events, *self._sound_rows, self.wait())

    def carry(self, name: str) -> CarryoverState:
        """Return the named state for rows carried over from one micro-batch to the next."""
        return CarryoverState(self.spark, self._state_path(f"carry_{name}"))

    def remembered(self, name: str, value: int) -> int:
        """Persist ``value`` on the job's first run and return the persisted value on every run."""
        path = self._state_path(name)
        if not files.exists(self.spark, path):
            files.write_text_atomic(self.spark, path, str(int(value)))
        return int(files.read_text(self.spark, path))

    def run_into(self, table: Table, df: DataFrame, *, mode: str = "append") -> Table:
        """Run the job, writing each micro-batch of ``df`` to ``table`` unchanged."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not MicroBatch(batch_id, batch_df, self.options).write(table, batch_df):
                # A replayed batch skips the write, but must still run to update the state store.
                batch_df.write.format("noop").mode("append").save()

        self._run_main(df, mode, write_batch)
        return table

    def run_stateless(self, df: DataFrame, handler: BatchHandler) -> None:
        """Run the job, calling ``handler`` on each micro-batch of a stateless stream."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._call(handler, MicroBatch(batch_id, batch_df, self.options))

        self._run_main(df, "append", process_batch)

    def run_updates(self, aggregated_df: DataFrame, handler: BatchHandler) -> None:
        """Run the job in update mode, passing each micro-batch's changed rows to ``handler``."""
        self._run_main(aggregated_df, "update", partial(self._take_batch, handler))

    def run_settled(
        self,
        streams: Sequence[DataFrame],
        aggregate: Transform,
        handler: BatchHandler,
        *,
        wait: timedelta = NO_DELAY,
        hold: timedelta = NO_DELAY,
        mode: str = "append",
    ) -> None:
        """Run an event-time job, calling ``handler`` on the rows finalized by the watermark.

        ``aggregate`` is applied to the union of ``streams``, one per source in the order the
        sources were opened. The watermark lags the slowest source by the watermark delay (``wait``
        unless the options override it) plus ``hold``. If the job is not live, nothing is finalized
        before the end of the input.
        """
        if not self.options.live:
            self.run_at_end(_union_streams(streams), handler, aggregate)
            return
        delay = self.wait(wait) + hold
        pairs = zip(streams, self._sound_rows, strict=True)
        df = aggregate(
            _union_streams([self._watermarked(*pair, delay) for pair in pairs])
        )
        self._run_main(df, mode, partial(self._take_batch, handler))
        if self.options.until == StopCondition.END:
            mark_end_of_input(self.spark, self._state_path("end"))
            run_queries(self.spark, self._queries)

    def run_at_end(
        self, df: DataFrame, handler: BatchHandler, aggregate: Transform | None = None
    ) -> None:
        """Run the job, staging each micro-batch and calling ``handler`` on all rows at the end.

        An interruption loses only the micro-batch in progress. The input is not marked complete if
        no data has ever arrived, and a run before the end of the input leaves an empty result table.
        """
        backlog = Table(self.spark, self._state_path("backlog"))
        end_dir = self._state_path("end")

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            if has_input_ended(self.spark, end_dir):
                raise self._input_after_end()
            backlog.write(batch_df, batch_id)

        self._run_main(df, "append", stage_batch)
        staged_df = (
            backlog.stored() if self.options.until == StopCondition.END else None
        )
        if staged_df is None:
            version = 0
            staged_df = self.spark.createDataFrame([], df.schema).limit(0)
        else:
            version = 1
            mark_end_of_input(self.spark, end_dir)
        final_df = aggregate(staged_df) if aggregate else staged_df
        batch = MicroBatch(version, final_df, self.options, END_OF_INPUT)
        with using_settings(self.spark, stream_defaults(self.spark)):
            self._call(
                handler,
                batch,
                files.total_size(self.spark, backlog.path) // BYTES_PER_TASK,
            )

    def run_in_time_order(
        self,
        streams: Sequence[DataFrame],
        handler: BatchHandler,
        *,
        wait: timedelta = NO_DELAY,
    ) -> None:
        """Run the job, passing ``handler`` events that are all later than the previous batch's."""

        def buffer_events(events: DataFrame) -> DataFrame:
            # State is keyed by the whole row, so a hot key is spread across all partitions.
            buffered_df = (
                events.groupBy(*events.columns).count()
                if events.isStreaming
                else events
            )
            return buffered_df.drop(EVENT_CLOCK, "count")

        self.run_settled(streams, buffer_events, handler, wait=wait)

    def run_landings(self) -> None:
        """Run only the queries that write raw text to landing tables."""
        run_queries(self.spark, self._landings)

    def _sift(
        self,
        checked_df: DataFrame,
        is_valid: Column,
        feed: Feed,
        source_columns: Sequence[str],
    ) -> DataFrame:
        """Return valid rows. Invalid rows fail a strict job, or else go to ``rejects/<feed>`` as is."""
        if self.options.strict:
            valid_df = fail_on_invalid_rows(checked_df, feed)
        else:
            valid_df = checked_df.filter(is_valid).drop("reason")
            rejected_df = checked_df.filter(~is_valid).select(*source_columns, "reason")
            if feed in AT_LEAST_ONCE_FEEDS:
                rejected_df = rejected_df.dropDuplicates(["seq"])
            writer = self._writer(rejected_df, f"rejects_{feed.name}").format("parquet")
            self._queries.append(
                writer.option("path", f"{self.output}/rejects/{feed.name}")
            )
        self._sound_rows.append(valid_df)
        return valid_df

    def _run_main(
        self, df: DataFrame, mode: str, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        if self.remembered("live", self.options.live) != self.options.live:
            raise ValueError(
                f"{self.output} was started with live={not self.options.live}"
            )
        self._queries.append(
            self._writer(df, "main").outputMode(mode).foreachBatch(batch_fn)
        )
        if self.options.until == StopCondition.STOPPED:
            run_queries(
                self.spark, self._landings + self._queries, self._fewest_tasks()
            )
        else:
            self.run_landings()
            run_queries(self.spark, self._queries, self._fewest_tasks())

    def _bytes_per_batch(self) -> int | None:
        if not self._paced:
            return None
        with using_settings(self.spark, stream_defaults(self.spark)):
            num_partitions = get_shuffle_partitions(self.spark)
        # The first run fixes the number of state partitions, even if a later session has more.
        return self.remembered("partitions", num_partitions) * BYTES_PER_TASK

    def _fewest_tasks(self) -> int:
        """Return the task count for a paced job's largest file, as micro-batches read whole files."""
        limit = self._bytes_per_batch()
        if limit is None:
            return 0
        paths = [
            path
            for path in self._input_paths
            if files.total_size(self.spark, path) > limit
        ]
        max_file_bytes = max(
            (files.max_file_size(self.spark, path) for path in paths), default=0
        )
        return max_file_bytes // BYTES_PER_TASK

    def _take_batch(
        self, handler: BatchHandler, batch_df: DataFrame, batch_id: int
    ) -> None:
        watermark, previous = (
            Watermark.of_batch(self.spark, self._state_path("main"), i)
            for i in (batch_id, batch_id - 1)
        )
        batch_df.persist()
        try:
            # Materialize the cache so the stateful stage runs exactly once, whatever the handler does.
            row_count = batch_df.count()
            batch = MicroBatch(
                batch_id, batch_df, self.options, watermark, previous, not row_count
            )
            if previous.input_ended:
                raise self._input_after_end()
            # The first batch creates the result table, even if the batch is empty.
            if row_count or watermark != previous or batch_id == 0:
                self._call(handler, batch, row_count // ROWS_PER_TASK)
        finally:
            batch_df.unpersist()

    def _call(
        self, handler: BatchHandler, batch: MicroBatch, min_tasks: int = 0
    ) -> None:
        """Run a handler as a batch workload, with AQE on and shuffle partitions sized to the data."""
        spark = batch.rows.sparkSession
        shuffle_conf = {
            INITIAL_PARTITIONS_KEY: str(max(min_tasks, get_shuffle_partitions(spark)))
        }
        settings = get_unset_defaults(spark, shuffle_conf) | {
            "spark.sql.adaptive.enabled": "true"
        }
        with using_settings(spark, settings):
            try:
                handler(batch)
            finally:
                for df in batch.cached:
                    df.unpersist()

    def _input_after_end(self) -> RuntimeError:
        return RuntimeError(
            f"new input for {self.output}, whose input was declared complete"
        )

    def _watermarked(
        self, events: DataFrame, valid_df: DataFrame, delay: timedelta
    ) -> DataFrame:
        return with_watermark(events, valid_df, delay, self._state_path("end"))

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self._state_path(name))
        if self.options.until == StopCondition.STOPPED:
            return writer.trigger(processingTime=format_interval(self.options.every))
        return writer.trigger(availableNow=True)

    def _state_path(self, name: str) -> str:
        return f"{self.output}/state/{name}"


def _union_streams(streams: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
