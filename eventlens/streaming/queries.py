"""Helpers for running several streaming queries as one unit."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.plans.settings import (
    PARALLELISM_CONF,
    using_settings,
    get_unset_defaults,
    get_min_parallelism_conf,
)

log = logging.getLogger(__name__)

# Keep state in RocksDB rather than on the heap, and checkpoint only the changelog for each batch.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults for settings that the session has not configured."""
    # A query's first run fixes its state partition count, and the default of 200 suits few clusters.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return get_unset_defaults(
        spark, STATE_STORE_DEFAULTS | PARALLELISM_CONF | shuffle_conf
    )


def run_queries(
    spark: SparkSession, writers: Sequence[DataStreamWriter], min_tasks: int = 0
) -> None:
    """Run queries concurrently until all terminate. If one fails, stop the rest and raise.

    A query that starts without a checkpoint gets at least ``min_tasks`` state partitions.
    """
    queries: list[StreamingQuery] = []
    try:
        with (
            using_settings(spark, stream_defaults(spark)),
            using_settings(spark, get_min_parallelism_conf(spark, min_tasks)),
        ):
            queries.extend(writer.start() for writer in writers)
        _await_all(queries)
    finally:
        for query in queries:
            query.stop()


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Poll the queries round-robin so that a failure is detected while others are still running."""
    last_reported = dict.fromkeys(queries, -1)
    while last_reported:
        for query in list(last_reported):
            is_terminated = query.awaitTermination(1)
            last_reported[query] = _report_late_rows(query, last_reported[query])
            if is_terminated:
                del last_reported[query]


def _report_late_rows(query: StreamingQuery, after_batch_id: int) -> int:
    """Warn about late rows dropped after the given batch, and return the latest batch ID."""
    latest = query.lastProgress
    if latest is None or latest.batchId == after_batch_id:
        return after_batch_id
    for progress in query.recentProgress:
        dropped = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if dropped and after_batch_id < progress.batchId <= latest.batchId:
            log.warning(
                "micro-batch %d ignored at least %d late rows",
                progress.batchId,
                dropped,
            )
    return latest.batchId
