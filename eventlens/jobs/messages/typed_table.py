"""Run SQL queries over JSON messages with a declared schema."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlens.plans.statements import supports_update_mode, supports_append_mode
from eventlens.sinks.tables import UpsertTable, SnapshotTable, Table
from eventlens.sources.feeds import USAGE_MESSAGES
from eventlens.sources.json_messages import parse_records
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch, BatchHandler, Transform
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

# The schema of an app usage message and the temp view name used in SQL queries.
USAGE_SCHEMA = (
    "userId bigint, day string, data array<struct<package: string, activetime: bigint>>"
)
USAGE_TABLE = "userlog"
SELECT_ALL = f"SELECT * FROM {USAGE_TABLE}"


def json_sql(
    messages: DataFrame,
    *,
    sql: str = SELECT_ALL,
    schema: str = USAGE_SCHEMA,
    table: str = USAGE_TABLE,
) -> DataFrame:
    """Run ``sql`` on a temp view of valid messages with ``seq`` and the fields of ``schema``."""
    records = parse_records(messages.distinct(), schema).filter("reason IS NULL")
    return _run_sql(records, sql, table)


def stream_json_sql(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    sql: str = SELECT_ALL,
    schema: str = USAGE_SCHEMA,
    table: str = USAGE_TABLE,
    keys: Sequence[str] = (),
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Run ``sql`` as a streaming query and write its changelog with an ``is_insert`` flag.

    Row-wise queries emit only inserts. Other queries also retract rows that are updated or removed,
    and store the latest result in ``<output>/current``:

    * A simple aggregation with its result ``keys`` specified is updated incrementally from Spark's
      state store, and ``current`` is an ``UpsertTable``.
    * Anything else, such as ``HAVING``, a distinct count, a join or a top-N, is recomputed over all
      stored messages for each micro-batch, and ``current`` is a ``SnapshotTable``.
    """
    job = StreamJob(spark, output, options)
    changelog = Table(spark, f"{output}/changes")
    records = _read_record_stream(job, source, schema)
    result = _run_sql(records, sql, table)
    if supports_append_mode(result):
        job.run_into(changelog, _with_insert_flag(result, is_insert=True))
    elif keys and supports_update_mode(result):
        job.run_updates(
            result,
            _make_upsert_step(changelog, UpsertTable(spark, f"{output}/current", keys)),
        )
    else:
        messages = Table(spark, f"{output}/messages")
        current = SnapshotTable(spark, f"{output}/current")
        run_query = partial(_run_sql, sql=sql, table=table)
        job.run_updates(
            records, _make_recompute_step(changelog, current, messages, run_query)
        )
    return changelog


def build_streaming_query(
    job: StreamJob,
    source: Source,
    sql: str,
    schema: str = USAGE_SCHEMA,
    table: str = USAGE_TABLE,
) -> DataFrame:
    """Return a streaming DataFrame that applies ``sql`` to the job's valid messages."""
    return _run_sql(_read_record_stream(job, source, schema), sql, table)


def _read_record_stream(job: StreamJob, source: Source, schema: str) -> DataFrame:
    records = job.parsed(
        source, USAGE_MESSAGES, lambda messages: parse_records(messages, schema)
    )
    return records.select("seq", "record").dropDuplicates(["seq"])


def _make_upsert_step(changelog: Table, current: UpsertTable) -> BatchHandler:
    def process_batch(batch: MicroBatch) -> None:
        changes = _with_insert_flag(batch.rows, is_insert=True)
        previous = current.stored(before=batch.id)
        if previous is not None:
            join_conditions = [
                previous[key].eqNullSafe(batch.rows[key]) for key in current.keys
            ]
            retractions = previous.join(batch.rows, join_conditions, "left_semi")
            changes = changes.unionByName(
                _with_insert_flag(retractions, is_insert=False)
            )
        batch.write(changelog, changes)
        current.write(batch.rows, batch.id)

    return process_batch


def _make_recompute_step(
    changelog: Table, current: Table, messages: Table, run_query: Transform
) -> BatchHandler:
    def process_batch(batch: MicroBatch) -> None:
        messages.write(batch.rows, batch.id)
        current.write(run_query(messages.read()), batch.id)
        result = current.read_version(batch.id)
        previous = current.stored(before=batch.id)
        if previous is None:
            batch.write(changelog, _with_insert_flag(result, is_insert=True))
        else:
            inserts = _with_insert_flag(result.exceptAll(previous), is_insert=True)
            batch.write(
                changelog,
                inserts.union(
                    _with_insert_flag(previous.exceptAll(result), is_insert=False)
                ),
            )

    return process_batch


def _run_sql(records: DataFrame, sql: str, table: str) -> DataFrame:
    spark = records.sparkSession
    has_seq_field = "seq" in records.schema["record"].dataType.names
    records.select(*([] if has_seq_field else ["seq"]), "record.*").createTempView(
        table
    )
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.dropTempView(table)


def _with_insert_flag(df: DataFrame, *, is_insert: bool) -> DataFrame:
    return df.select(lit(is_insert).alias("is_insert"), "*")
