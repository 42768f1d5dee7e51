"""Load raw text into typed tables and export events as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from eventlens.plans.hints import broadcast_if_small
from eventlens.plans.lineage import checkpoint_with_count
from eventlens.sinks.tables import (
    SnapshotTable,
    Table,
    save_snapshot,
    write_tables_atomic,
)
from eventlens.sources.access_log import REQUEST_COLUMNS, parse_requests
from eventlens.sources.csv_lines import validate_lines, format_lines, parse_valid_lines
from eventlens.sources.feeds import BEHAVIOR, CSV_FEEDS

Tables = dict[str, Table]


def load_csv_feeds(lines: DataFrame, output: str) -> Tables:
    """Parse CSV lines into one typed table per feed and a ``quarantine``, overwriting each."""
    feed_dfs = {feed.name: parse_valid_lines(lines, feed) for feed in CSV_FEEDS}
    return _overwrite_tables(
        output, **feed_dfs, quarantine=_filter_invalid_lines(lines)
    )


def quarantine_csv_lines(lines: DataFrame, output: str) -> Table:
    """Save invalid CSV lines with their rejection reasons so they can be fixed and resubmitted."""
    return save_snapshot(_filter_invalid_lines(lines), f"{output}/quarantine")


def load_csv_files_strictly(lines: DataFrame, output: str) -> Tables:
    """Append valid files to one typed table per feed, rejecting any file with an invalid line.

    The ``manifest`` records each file's status and first invalid line. Files that are already
    loaded are skipped; rejected files are revalidated each time they are submitted.
    """
    spark = lines.sparkSession
    manifest = SnapshotTable(spark, output, part="manifest")
    tables = {feed.name: Table(spark, output, part=feed.name) for feed in CSV_FEEDS}
    existing_entries = manifest.stored()
    if existing_entries is not None:
        lines = lines.join(
            existing_entries.filter("status = 'loaded'"), "file_name", "left_anti"
        )

    invalid_seq = when(col("reason").isNotNull(), col("seq"))
    file_stats = (
        validate_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count(invalid_seq).alias("bad_lines"),
            F.min(invalid_seq).alias("first_bad_seq"),
        )
    )
    lines_with_stats = lines.join(
        broadcast_if_small(*checkpoint_with_count(file_stats)), "file_name"
    )
    entries = _build_manifest_entries(lines_with_stats)
    if existing_entries is not None:
        entries = entries.union(
            existing_entries.join(entries, "file_name", "left_anti")
        )
    accepted_lines = lines_with_stats.filter("bad_lines = 0")
    write_tables_atomic(
        {manifest: entries}
        | {tables[f.name]: parse_valid_lines(accepted_lines, f) for f in CSV_FEEDS}
    )
    return tables | {"manifest": manifest}


def _build_manifest_entries(lines_with_stats: DataFrame) -> DataFrame:
    """Build one manifest row per file, counting up to the first invalid line to avoid a sort."""
    first_bad_line = F.sum(when(col("seq") <= col("first_bad_seq"), 1))
    is_valid = col("bad_lines") == 0
    return (
        lines_with_stats.groupBy("file_name", "line_count", "bad_lines")
        .agg(first_bad_line.alias("first_bad_line"))
        .withColumn("status", when(is_valid, "loaded").otherwise("refused"))
        .withColumn("rows_written", when(is_valid, col("line_count")).otherwise(0))
    )


def load_access_log(log_lines: DataFrame, output: str, *, zone: str = "UTC") -> Tables:
    """Parse log lines into a typed ``requests`` table and a ``quarantine``, overwriting both."""
    parsed = parse_requests(log_lines, zone)
    return _overwrite_tables(
        output,
        requests=parsed.filter("reason IS NULL").select(*REQUEST_COLUMNS),
        quarantine=parsed.filter("reason IS NOT NULL").select("seq", "line", "reason"),
    )


def export_behavior_csv(behavior: DataFrame, output: str) -> DataFrame:
    """Write behavior events as UTF-8 CSV files, and return each exported ``seq`` and ``line``.

    The files go to the ``lines`` part of ``output``, and events that cannot be serialized go to
    the ``rejects`` part. A rerun overwrites both.
    """
    spark = behavior.sparkSession
    formatted = format_lines(behavior, BEHAVIOR)
    exported = formatted.filter("reason IS NULL").select("seq", "line")
    text_table = SnapshotTable(spark, output, part="lines", file_format="text")
    rejects_table = SnapshotTable(spark, output, part="rejects")
    rejected = formatted.filter("reason IS NOT NULL").drop("line")
    write_tables_atomic({text_table: exported.select("line"), rejects_table: rejected})
    return exported


def _filter_invalid_lines(lines: DataFrame) -> DataFrame:
    return validate_lines(lines).filter("reason IS NOT NULL")


def _overwrite_tables(output: str, **table_dfs: DataFrame) -> Tables:
    tables = {
        name: SnapshotTable(df.sparkSession, output, part=name)
        for name, df in table_dfs.items()
    }
    write_tables_atomic({tables[name]: df for name, df in table_dfs.items()})
    return tables
