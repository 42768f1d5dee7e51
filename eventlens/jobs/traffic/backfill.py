"""Incrementally backfill the hourly traffic table from late-arriving files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from eventlens.functions.times import HOUR, add_duration, utc_day
from eventlens.operators.windows import count_per_window
from eventlens.plans.hints import broadcast_if_small
from eventlens.plans.lineage import checkpoint_with_count
from eventlens.sinks.partitioned import PartitionedTable
from eventlens.sinks.tables import UpsertTable, Table, write_tables_atomic
from eventlens.sources.csv_lines import filter_by_feed, parse_lines
from eventlens.sources.events import views
from eventlens.sources.feeds import BEHAVIOR


def merge_behavior_files(lines: DataFrame, output: str) -> Table:
    """Merge unprocessed behavior files into the hourly view and visitor counts in ``output``.

    Only the affected hours are upserted. Each hour's visitors are also stored for deduplication,
    and only the affected day partitions are read. All tables are committed atomically, so a failed
    run leaves no partial results and is safe to retry.
    """
    spark = lines.sparkSession
    hourly_table = UpsertTable(spark, output, ["window_end"], part="hourly_traffic")
    visitors_table = PartitionedTable(spark, output, "day", part="visitors")
    loaded_files_table, rejects_table = (
        Table(spark, output, part=part) for part in ("loaded_files", "rejects")
    )
    is_first_run = not loaded_files_table.versions()
    is_invalid = col("reason").isNotNull()
    lines = filter_by_feed(lines, BEHAVIOR)
    if not is_first_run:
        lines = lines.join(loaded_files_table.read(), "file_name", "left_anti")
    parsed = parse_lines(lines, BEHAVIOR).withColumn(
        "line", when(is_invalid, col("line"))
    )
    parsed, line_count = checkpoint_with_count(parsed.drop("item_id", "category_id"))
    if not (line_count or is_first_run):
        return hourly_table

    visits = count_per_window(views(parsed.filter(~is_invalid)), HOUR, "user_id")
    new_visitors = visits.drop("cnt").withColumn(
        "day", utc_day(add_duration("window_end", -HOUR))
    )
    partial_counts = visits.selectExpr("window_end", "cnt AS pv", "0 AS uv")
    if not is_first_run:
        affected_hours, hour_count = checkpoint_with_count(
            new_visitors.drop("user_id").distinct()
        )
        hour_keys = broadcast_if_small(affected_hours, hour_count)
        existing_visitors = visitors_table.partitions_of(affected_hours).join(
            hour_keys, "window_end", "left_semi"
        )
        new_visitors = new_visitors.join(
            existing_visitors, ["window_end", "user_id"], "left_anti"
        )
        partial_counts = partial_counts.union(
            hourly_table.read().join(hour_keys, "window_end", "left_semi")
        )
    partial_counts = partial_counts.union(
        new_visitors.selectExpr("window_end", "0 AS pv", "1 AS uv")
    )
    totals = partial_counts.groupBy("window_end").agg(
        F.sum("pv").alias("pv"), F.sum("uv").alias("uv")
    )
    write_tables_atomic(
        {
            hourly_table: totals,
            visitors_table: new_visitors,
            rejects_table: parsed.filter(is_invalid).select(
                "seq", "file_name", "line", "reason"
            ),
            loaded_files_table: parsed.select("file_name").distinct(),
        }
    )
    return hourly_table


def backfill_traffic(lines: DataFrame, output: str, *, runs: int = 2) -> Table:
    """Process a backlog of behavior files in several runs, so a failure loses only one run's work."""
    if runs < 1:
        raise ValueError("a backfill takes at least one run")
    file_bucket = pmod(xxhash64("file_name"), lit(runs))
    for run in range(runs):
        hourly_table = merge_behavior_files(lines.filter(file_bucket == run), output)
    return hourly_table
