"""The CSV wire format: no header, no quoting, timestamps in epoch seconds, extra fields ignored."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    size,
    split,
    timestamp_seconds,
    when,
)

from eventlens.functions.text import trimmed, parse_integer
from eventlens.functions.times import epoch_seconds
from eventlens.plans.hints import with_columns_evaluated_once
from eventlens.sources.events import missing_field
from eventlens.sources.feeds import CSV_FEEDS, Feed

MAX_EPOCH_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59 UTC


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``line`` into the feed's typed columns, adding a rejection ``reason`` if invalid.

    The reason is the first match among ``blank``, ``too_few_fields``, ``bad_id`` and
    ``bad_time``. String fields are always valid, and empty strings are preserved.
    """
    field_exprs = {
        name: _parse_field(index, dtype)
        for index, (name, dtype) in enumerate(feed.fields.items())
    }
    field_checks = [(dtype, col(name).isNull()) for name, dtype in feed.fields.items()]
    parsed_df = with_columns_evaluated_once(_with_fields(lines_df), **field_exprs)
    return parsed_df.withColumn(
        "reason", _rejection_reason(lit(len(field_exprs)), field_checks)
    ).drop("fields")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each line against the schema of its ``feed`` and add a rejection ``reason``."""
    num_fields = coalesce(
        *(when(col("feed") == f.name, len(f.fields)) for f in CSV_FEEDS)
    )
    feeds_by_field = defaultdict(list)
    for feed in CSV_FEEDS:
        for index_and_dtype in enumerate(feed.fields.values()):
            feeds_by_field[index_and_dtype].append(feed.name)
    field_checks = [
        (dtype, col("feed").isin(feed_names) & _parse_field(index, dtype).isNull())
        for (index, dtype), feed_names in sorted(feeds_by_field.items())
    ]
    reason = when(num_fields.isNull(), "unknown_feed").otherwise(
        _rejection_reason(num_fields, field_checks)
    )
    return with_columns_evaluated_once(_with_fields(lines_df), reason=reason).drop(
        "fields"
    )


def filter_by_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter mixed-feed lines to those that belong to ``feed``."""
    return lines_df.filter(col("feed") == feed.name)


def parse_valid_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the lines that belong to ``feed`` into typed rows, dropping invalid lines."""
    parsed_df = parse_lines(filter_by_feed(lines_df, feed), feed)
    return parsed_df.filter(col("reason").isNull()).select(*feed.columns)


def format_lines(events_df: DataFrame, feed: Feed) -> DataFrame:
    """Serialize each event to a CSV ``line``, adding a ``reason`` if it cannot be represented."""
    encoders = {"string": trimmed, "timestamp": epoch_seconds}
    field_exprs = [
        encoders.get(dtype, col)(name).cast("string")
        for name, dtype in feed.fields.items()
    ]
    string_cols = [
        trimmed(name) for name, dtype in feed.fields.items() if dtype == "string"
    ]
    separator_reason = when(concat(*string_cols).rlike(r"[,\r\n]"), "separator_in_text")
    reason = coalesce(missing_field(*feed.fields), separator_reason)
    return events_df.withColumns(
        {"line": concat_ws(",", *field_exprs), "reason": reason}
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(lines_df, fields=split("line", ","))


def _parse_field(index: int, dtype: str) -> Column:
    raw_value = get("fields", index)
    if dtype == "string":
        return trimmed(raw_value)
    if dtype == "timestamp":
        in_range = parse_integer(raw_value, "bigint").between(0, MAX_EPOCH_SECONDS)
        return when(in_range, timestamp_seconds(raw_value.try_cast("bigint")))
    return parse_integer(raw_value, dtype)


def _rejection_reason(
    num_fields: Column, field_checks: Sequence[tuple[str, Column]]
) -> Column:
    """Build the rejection reason from ``(dtype, is_invalid)`` pairs given in wire order."""
    reason = when(col("line").isNull() | (trimmed("line") == ""), "blank")
    reason = reason.when(size("fields") < num_fields, "too_few_fields")
    for dtype, is_invalid in field_checks:
        if dtype != "string":
            reason = reason.when(
                is_invalid, "bad_time" if dtype == "timestamp" else "bad_id"
            )
    return reason
