"""Jobs for device messages, which have no fixed schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get_json_object,
    lit,
    max_by,
    schema_of_variant,
    when,
)
from pyspark.sql.types import DataType

from eventlens.functions import variants
from eventlens.plans.lineage import checkpoint_with_metric
from eventlens.sinks.tables import UpsertTable, Table, save_snapshot
from eventlens.sources.feeds import DEVICE_MESSAGES
from eventlens.sources.json_messages import with_parsed_json
from eventlens.sources.streams import Source
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions

DEVICE_ID_PATH = "$.device.tid"
# Maps output columns to "path:type" specs. The "object" type returns a nested object as JSON text.
DEVICE_FIELDS = {
    "host": "$.host:string",
    "tid": f"{DEVICE_ID_PATH}:string",
    "os": "$.device.os:string",
    "sdk": "$.device.sdk:string",
    "ts_ms": "$.ts:bigint",
    "time_ms": "$.time:bigint",
    "device": "$.device:object",
}


def device_json_extract(
    messages: DataFrame, *, fields: Mapping[str, str] = DEVICE_FIELDS
) -> DataFrame:
    """Extract one column per entry in ``fields``, using null for missing or mistyped values.

    Each distinct message yields a row; ``is_object`` is false if it is not a single JSON object.
    """
    return with_parsed_json(messages.distinct()).select(
        "seq",
        col("document").isNotNull().alias("is_object"),
        *(_extract_field(spec).alias(name) for name, spec in fields.items()),
    )


def save_device_json_extract(
    messages: DataFrame, output: str, *, fields: Mapping[str, str] = DEVICE_FIELDS
) -> Table:
    """Save the fields extracted from each message."""
    return save_snapshot(
        device_json_extract(messages, fields=fields), f"{output}/device_fields"
    )


def device_json_profile(messages: DataFrame) -> DataFrame:
    """Return each observed field path and value type with its message count and first ``seq``.

    Messages with the same schema have the same fields, so only one sample per schema is flattened.
    Nested objects are expanded one level at a time until none remain. Arrays are not traversed.
    """
    schema_samples = (
        with_parsed_json(messages.distinct())
        .groupBy(schema_of_variant("document"))
        .agg(
            count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            any_value("message").alias("message"),
        )
    )
    objects = with_parsed_json(schema_samples).withColumn("path", lit("$"))
    flattened, objects_remaining = None, True
    while objects_remaining:
        level, objects_remaining = checkpoint_with_metric(
            _explode_json_objects(objects), count("document")
        )
        flattened = level if flattened is None else flattened.union(level)
        objects = level.filter("document IS NOT NULL")
    # Deduplicate because a key containing a dot can produce the same path twice in one schema.
    fields = flattened.drop("document").distinct().groupBy("path", "value_type")
    return fields.agg(
        F.sum("messages").alias("messages"), F.min("first_seq").alias("first_seq")
    )


def _explode_json_objects(objects: DataFrame) -> DataFrame:
    """Explode each ``document`` into one row per member; nested objects become new documents."""
    members = objects.select("*", explode(variants.members(col("document"))))
    return members.withColumn("value_type", variants.json_type(col("value"))).select(
        "first_seq",
        "messages",
        concat_ws(".", "path", "key").alias("path"),
        "value_type",
        when(col("value_type") == "object", col("value")).alias("document"),
    )


def latest_device_message(
    messages: DataFrame, *, key_path: str = DEVICE_ID_PATH
) -> DataFrame:
    """Return the latest message received for each key (the non-empty string at ``key_path``)."""
    return _get_latest_per_device(
        _with_device_key(messages, key_path).filter("reason IS NULL")
    )


def stream_latest_device_message(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    key_path: str = DEVICE_ID_PATH,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Upsert each device's latest message. A replayed row never overwrites a newer one."""
    job = StreamJob(spark, output, options)
    valid_messages = job.parsed(
        source, DEVICE_MESSAGES, lambda messages: _with_device_key(messages, key_path)
    )
    table = UpsertTable(spark, f"{output}/latest_messages", ["tid"])
    return job.run_into(table, _get_latest_per_device(valid_messages), mode="update")


def _with_device_key(messages: DataFrame, key_path: str) -> DataFrame:
    keyed_messages = with_parsed_json(messages).withColumn(
        "tid", _extract_field(f"{key_path}:string")
    )
    is_key_missing = coalesce("tid", lit("")) == ""
    reason = when(col("document").isNull(), "not_an_object").when(
        is_key_missing, "no_key"
    )
    return keyed_messages.withColumn("reason", reason).drop("document")


def _get_latest_per_device(keyed_messages: DataFrame) -> DataFrame:
    aggregates = F.max("seq").alias("seq"), max_by("message", "seq").alias("message")
    return keyed_messages.groupBy("tid").agg(*aggregates)


def device_sdk_adoption(messages: DataFrame) -> DataFrame:
    """Count devices by their latest OS and SDK, and how many switched from another SDK.

    This tracks rollout progress. Messages without a device ID or SDK are ignored.
    """
    fields = (
        _extract_field(DEVICE_FIELDS[name]).alias(name) for name in ("tid", "os", "sdk")
    )
    reports = (
        with_parsed_json(messages)
        .select("seq", *fields)
        .filter("tid != '' AND sdk != ''")
    )
    devices = reports.groupBy("tid").agg(
        max_by("os", "seq").alias("os"),
        max_by("sdk", "seq").alias("sdk"),
        (F.min("sdk") != F.max("sdk")).alias("has_switched"),
    )
    return devices.groupBy("os", "sdk").agg(
        count("*").alias("devices"), count_if("has_switched").alias("switched")
    )


def _extract_field(spec: str) -> Column:
    path, _, type_name = spec.rpartition(":")
    if not path.startswith("$"):
        raise ValueError(f"a field is written like '$.device.tid:string', not {spec!r}")
    value = variants.at(col("document"), path)
    if type_name == "object":
        # Extract from the raw message, since serializing the parsed value would turn 2.0 into 2.
        return when(variants.is_object(value), get_json_object("message", path))
    return variants.scalar(value, DataType.fromDDL(type_name))
