"""Parse JSON messages with or without a declared schema."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from eventlens.functions import variants
from eventlens.functions.text import trimmed
from eventlens.functions.variants import SchemaViolation
from eventlens.plans.hints import with_columns_evaluated_once
from eventlens.plans.settings import set_defaults

END_SENTINEL = secrets.randbits(62)


def with_parsed_json(messages_df: DataFrame) -> DataFrame:
    """Add ``document``: the parsed ``message`` if it is exactly one JSON object, else null.

    Spark's parser ignores trailing content after the first value. To detect it, the message is
    wrapped in an array with a random sentinel unknown to the sender, which must parse as the
    second element. For duplicate keys, the last value is kept.
    """
    set_defaults(
        messages_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    wrapped_json = try_parse_json(
        concat(lit("["), col("message"), lit(f",{END_SENTINEL}]"))
    )
    is_single_value = try_variant_get("sealed", "$[1]", "bigint") == END_SENTINEL
    is_object = trimmed("message").startswith("{")
    document = when(is_single_value & is_object, variants.at(col("sealed"), "$[0]"))
    return with_columns_evaluated_once(
        with_columns_evaluated_once(messages_df, sealed=wrapped_json), document=document
    ).drop("sealed")


def parse_records(messages_df: DataFrame, schema: str) -> DataFrame:
    """Parse ``message`` into a ``record`` struct, adding a rejection ``reason`` if invalid.

    Every field in ``schema``, including nested fields, must be present and either null or of its
    declared type. Extra keys are ignored. The reason is the first match among ``not_an_object``,
    ``missing_field`` and ``wrong_type``.
    """
    record_type = StructType.fromDDL(schema)
    document = col("document")
    reasons = array(
        *(
            lit(violation.name.lower() if violation else None)
            for violation in SchemaViolation
        )
    )
    reason = when(document.isNull(), "not_an_object").otherwise(
        get(reasons, variants.worst_schema_violation(document, record_type))
    )
    validated_df = with_columns_evaluated_once(
        with_parsed_json(messages_df), reason=reason
    )
    return validated_df.withColumn("record", document.try_cast(record_type)).drop(
        "document"
    )
