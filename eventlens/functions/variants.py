"""Strictly typed access to parsed JSON values.

Spark's casts from ``variant`` coerce types: ``"7"`` becomes 7 and 1.5 becomes 1. These functions
accept a value only if its original JSON type matches the expected type.
"""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    greatest,
    is_variant_null,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

# Maps Spark variant types to JSON type names. All other variant types are numbers.
JSON_TYPES = dict(
    OBJECT="object", ARRAY="array", STRING="string", BOOLEAN="boolean", VOID="null"
)


class SchemaViolation(IntEnum):
    """Schema violation types, ordered by severity. The most severe one found is reported."""

    NONE = 0
    WRONG_TYPE = 1
    MISSING_FIELD = 2


def at(value: Column, path: str) -> Column:
    """Extract the value at a JSON path such as ``$.device.tid``.

    Return SQL null for a missing path and a variant null for a JSON null.
    """
    return try_variant_get(value, path, "variant")


def members(value: Column) -> Column:
    """Convert a JSON object to a map, returning null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    lookup = map_from_arrays(lit(list(JSON_TYPES)), lit(list(JSON_TYPES.values())))
    return when(
        value.isNotNull(), coalesce(try_element_at(lookup, variant_type), lit("number"))
    )


def is_object(value: Column) -> Column:
    """Return true for a JSON object and false for anything else."""
    return value.try_cast(StructType()).isNotNull()


def scalar(value: Column, data_type: DataType) -> Column:
    """Cast ``value`` to ``data_type``, returning null on a JSON type mismatch or a failed cast."""
    if isinstance(data_type, IntegralType):
        type_matches = schema_of_variant(value) == "BIGINT"
    elif isinstance(data_type, NumericType):
        type_matches = json_type(value) == "number"
    elif isinstance(data_type, BooleanType):
        type_matches = schema_of_variant(value) == "BOOLEAN"
    elif isinstance(data_type, (StringType, DateType, TimestampType)):
        type_matches = schema_of_variant(value) == "STRING"
    else:
        raise ValueError(
            f"JSON fields of type {data_type.simpleString()} are not supported"
        )
    return when(type_matches, value.try_cast(data_type))


def worst_schema_violation(value: Column, data_type: DataType) -> Column:
    """Validate ``value`` recursively and return the most severe :class:`SchemaViolation`.

    JSON null is valid for every type.
    """
    no_violation, wrong_type, missing_field = (
        lit(member.value) for member in SchemaViolation
    )
    if isinstance(data_type, StructType):
        field_violations = [
            worst_schema_violation(at(value, f'$["{f.name}"]'), f.dataType)
            for f in data_type.fields
        ]
        violation = when(_matches_flat_schema(value, data_type), no_violation)
        violation = violation.when(
            is_object(value), greatest(no_violation, *field_violations)
        )
    elif isinstance(data_type, ArrayType):
        violation = aggregate(
            try_variant_get(value, "$", "array<variant>"),
            no_violation,
            lambda acc, element: greatest(
                acc, worst_schema_violation(element, data_type.elementType)
            ),
        )
    else:
        violation = when(scalar(value, data_type).isNotNull(), no_violation)
    null_result = when(value.isNull(), missing_field).when(
        is_variant_null(value), no_violation
    )
    return coalesce(violation, null_result, wrong_type)


def _matches_flat_schema(value: Column, schema: StructType) -> Column:
    """Check the common fast path: a flat object with exactly the declared fields and no nulls."""
    supported_types = (StringType(), LongType(), BooleanType())
    if any(field.dataType not in supported_types for field in schema):
        return lit(False)
    field_types = {
        field.name: field.dataType.simpleString().upper() for field in schema
    }
    fields_ddl = ", ".join(
        f"{name}: {type_name}" for name, type_name in sorted(field_types.items())
    )
    return schema_of_variant(value) == f"OBJECT<{fields_ddl}>"
