"""Column expressions shared across operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, and null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def large_literal(value: object, data_type: str) -> Column:
    """Build a large literal, sent to the JVM as a JSON string that the optimizer parses once."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array; ``combine`` must be associative.

    Each pass doubles the stride, for a total cost of O(n log n). Appending one element at a time
    would copy the array n times.
    """

    def scan_level(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals,
            lambda total, i: when(i < stride, total).otherwise(
                combine(get(totals, i - stride), total)
            ),
        )

    def scan_all_levels(elements: Column) -> Column:
        last_level = log2(greatest(size(elements), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), elements, scan_level)

    return let(values, scan_all_levels)


def hash_to_unit_interval(digest: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(digest, 11) / float(2**53)
