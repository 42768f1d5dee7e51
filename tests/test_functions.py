"""Tests for column functions."""

import pytest
from pyspark.sql.functions import col, struct, timestamp_micros

from eventlens.functions.hashing import bitmap_index
from eventlens.functions.text import trimmed, parse_integer
from eventlens.functions.times import (
    HOUR,
    epoch_seconds,
    utc_day,
    format_utc_timestamp,
    window_end,
)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_trim_strips_control_characters_but_keeps_unicode_whitespace(spark):
    texts = ["a", "\x00\t a b\r\n", "\xa0a　", "\x7fé ", " ", "", None]
    expected = ["a", "a b", "\xa0a　", "\x7fé", "", "", None]
    assert evaluate_expression(spark, trimmed("value"), texts) == expected


def test_parse_integer_accepts_only_ascii_integers_in_range(spark):
    valid = {
        "7": 7,
        "+7": 7,
        " -007\r": -7,
        "\x007": 7,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "",
        "-",
        "1.0",
        "1e3",
        "7L",
        "٣",
        "1 2",
        "7\x7f",
        "9223372036854775808",
        None,
    ]
    parsed = evaluate_expression(
        spark, parse_integer(col("value"), "bigint"), [*valid, *invalid]
    )
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_pre_epoch_timestamps_floor_to_earlier_second_window_and_day(spark):
    ts = timestamp_micros("value")
    time_fields = struct(
        epoch_seconds(ts),
        format_utc_timestamp(window_end(ts, HOUR)),
        utc_day(ts).cast("string"),
    )
    assert evaluate_expression(spark, time_fields, [-1, 0], "long") == [
        (-1, "1970-01-01 00:00:00.0", "1969-12-31"),
        (0, "1970-01-01 01:00:00.0", "1970-01-01"),
    ]


@pytest.mark.parametrize(
    ("size", "multiplier"), [(2**29, 61), (2**31, 2**31 - 1), (2, 61), (1, 7)]
)
def test_bitmap_index_matches_arbitrary_precision_polynomial_hash(
    spark, size, multiplier
):
    def polynomial_hash(identifier):
        text = str(identifier) * len(str(identifier))
        return (
            sum(ord(c) * multiplier**power for power, c in enumerate(reversed(text)))
            % size
        )

    ids = [
        0,
        7,
        -7,
        10,
        543462,
        2**63 - 1,
        -(2**63),
        *(10**n - 1 for n in range(1, 19)),
    ]
    indices = evaluate_expression(
        spark, bitmap_index("value", size, multiplier), ids, "long"
    )
    assert indices == [polynomial_hash(identifier) for identifier in ids]


@pytest.mark.parametrize("size", [0, 1000, 2**32])
def test_bitmap_size_must_be_a_power_of_two_in_range(spark, size):
    with pytest.raises(ValueError, match="power of two"):
        bitmap_index("value", size, 61)
