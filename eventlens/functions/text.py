"""Trimming and strict number parsing for text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, substring, when

# U+0000 to U+0020. Spark's default trim does not strip tabs or carriage returns.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters from ``text``."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: trimming a set of characters is slow, and most values are already trimmed.
    is_trimmed = (text >= "!") & (substring(text, -1, 1) >= "!")
    return when(is_trimmed, text).otherwise(btrim(text, lit(TRIM_CHARS)))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign and padding as ``data_type``.

    Return null on invalid input or overflow.
    """
    is_integer = text.rlike(r"\A[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z")
    return when(is_integer, text.try_cast(data_type))
