"""Exact integer arithmetic that avoids the ``/`` operator's cast to double."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, when


def truncated_div(value: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", value, divisor)


def floor_div(value: Column, divisor: int) -> Column:
    """Return the floor of the quotient, including for negative values."""
    return truncated_div(value - pmod(value, lit(divisor)), lit(divisor))


def sum_if(condition: Column, value: str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(value)).otherwise(0))
