"""Polynomial hash for mapping visitor ids to bitmap indexes."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_BITMAP_SIZE = 2**31
MAX_LONG_DIGITS = len(str(2**63))


def bitmap_index(column: str, size: int, multiplier: int) -> Column:
    """Hash the integer id in ``column`` to a bit index from 0 to ``size - 1``.

    Starting from 0, the hash applies ``h = (h * multiplier + character) mod size`` over the id's
    decimal string, making one full pass per character. This implementation uses a closed form
    instead of a loop: a single pass is a weighted sum of the character codes, and repeating it
    multiplies that sum by a factor that depends only on the string length.
    """
    if not 0 < size <= MAX_BITMAP_SIZE or size & (size - 1):
        raise ValueError(
            f"a bitmap's size must be a power of two up to 2^31, not {size}"
        )

    def weight(position: int) -> int:
        return pow(multiplier, position, size)

    def build_length_lookup(value_fn: Callable[[int], int]) -> str:
        values = ", ".join(
            f"{value_fn(length) % size}L" for length in range(1, MAX_LONG_DIGITS + 2)
        )
        return f"element_at(array({values}), length(string({column})))"

    digit_terms = (
        f"abs({column} div {10**position} % 10) * {weight(position)}"
        for position in range(MAX_LONG_DIGITS)
    )
    ascii_offset = build_length_lookup(
        lambda length: ord("0") * sum(map(weight, range(length)))
    )
    sign_offset = build_length_lookup(
        lambda length: (ord("-") - ord("0")) * weight(length - 1)
    )
    single_pass_hash = f"({ascii_offset} + if({column} < 0, {sign_offset}, 0) + {' + '.join(digit_terms)}) % {size}"
    repeat_factor = build_length_lookup(
        lambda length: sum(weight(length * i) for i in range(length))
    )
    return expr(f"{single_pass_hash} * {repeat_factor} % {size}")
