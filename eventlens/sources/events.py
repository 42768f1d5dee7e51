"""Shared filters, validation checks and aggregates for typed events."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    raise_error,
    when,
)

from eventlens.functions.text import trimmed
from eventlens.sources.feeds import Feed

# Values of the behavior column.
VIEW = "pv"
FAVOURITE = "fav"
CART = "cart"
BUY = "buy"
# Maps each output column to the behavior it counts.
ACTION_COUNTS = {"pv": VIEW, "favs": FAVOURITE, "carts": CART, "buys": BUY}


def all_not_null(*columns: str) -> Column:
    """Return true where all ``columns`` are non-null. Unlike ``dropna``, this supports pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def missing_field(*required_cols: str) -> Column:
    """Return ``missing_<name>`` for the first null required column, or null if there is none."""
    checks = (when(col(name).isNull(), f"missing_{name}") for name in required_cols)
    return coalesce(*checks, lit(None).cast("string"))


def fail_on_invalid_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Drop ``reason`` and fail the query when a row with a rejection reason is evaluated."""
    is_valid = col("reason").isNull()
    error_expr = raise_error(
        format_string(f"bad {feed.name} row at seq %d: %s", "seq", "reason")
    )
    # Guard every column so that a pushed-down filter cannot hide an invalid row.
    guarded_cols = {
        name: when(is_valid, col(name)).otherwise(error_expr)
        for name in validated_df.columns
    }
    return validated_df.withColumns(guarded_cols).drop("reason")


def clean_actions(behavior_df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any of ``required_cols`` and trim ``behavior``."""
    return behavior_df.filter(all_not_null(*required_cols)).withColumn(
        "behavior", trimmed("behavior")
    )


def action_counts() -> list[Column]:
    """Return a count aggregate per behavior type, for the output of :func:`clean_actions`."""
    return [
        count_if(col("behavior") == action).alias(name)
        for name, action in ACTION_COUNTS.items()
    ]


def views(behavior_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return page views with non-null ``ts`` and ``required_cols``."""
    return clean_actions(behavior_df, "ts", *required_cols).filter(
        col("behavior") == VIEW
    )
