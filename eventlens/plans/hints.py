"""Hints for cases where the optimizer's default plan is expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, inline, struct

MAX_BROADCAST_ROWS = 1_000_000
MAX_REPEATED_BROADCAST_ROWS = 50_000
MIN_SPLIT_BYTES = 4 * 2**20
MIN_TEXT_BYTES_PER_TASK = 100_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast ``df`` if ``row_count`` is within the limit. Assumes a few fixed-width columns."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def broadcast_if_tiny(df: DataFrame, row_count: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, for iterative joins whose broadcasts accumulate in memory.

    Larger tables use a sort-merge join, even if their compressed files look small to the optimizer.
    """
    return (
        broadcast(df) if row_count <= MAX_REPEATED_BROADCAST_ROWS else df.hint("merge")
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are used downstream.

    Predicate pushdown through a projection inlines the projected expression at every reference in
    the filter, so a line would be parsed again for each field that is checked. A generator acts as
    a pushdown barrier.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def repartition_small_input(text_df: DataFrame, stored_bytes: int) -> DataFrame:
    """Repartition text input across cores when its files are too small for Spark to split.

    Text compresses well and is expensive to parse, so even a few megabytes can take significant
    CPU time. Larger input already has enough splits and is returned unchanged.
    """
    num_cores = text_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, stored_bytes // MIN_TEXT_BYTES_PER_TASK)
    num_splits = stored_bytes // MIN_SPLIT_BYTES + 1
    return (
        text_df.repartition(num_tasks, "seq")
        if num_tasks >= 2 * num_splits
        else text_df
    )
