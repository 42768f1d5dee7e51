"""Top-N and earliest-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from eventlens.operators.scans import by_time, scan, through_current_row


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group, sorted by ``order_by``, with a 1-based ``rank``.

    Spark applies the limit map-side before the shuffle, so even a very large group sends at most
    ``n`` rows from each map task to its reducer.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def earliest_n(events: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` events per key by ``ts``, then ``seq``, with a 1-based ``rank``."""
    map_side_limit = events.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(map_side_limit):
        return top_n(events, keys, ["ts", "seq"], n)
    ranked = scan(events, keys, by_time("seq"), rank=through_current_row(F.sum, lit(1)))
    return ranked.filter(col("rank") <= n)
