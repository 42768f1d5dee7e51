"""Skew-aware joins against a lookup table with one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from eventlens.plans.lineage import materialize_with_metrics
from eventlens.plans.settings import get_shuffle_partitions

MAX_BROADCAST_BYTES = 16 * 2**20


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, entry_bytes: Column, salt_source: Column
) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``key``, using null-safe equality.

    ``lookup`` must have one row per key, with the key's frequency in ``df`` as ``row_count``. It
    is materialized, and broadcast if the sum of ``entry_bytes`` is small enough. Otherwise both
    sides are shuffled, and keys with more rows than an average partition are salted using the
    integer column ``salt_source``.
    """
    total_bytes = zeroifnull(F.sum(entry_bytes))
    lookup, metrics = materialize_with_metrics(
        lookup, f"{key}_lookup", size=total_bytes, row_count=F.sum("row_count")
    )
    lookup = lookup.withColumnRenamed(key, "entry_key")
    join_condition = col(key).eqNullSafe(col("entry_key"))
    if metrics["size"] <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), join_condition, "left").drop(
            "entry_key", "row_count"
        )

    rows_per_partition = metrics["row_count"] / get_shuffle_partitions(df.sparkSession)
    num_salts = ceil(col("row_count") / rows_per_partition)
    # Safe to broadcast: there are always fewer hot keys than partitions.
    hot_keys = lookup.filter(num_salts > 1).select(
        "entry_key", num_salts.alias("salts")
    )
    salted_df = (
        df.join(broadcast(hot_keys), join_condition, "left")
        .withColumn("salt", zeroifnull(pmod(salt_source, col("salts"))))
        .drop("entry_key", "salts")
    )
    salted_lookup = lookup.withColumn(
        "entry_salt", explode(sequence(lit(0), num_salts - 1))
    )
    joined = salted_df.join(
        salted_lookup, join_condition & (col("salt") == col("entry_salt")), "left"
    )
    return joined.drop("entry_key", "row_count", "salt", "entry_salt")
