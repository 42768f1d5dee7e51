"""Sequence numbering for raw text from files, sockets and topics.

Raw lines do not record their arrival order, and a socket cannot be replayed. A job therefore first
writes them to a landing table with sequence numbers, then runs its queries on that table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from eventlens.plans.hints import broadcast_if_small
from eventlens.sinks.tables import Table

# Number of low bits in seq for a line's position in its batch. The high bits hold the batch ID.
POSITION_BITS = 38


def land(table: Table, column: str, lines: DataFrame, batch_id: int) -> None:
    """Write a micro-batch of ``origin`` and ``text`` rows to ``table`` as ``seq`` and ``column``.

    Each task reads an origin's lines in order, so numbering the batch only requires sorting the
    row counts of the (origin, task) chunks, not the lines themselves.
    """
    indexed = lines.withColumns(
        {"task": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    chunks = indexed.groupBy("origin", "task").agg(
        count("*").alias("size"), F.min("place")
    )
    chunks = chunks.toDF("origin", "task", "size", "first_place").persist()
    try:
        chunk_count, line_count = chunks.agg(
            count("*"), zeroifnull(F.sum("size"))
        ).first()
        if line_count >> POSITION_BITS:
            raise ValueError(
                "too many lines for one micro-batch; limit its number of files"
            )
        preceding = Window.orderBy("origin", "task").rowsBetween(
            Window.unboundedPreceding, -1
        )
        start_seq = (batch_id << POSITION_BITS) + zeroifnull(
            F.sum("size").over(preceding)
        )
        offsets = chunks.select(
            "origin", "task", (start_seq - col("first_place")).alias("shift")
        )
        joined = indexed.join(
            broadcast_if_small(offsets, chunk_count), ["origin", "task"]
        )
        seq = (col("place") + col("shift")).alias("seq")
        table.write(joined.select(seq, col("text").alias(column)), batch_id)
    finally:
        chunks.unpersist()
