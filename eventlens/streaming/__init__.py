"""Shared streaming infrastructure: options, input handling, watermarks and idempotent output.

A live job has two stages. The first is a Structured Streaming query that uses its state store and
watermark to emit only finalized rows: closed panes, or events for which no earlier event can still
arrive. The second runs in ``foreachBatch`` and applies the job's batch function to those rows plus
a small amount of carryover state from the previous batch. Business logic is therefore written
once, and streaming and batch results match.

A non-live job finalizes nothing until its input ends. It persists the required columns of each
micro-batch, then runs the same second stage once over all of them.
"""
