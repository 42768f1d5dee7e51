"""Streaming and batch analytics for e-commerce event logs, built on PySpark."""
