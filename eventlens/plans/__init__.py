"""Helpers that control Spark query execution: checkpoints, hints and settings."""
