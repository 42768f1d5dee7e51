"""Analytics jobs, organized into one package per subject area.

Each package exposes three kinds of function:

* ``name(df, ...)`` takes batch DataFrames and returns a DataFrame.
* ``stream_name(spark, source, output, ...)`` runs the same logic as a restartable streaming job.
  Batch jobs that maintain tables also take an ``output``. Both return their result table.
* ``queries.name(spark, data_dir)`` runs the job with its defaults on a directory of Parquet tables.

Each package's ``sql`` module provides reference SQL implementations for the tests to compare with.
"""
