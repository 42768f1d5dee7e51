"""Helpers for applying Python functions to size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.types import StructType

from eventlens.plans.settings import set_defaults

# Text processing in Python uses many times the input size, outside Spark-managed memory.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    set_defaults(df.sparkSession, ARROW_BATCH_CONF)
    return df.mapInArrow(func, schema)


def with_batch_results(
    df: DataFrame,
    value: Column,
    func: Callable[[Iterator[pa.Array]], Batches],
    schema: str,
) -> DataFrame:
    """Add the columns ``func`` computes per row from ``value``, the only column sent to Python."""

    def compute_results(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (batch.to_struct_array() for batch in func(values))

    set_defaults(df.sparkSession, ARROW_BATCH_CONF)
    result_schema = StructType.fromDDL(schema)
    # Wrap the UDF in a generator so that filter pushdown cannot make Spark evaluate it twice.
    result_cols = inline(array(arrow_udf(compute_results, result_schema)(value)))
    return df.drop(*result_schema.names).select("*", result_cols)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to a NumPy object array, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)
