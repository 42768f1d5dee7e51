"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from eventlens.plans.settings import using_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="eventlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/eventlens/{name}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    return checkpoint_with_metric(df, count("*"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet under the checkpoint directory and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning. Upstream shuffle
    files are cleaned up immediately, so a long job retains them for only one step at a time.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, name)
    with using_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(scratch_path, compression="zstd")
    return spark.read.schema(df.schema).parquet(scratch_path)


def materialize_with_metrics(
    df: DataFrame, name: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` as Parquet and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(alias) for alias, metric in metrics.items())
    return stored(df.observe(observation, *metric_exprs), name), observation.get


def materialize_with_count(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` as Parquet and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, name, count=count("*"))
    return materialized_df, metrics["count"]
