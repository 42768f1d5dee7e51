"""SparkSession factory with the project's default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from eventlens.plans.settings import PARALLELISM_CONF

SESSION_CONF = PARALLELISM_CONF | {
    # Results do not depend on the session time zone; this only displays timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this lets readers skip files and row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Plans are rebuilt for every micro-batch, and capturing call sites slows that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs checkpoint every step; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_CONF | (overrides or {}))
        .getOrCreate()
    )
