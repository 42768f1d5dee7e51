"""Normalize login events to the schema shared by all login rules."""

from pyspark.sql import DataFrame

from eventlens.functions.text import trimmed
from eventlens.functions.times import SECOND
from eventlens.sources.events import all_not_null
from eventlens.sources.feeds import LOGINS
from eventlens.sources.streams import Source
from eventlens.streaming.job import StreamJob

# Values of the event_type column.
SUCCESS, FAIL = "success", "fail"
# How long a live login job waits for out-of-order events.
WATERMARK_DELAY = 3 * SECOND


def extract_login_attempts(logins: DataFrame) -> DataFrame:
    """Return events with a user id and timestamp, flagged ``failed``, ``succeeded`` or neither."""
    event_type = trimmed("event_type")
    return logins.filter(all_not_null("user_id", "ts")).select(
        "seq",
        "user_id",
        "ts",
        trimmed("ip").alias("ip"),
        event_type.eqNullSafe(FAIL).alias("failed"),
        event_type.eqNullSafe(SUCCESS).alias("succeeded"),
    )


def read_attempt_stream(job: StreamJob, source: Source) -> DataFrame:
    """Read a job's login stream and normalize it with :func:`extract_login_attempts`."""
    return extract_login_attempts(
        job.events(source, LOGINS, required=["user_id", "ts"])
    )
