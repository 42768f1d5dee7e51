"""Run options for streaming jobs."""

from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum


class StopCondition(StrEnum):
    """The condition under which a run terminates."""

    END = "end"
    """Treat the input as complete: process it all, then finalize every window and timeout."""

    CAUGHT_UP = "caught-up"
    """Process the available input and leave pending windows and timeouts open for the next run."""

    STOPPED = "stopped"
    """Keep reading until the process is stopped."""


@dataclass(frozen=True)
class StreamOptions:
    """Options common to all streaming jobs.

    Attributes:
        until: When the run terminates.
        live: Finalize windows and timeouts as the watermark advances, and drop late rows.
            Otherwise no row is late, and they are finalized only at the end of the input. Must be
            the same for all runs that share an output path.
        wait: Watermark delay for out-of-order events in live mode. Overrides the job's default.
        strict: Fail on the first invalid input row instead of quarantining it.
        console: Also print every written row to the console.
        label: Prefix for printed rows. Defaults to the table name.
        every: Trigger interval for a job that runs until it is stopped.
        files_per_batch: Maximum number of input files per micro-batch.
    """

    until: StopCondition = StopCondition.END
    live: bool = False
    wait: timedelta | None = None
    strict: bool = False
    console: bool = False
    label: str | None = None
    every: timedelta = timedelta(seconds=5)
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if not self.live and (
            self.wait is not None or StopCondition(self.until) is StopCondition.STOPPED
        ):
            raise ValueError(
                "a waiting time, and running until stopped, need live=True"
            )


DEFAULT_STREAM_OPTIONS = StreamOptions()
