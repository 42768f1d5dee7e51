"""Click-fraud cap: a user's first ``cap`` clicks on an ad are valid; the next triggers a warning.

Clicks are ranked by ``ts``, then ``seq``. Counts reset with each epoch-aligned ``period`` (at UTC
midnight by default), or never if the period is None.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from eventlens.functions.text import trimmed
from eventlens.functions.times import (
    DAY,
    HOUR,
    SECOND,
    time_bucket_index,
    bucket_start,
    utc_day,
)
from eventlens.operators.ranking import earliest_n
from eventlens.operators.windows import SlidingWindows, count_per_window, sliding_sums
from eventlens.sinks.tables import Table
from eventlens.sources.events import all_not_null
from eventlens.sources.feeds import AD_CLICKS
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from eventlens.streaming.patterns import finalize_closed_windows

DAILY_CLICK_CAP = 100
SLIDE = 5 * SECOND
CLICK_FIELDS = ("user_id", "ad_id", "ts")
COUNTER_KEYS = ["user_id", "ad_id", "period"]
# Fixed message template for blacklist warnings.
WARNING_MESSAGE = "Click Over {cap} times today."


def ad_click_filter(
    clicks: DataFrame, *, cap: int = DAILY_CLICK_CAP, period: timedelta | None = DAY
) -> DataFrame:
    """Return the valid clicks: the first ``cap`` per user, ad and period."""
    rule = _ClickCap(cap, period)
    return rule.kept(rule.number(clicks))


def ad_blacklist(
    clicks: DataFrame, *, cap: int = DAILY_CLICK_CAP, period: timedelta | None = DAY
) -> DataFrame:
    """Return one warning per user, ad and period, timestamped at the first click over the cap."""
    rule = _ClickCap(cap, period)
    return rule.warnings(rule.number(clicks))


def ad_clicks_by_province(
    clicks: DataFrame,
    *,
    cap: int = DAILY_CLICK_CAP,
    period: timedelta | None = DAY,
    size: timedelta = HOUR,
    slide: timedelta = SLIDE,
) -> DataFrame:
    """Count valid clicks per sliding window and province."""
    valid_clicks = ad_click_filter(clicks, cap=cap, period=period)
    windows = SlidingWindows(size, slide)
    return sliding_sums(
        count_per_window(valid_clicks, windows.pane, "province"), windows, ["province"]
    )


def stream_ad_click_filter(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    cap: int = DAILY_CLICK_CAP,
    period: timedelta | None = DAY,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write valid clicks and drop those over the cap."""
    rule = _ClickCap(cap, period)
    table = Table(spark, f"{output}/kept_clicks")
    job = StreamJob(spark, output, options)
    rule.run(
        job,
        source,
        lambda batch, ranked_clicks: batch.write(table, rule.kept(ranked_clicks)),
    )
    return table


def stream_ad_blacklist(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    cap: int = DAILY_CLICK_CAP,
    period: timedelta | None = DAY,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write a warning when a user exceeds the cap on an ad."""
    rule = _ClickCap(cap, period)
    table = Table(spark, f"{output}/blacklist")
    job = StreamJob(spark, output, options)
    rule.run(
        job,
        source,
        lambda batch, ranked_clicks: batch.write(table, rule.warnings(ranked_clicks)),
    )
    return table


def stream_ad_clicks_by_province(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    cap: int = DAILY_CLICK_CAP,
    period: timedelta | None = DAY,
    size: timedelta = HOUR,
    slide: timedelta = SLIDE,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Write click counts per closed window and province, and warnings to ``<output>/blacklist``."""
    job = StreamJob(spark, output, options)
    rule = _ClickCap(cap, period)
    windows = SlidingWindows(size, slide)
    counts_table = Table(spark, f"{output}/clicks_by_province")
    blacklist_table = Table(spark, f"{output}/blacklist")
    pane_state = job.carry("panes")

    def sum_panes(panes: DataFrame) -> DataFrame:
        return sliding_sums(panes, windows, ["province"])

    def process_batch(batch: MicroBatch, ranked_clicks: DataFrame) -> None:
        ranked_clicks = batch.reused(ranked_clicks)
        panes = count_per_window(rule.kept(ranked_clicks), windows.pane, "province")
        batch.write(
            counts_table,
            finalize_closed_windows(batch, panes, pane_state, windows, sum_panes),
        )
        batch.write(blacklist_table, rule.warnings(ranked_clicks))

    rule.run(job, source, process_batch)
    return counts_table


@dataclass(frozen=True)
class _ClickCap:
    limit: int
    period: timedelta | None

    def number(self, clicks: DataFrame) -> DataFrame:
        """Add a ``rank`` per user, ad and period, keeping the first ``limit + 1`` clicks."""
        period_index = (
            lit(0).cast("long")
            if self.period is None
            else time_bucket_index("ts", self.period)
        )
        non_null_clicks = clicks.filter(all_not_null(*CLICK_FIELDS)).withColumn(
            "period", period_index
        )
        return earliest_n(non_null_clicks, COUNTER_KEYS, self.limit + 1)

    def kept(self, ranked_clicks: DataFrame) -> DataFrame:
        geo_columns = {name: trimmed(name) for name in ("province", "city")}
        valid_clicks = ranked_clicks.filter(col("rank") <= self.limit)
        return valid_clicks.select(*AD_CLICKS.columns).withColumns(geo_columns)

    def warnings(self, ranked_clicks: DataFrame) -> DataFrame:
        message = lit(WARNING_MESSAGE.format(cap=self.limit))
        return ranked_clicks.filter(col("rank") == self.limit + 1).select(
            "user_id", "ad_id", utc_day("ts").alias("day"), "ts", message.alias("msg")
        )

    def run(
        self,
        job: StreamJob,
        source: Source,
        emit: Callable[[MicroBatch, DataFrame], None],
    ) -> None:
        """Rank streaming clicks, keeping counts for open periods in state across micro-batches."""
        counter_state = job.carry("counters")

        def process_batch(batch: MicroBatch) -> None:
            ranked_clicks = self.number(batch.rows)
            previous_counts = counter_state.received(batch)
            if previous_counts is not None:
                rank = col("rank") + zeroifnull("clicks")
                ranked_clicks = ranked_clicks.join(
                    previous_counts, COUNTER_KEYS, "left"
                ).withColumn("rank", rank)
            emit(batch, batch.also_carried(ranked_clicks))
            counts = counter_state.added_to(
                batch, ranked_clicks.select(*COUNTER_KEYS, lit(1).alias("clicks"))
            )
            if self.period is not None:
                counts = counts.filter(
                    ~batch.passed(bucket_start(col("period") + 1, self.period))
                )
            counter_state.hand_on(
                batch,
                counts.groupBy(*COUNTER_KEYS).agg(F.sum("clicks").alias("clicks")),
            )

        job.run_in_time_order(
            [job.events(source, AD_CLICKS, required=CLICK_FIELDS)], process_batch
        )
