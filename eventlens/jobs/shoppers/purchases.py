"""Purchase funnel and cart abandonment analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from eventlens.functions.times import HOUR
from eventlens.operators.sequences import FollowedBy, funnel
from eventlens.sinks.tables import Table
from eventlens.sources.events import BUY, CART, FAVOURITE, VIEW, clean_actions
from eventlens.sources.feeds import BEHAVIOR
from eventlens.sources.streams import Source
from eventlens.streaming.batches import MicroBatch
from eventlens.streaming.job import StreamJob
from eventlens.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from eventlens.streaming.patterns import resolve_pattern_starts

USER_ITEM_KEYS = ("user_id", "item_id")
FUNNEL_STEPS = {"viewed": [VIEW], "considered": [CART, FAVOURITE], "bought": [BUY]}
BOUGHT, ABANDONED = "bought", "abandoned"
OUTPUT_FILTERS = {status: f"status = '{status}'" for status in (BOUGHT, ABANDONED)}


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count the users who viewed each item, then favourited or carted it, and then bought it.

    Steps must occur in event-time order, with no time limit, so a purchase that skips the middle
    step is not counted. Columns: ``item_id``, ``viewed``, ``considered``, ``bought``.
    """
    step_conditions = [
        col("behavior").isin(actions) for actions in FUNNEL_STEPS.values()
    ]
    step_counts = (
        count_if(col("reached") > index).alias(name)
        for index, name in enumerate(FUNNEL_STEPS)
    )
    return (
        funnel(_select_item_actions(behavior), USER_ITEM_KEYS, step_conditions)
        .groupBy("item_id")
        .agg(*step_counts)
    )


def cart_abandonment(behavior: DataFrame, *, within: timedelta = HOUR) -> DataFrame:
    """Classify each add-to-cart event as ``bought`` or ``abandoned``.

    An event is ``bought`` if the same user purchases the same item less than ``within`` later.
    One purchase can match several add-to-cart events.
    """
    return _format_cart_outcomes(
        _build_cart_to_buy_pattern(within).match(_select_item_actions(behavior))
    )


def stream_cart_abandonment(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    within: timedelta = HOUR,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Table:
    """Emit each add-to-cart event to the ``bought`` or ``abandoned`` output once it is resolved."""
    job = StreamJob(spark, output, options)
    pattern = _build_cart_to_buy_pattern(within)
    behavior = job.events(
        source, BEHAVIOR, required=[*USER_ITEM_KEYS, "behavior", "ts"]
    )
    table = Table(spark, f"{output}/carts", outputs=OUTPUT_FILTERS)
    open_carts = job.carry("open_carts")

    def process_batch(batch: MicroBatch) -> None:
        batch.write(
            table,
            _format_cart_outcomes(
                resolve_pattern_starts(batch, batch.rows, open_carts, pattern)
            ),
        )

    job.run_in_time_order(
        [pattern.relevant(_select_item_actions(behavior))], process_batch
    )
    return table


def _select_item_actions(behavior: DataFrame) -> DataFrame:
    return clean_actions(behavior, *USER_ITEM_KEYS, "ts").select(
        "seq", *USER_ITEM_KEYS, "behavior", "ts"
    )


def _build_cart_to_buy_pattern(within: timedelta) -> FollowedBy:
    return FollowedBy(
        USER_ITEM_KEYS, col("behavior") == CART, col("behavior") == BUY, within
    )


def _format_cart_outcomes(carts: DataFrame) -> DataFrame:
    return carts.select(
        col("seq").alias("cart_seq"),
        *USER_ITEM_KEYS,
        col("ts").alias("cart_ts"),
        col("end_ts").alias("buy_ts"),
        when(col("end_ts").isNotNull(), BOUGHT).otherwise(ABANDONED).alias("status"),
    )
