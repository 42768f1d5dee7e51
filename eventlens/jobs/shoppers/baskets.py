"""Market basket analysis for cross-selling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    expr,
    size,
    struct,
)

from eventlens.functions.times import utc_day
from eventlens.plans.lineage import checkpoint, checkpoint_with_count
from eventlens.sources.events import BUY, clean_actions


def items_bought_together(behavior: DataFrame) -> DataFrame:
    """Return ordered item pairs that co-occur in at least two baskets, with confidence and lift.

    A basket is the set of distinct items a user buys on one UTC day. ``confidence`` is the fraction
    of the first item's baskets that contain the other item. ``lift`` is the confidence divided by
    the other item's support (the fraction of all baskets that contain it).

    A pair that co-occurs in two baskets must co-occur in one that is neither item's largest. Each
    item's largest basket is therefore excluded from the self-join and looked up afterwards, which
    keeps the cost of a single very large basket, such as a kiosk's, linear in its size.
    """
    purchases = clean_actions(behavior, "user_id", "item_id", "ts").filter(
        col("behavior") == BUY
    )
    basket_items = purchases.select(
        "user_id", utc_day("ts").alias("day"), "item_id"
    ).distinct()
    basket_items = checkpoint(basket_items)
    basket_sizes, basket_count = checkpoint_with_count(
        basket_items.groupBy("user_id", "day").count()
    )
    basket_key = struct("count", "user_id", "day").alias("basket")
    memberships = checkpoint(
        basket_items.join(basket_sizes, ["user_id", "day"]).select(
            "item_id", basket_key
        )
    )
    item_stats = memberships.groupBy("item_id").agg(
        count("*").alias("held"), F.max("basket").alias("largest")
    )
    non_largest_memberships = (
        memberships.join(item_stats, "item_id")
        .filter("basket != largest")
        .select("basket", struct("item_id", "held", "largest"))
    )
    pairs = non_largest_memberships.toDF("basket", "a").join(
        non_largest_memberships.toDF("basket", "b"), "basket"
    )
    pairs = pairs.filter("a.item_id < b.item_id").groupBy("a", "b").count()
    for side, other_side in ("ab", "ba"):
        largest_contains_other = expr(
            f"in_{side} = {side}.largest AND member = {other_side}.item_id"
        )
        pairs = pairs.join(
            memberships.toDF("member", f"in_{side}"), largest_contains_other, "left"
        ).drop("member")

    cooccurrence_count = col("count") + size(
        array_distinct(array_compact(array("in_a", "in_b")))
    )
    ordered_pairs = expr(
        "inline(array(struct(a AS own, b AS other), struct(b AS own, a AS other)))"
    )
    confidence = col("baskets") / col("own.held")
    return (
        pairs.filter(cooccurrence_count >= 2)
        .select(cooccurrence_count.alias("baskets"), ordered_pairs)
        .select(
            "own.item_id",
            col("other.item_id").alias("other_item_id"),
            "baskets",
            confidence.alias("confidence"),
            (confidence * basket_count / col("other.held")).alias("lift"),
        )
    )
