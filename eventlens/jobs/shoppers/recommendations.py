"""Personalized top-N recommendations of unseen items.

The model assumes that a user picks a category by affinity and then an item by its popularity in
that category, or occasionally picks any item by global popularity. Each category, plus a global
category of all items, therefore has one ranking shared by all users (keyed by ``shelf``). A user's
best ``top`` unseen items fall within the first ``top + seen`` ranks of these lists, which gives the
exact top-N without scoring every user-item pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from eventlens.operators.ranking import top_n
from eventlens.operators.scans import Order, scan, through_current_row
from eventlens.plans.hints import broadcast_if_small
from eventlens.plans.lineage import checkpoint, checkpoint_with_count
from eventlens.sources.events import BUY, CART, FAVOURITE, VIEW, clean_actions

# Implicit feedback weight per action. Only a user's highest-weighted action on an item counts.
INTEREST_WEIGHTS = {VIEW: 1, FAVOURITE: 2, CART: 3, BUY: 4}
# Sentinel category containing all items. It cannot collide with a real 32-bit category ID.
GLOBAL_CATEGORY_ID = 2**32
# Each user's candidate ranks are split into chunks of this size to reduce skew from crawlers.
STRETCH = 10_000


def item_recommendations(
    behavior: DataFrame, *, top: int = 10, explore: float = 0.3
) -> DataFrame:
    """Return each user's ``top`` unseen items, with a ``score`` for picking that item next.

    ``explore`` is the weight given to global popularity rather than the user's category affinity.
    """
    action_weight = coalesce(
        *(
            when(col("behavior") == action, weight)
            for action, weight in INTEREST_WEIGHTS.items()
        )
    )
    interactions = checkpoint(
        clean_actions(behavior, "user_id", "item_id")
        .filter(action_weight.isNotNull())
        .groupBy("user_id", "item_id")
        .agg(
            F.max(action_weight).alias("interest"),
            F.min("category_id").alias("category_id"),
        )
    )
    items, item_count = checkpoint_with_count(_compute_item_popularity(interactions))
    category_rankings = broadcast_if_small(
        _rank_items_per_category(items, explore), 2 * item_count
    )
    affinities = _compute_category_affinity(
        interactions, broadcast_if_small(items, item_count)
    )

    max_rank = col("seen") + top
    chunk_start = col("start")
    score = (1 - explore) * col("taste") * col("shelf_share") + col("explore_score")
    candidates = (
        affinities.withColumn(
            "start", explode(sequence(lit(1), max_rank, lit(STRETCH)))
        )
        .repartition("user_id", "start")
        .withColumn(
            "place",
            explode(sequence(chunk_start, least(chunk_start + STRETCH - 1, max_rank))),
        )
        .join(category_rankings, ["shelf", "place"])
        .select("user_id", "item_id", score.alias("score"))
    )
    unseen = (
        candidates.unionByName(
            interactions.drop("category_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"), F.max("interest").alias("interest"))
        .filter("interest IS NULL")
    )
    ranked = top_n(unseen, ["user_id"], [desc("score"), "item_id"], top)
    return ranked.select("user_id", "rank", "item_id", "score")


def _compute_item_popularity(interactions: DataFrame) -> DataFrame:
    """Return each item's ``popularity`` and the category where it is most popular (``shelf``)."""
    item_categories = interactions.groupBy("item_id", "category_id").agg(
        F.sum("interest").alias("interest")
    )
    category_sort_key = when(
        col("category_id").isNotNull(), struct("interest", "category_id")
    )
    return item_categories.groupBy("item_id").agg(
        F.sum("interest").alias("popularity"),
        F.max(category_sort_key)["category_id"].cast("long").alias("shelf"),
    )


def _explode_category_and_global(df: DataFrame) -> DataFrame:
    category_ids = explode(array("shelf", lit(GLOBAL_CATEGORY_ID)))
    return df.withColumn("shelf", category_ids).filter("shelf IS NOT NULL")


def _rank_items_per_category(items: DataFrame, explore: float) -> DataFrame:
    """Compute each item's popularity rank (``place``) within its category and globally."""
    total_popularity = items.agg(F.sum("popularity")).first()[0] or 1
    category_items = _explode_category_and_global(items).withColumn(
        "rarity", -col("popularity")
    )
    category_totals = category_items.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_total")
    )
    chunk_keys = [
        struct("rarity", shiftright("item_id", 22).alias("id_range")),
        col("rarity"),
    ]
    order = Order(["rarity", "item_id"], chunk_keys)
    ranked = scan(
        category_items, ["shelf"], order, place=through_current_row(F.sum, lit(1))
    )
    return ranked.join(category_totals, "shelf").select(
        "shelf",
        "place",
        "item_id",
        (col("popularity") / col("shelf_total")).alias("shelf_share"),
        (explore * col("popularity") / total_popularity).alias("explore_score"),
    )


def _compute_category_affinity(interactions: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``seen`` item count and share of interest (``taste``) per user and category."""
    user_categories = (
        _explode_category_and_global(interactions.join(items, "item_id"))
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("seen"), F.sum("interest").alias("interest"))
    )
    affinity = col("interest") / F.max("interest").over(Window.partitionBy("user_id"))
    return user_categories.withColumn(
        "taste", when(col("shelf") != GLOBAL_CATEGORY_ID, affinity).otherwise(0)
    )
