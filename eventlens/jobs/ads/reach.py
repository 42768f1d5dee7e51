"""Ad reach, audience overlap and purchase attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    grouping,
    least,
    posexplode,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from eventlens.functions.numbers import sum_if
from eventlens.functions.times import HOUR, add_duration, utc_day
from eventlens.jobs.ads.cap import DAILY_CLICK_CAP, CLICK_FIELDS, ad_click_filter
from eventlens.operators.joins import asof_join
from eventlens.plans.hints import broadcast_if_small
from eventlens.plans.lineage import checkpoint
from eventlens.sources.events import BUY, clean_actions, all_not_null

# A theta sketch of 2^16 entries takes at most 1 MiB and has a standard error of 0.4%.
SKETCH_ENTRIES_LOG2 = 16
MAX_COMPARED_ADS = 100


def ad_geo_rollup(clicks: DataFrame, *, cap: int = DAILY_CLICK_CAP) -> DataFrame:
    """Roll up daily valid clicks, distinct users and the top ad by city, by province and overall.

    ``geo_level`` is ``city``, ``province`` or ``all``, and distinguishes subtotal rows from null
    locations in the data. Ties for the top ad are broken by the lowest id.
    """
    valid_clicks = ad_click_filter(clicks, cap=cap).withColumn("day", utc_day("ts"))
    geo_groupings = (["day", "province", "city"], ["day", "province"], ["day"])
    geo_level = when(grouping("city") == 0, "city").when(
        grouping("province") == 0, "province"
    )
    click_counts = valid_clicks.groupingSets(
        [
            [*geo_keys, id_column]
            for geo_keys in geo_groupings
            for id_column in ("user_id", "ad_id")
        ],
        *("day", "province", "city", "user_id", "ad_id"),
    ).agg(geo_level.otherwise("all").alias("geo_level"), count("*").alias("clicks"))
    is_ad_row = col("ad_id").isNotNull()
    return click_counts.groupBy("day", "geo_level", "province", "city").agg(
        sum_if(is_ad_row, "clicks").alias("click_count"),
        count("user_id").alias("user_count"),
        F.min(when(is_ad_row, struct(-col("clicks"), "ad_id")))["ad_id"].alias(
            "top_ad_id"
        ),
    )


def ad_purchase_attribution(
    behavior: DataFrame,
    clicks: DataFrame,
    *,
    cap: int = DAILY_CLICK_CAP,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Attribute each purchase to the buyer's last valid click less than ``lookback`` before it.

    Unattributed purchases have null click columns, and clicks over the fraud cap get no credit.
    A click with the same timestamp as the purchase is eligible, ties are broken by latest arrival,
    and multiple purchases may be attributed to one click.
    """
    purchases = clean_actions(behavior, "user_id", "ts").filter(col("behavior") == BUY)
    valid_clicks = checkpoint(
        ad_click_filter(clicks, cap=cap).select("user_id", "ts", "seq", "ad_id")
    )
    attributed_click = when(
        col("ts") < add_duration("click.ts", lookback), col("click")
    )
    return asof_join(
        purchases.drop("category_id", "behavior"), valid_clicks, ["user_id"], "click"
    ).select(
        col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        col("ts").alias("buy_ts"),
        attributed_click["seq"].alias("click_seq"),
        attributed_click["ad_id"].alias("ad_id"),
        attributed_click["ts"].alias("click_ts"),
    )


def ad_audience_overlap(clicks: DataFrame, *, top: int = 10) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of the ``top`` most clicked ads.

    Each audience is aggregated into a theta sketch, so only sketches are shuffled and paired,
    not user-level rows.
    """
    if top > MAX_COMPARED_ADS:
        raise ValueError(f"at most {MAX_COMPARED_ADS} ads can be compared pairwise")
    non_null_clicks = clicks.filter(all_not_null(*CLICK_FIELDS))
    top_ads = (
        non_null_clicks.groupBy("ad_id")
        .count()
        .orderBy(desc("count"), "ad_id")
        .limit(top)
    )
    audience_sketches = (
        non_null_clicks.join(broadcast_if_small(top_ads, top), "ad_id", "left_semi")
        .groupBy("ad_id")
        .agg(theta_sketch_agg("user_id", SKETCH_ENTRIES_LOG2).alias("users"))
        .agg(sort_array(collect_list(struct("ad_id", "users"))).alias("ads"))
    )
    remaining_ads = F.slice("ads", col("position") + 2, top)
    pairs = audience_sketches.select("ads", posexplode("ads").alias("position", "a"))
    pairs = pairs.select("a", explode(remaining_ads).alias("b"))
    union_size = theta_sketch_estimate(
        theta_union("a.users", "b.users", SKETCH_ENTRIES_LOG2)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return pairs.select(
        col("a.ad_id").alias("ad_a"),
        col("b.ad_id").alias("ad_b"),
        union_size.alias("union_estimate"),
        least(intersection_size, union_size).alias("overlap_estimate"),
    )
