"""User journeys from promotion click to app install: conversion funnel and attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from eventlens.functions.times import DAY, HOUR, add_duration
from eventlens.operators.scans import over_following, over_preceding, by_time, scan
from eventlens.operators.sequences import funnel
from eventlens.sources.events import all_not_null

# Values of the behavior column.
CLICK = "CLICK"
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"

FUNNEL_STEPS = {
    "clicked": CLICK,
    "downloaded": DOWNLOAD,
    "installed": INSTALL,
    "uninstalled": UNINSTALL,
}


def marketing_funnel(marketing: DataFrame) -> DataFrame:
    """Count users who click, download, install and uninstall, grouped by first-click channel.

    Steps must occur in event-time order, on any channel and with no time limit. Each user is
    counted once per step, and users who never click are excluded.
    """
    steps = [col("behavior") == behavior for behavior in FUNNEL_STEPS.values()]
    counts = (
        count_if(col("reached") > index).alias(name)
        for index, name in enumerate(FUNNEL_STEPS)
    )
    return (
        funnel(
            _filter_known_user_events(marketing), ["user_id"], steps, keep=["channel"]
        )
        .groupBy("channel")
        .agg(*counts)
        .withColumn("install_rate", col("installed") / col("clicked"))
    )


def install_attribution(
    marketing: DataFrame,
    *,
    lookback: timedelta = DAY,
    uninstall_window: timedelta = HOUR
) -> DataFrame:
    """Attribute each install to the user's last click within ``lookback``, if there is one.

    ``quick_uninstall`` is true if an uninstall follows less than ``uninstall_window`` later.
    """
    behavior = col("behavior")
    installs = scan(
        _filter_known_user_events(marketing).filter(
            behavior.isin(CLICK, INSTALL, UNINSTALL)
        ),
        ["user_id"],
        by_time("seq"),
        click=over_preceding(
            F.max, when(behavior == CLICK, struct("ts", "seq", "channel"))
        ),
        uninstall_ts=over_following(F.min, when(behavior == UNINSTALL, col("ts"))),
    ).filter(behavior == INSTALL)
    attributed_click = when(
        col("ts") < add_duration("click.ts", lookback), col("click")
    )
    is_quick_uninstall = col("uninstall_ts") < add_duration("ts", uninstall_window)
    return installs.select(
        col("seq").alias("install_seq"),
        "user_id",
        col("ts").alias("install_ts"),
        attributed_click["ts"].alias("click_ts"),
        attributed_click["channel"].alias("click_channel"),
        coalesce(is_quick_uninstall, lit(False)).alias("quick_uninstall"),
    )


def _filter_known_user_events(marketing: DataFrame) -> DataFrame:
    return marketing.filter(all_not_null("ts") & (col("user_id") != ""))
