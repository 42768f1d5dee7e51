"""Shopper behavior analytics and predictions."""

from eventlens.jobs.shoppers.baskets import items_bought_together
from eventlens.jobs.shoppers.profiles import stream_user_profiles, user_profiles
from eventlens.jobs.shoppers.propensity import purchase_propensity
from eventlens.jobs.shoppers.purchases import (
    cart_abandonment,
    purchase_funnel,
    stream_cart_abandonment,
)
from eventlens.jobs.shoppers.recommendations import item_recommendations
from eventlens.jobs.shoppers.segments import user_segments
from eventlens.jobs.shoppers.sessions import stream_user_sessions, user_sessions

__all__ = [
    "cart_abandonment",
    "item_recommendations",
    "items_bought_together",
    "purchase_funnel",
    "purchase_propensity",
    "stream_cart_abandonment",
    "stream_user_profiles",
    "stream_user_sessions",
    "user_profiles",
    "user_segments",
    "user_sessions",
]
