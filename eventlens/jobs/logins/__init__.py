"""Detect attacks on user accounts."""

from eventlens.jobs.logins.addresses import (
    login_attack_rings,
    login_fail_by_ip,
    stream_login_fail_by_ip,
)
from eventlens.jobs.logins.failures import (
    login_fail_burst,
    login_fail_consecutive,
    login_fail_pattern,
    stream_login_fail_burst,
    stream_login_fail_consecutive,
    stream_login_fail_pattern,
)
from eventlens.jobs.logins.takeovers import (
    login_takeover_alerts,
    stream_login_takeover_alerts,
)
from eventlens.jobs.logins.watch_list import save_user_risk_daily, user_risk_daily

__all__ = [
    "login_attack_rings",
    "login_fail_burst",
    "login_fail_by_ip",
    "login_fail_consecutive",
    "login_fail_pattern",
    "login_takeover_alerts",
    "save_user_risk_daily",
    "stream_login_fail_burst",
    "stream_login_fail_by_ip",
    "stream_login_fail_consecutive",
    "stream_login_fail_pattern",
    "stream_login_takeover_alerts",
    "user_risk_daily",
]
