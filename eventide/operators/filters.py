"""Row selections of the analyses.

Comparisons are exact: case and white space matter, so 'PV', 'pv ' and
'Failed' select nothing. Rows without the key or the time an analysis needs are
skipped, never errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_VIEW = "pv"
BUY = "buy"
FAILED = "failed"
SUCCESS = "success"
# The account id of requests without a sign-in.
NOT_SIGNED_IN = "-"
# The shopping actions of the behaviour feed, in funnel order.
BEHAVIORS = ("pv", "cart", "fav", "buy", "click")


def present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_page_view() -> Column:
    return F.col("behavior") == F.lit(PAGE_VIEW)


def is_failure() -> Column:
    return F.col("result") == F.lit(FAILED)


def page_views(behavior: DataFrame, key: str = "item_id") -> DataFrame:
    """Countable page views: behaviour exactly 'pv' with ``key`` and time present."""
    return behavior.where(is_page_view() & present(key, "epoch_s"))


def behavior_events(behavior: DataFrame, action: str, key: str = "item_id") -> DataFrame:
    """Rows of one exact behaviour with ``key`` and time present."""
    return behavior.where((F.col("behavior") == F.lit(action)) & present(key, "epoch_s"))


def requests(access: DataFrame, key: str = "url") -> DataFrame:
    """Requests of any method with ``key`` and time present."""
    return access.where(present(key, "epoch_s"))


def failed_logins(attempts: DataFrame, key: str = "user_id") -> DataFrame:
    """Failed sign-ins: result exactly 'failed' with ``key`` and time present."""
    return attempts.where(is_failure() & present(key, "epoch_s"))
