"""Approximate window counts and leaderboards with bounded error (see operators.approx)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import filters
from eventide.operators.approx import approx_leaderboard, pruned_sliding_counts
from eventide.plans import access, behavior
from eventide.sources.tables import read_access_log, read_user_behavior


def approx_item_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Item view counts per sliding hour, each within 0.001 of the window total."""
    views = filters.page_views(read_user_behavior(spark, folder))
    return pruned_sliding_counts(views, "item_id", "epoch_s", behavior.WINDOW_S, behavior.SLIDE_S)


def approx_url_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """URL request counts per sliding 10 minutes, each within 0.001 of the window total."""
    reqs = filters.requests(read_access_log(spark, folder))
    return pruned_sliding_counts(reqs, "url", "epoch_s", access.WINDOW_S, access.SLIDE_S)


def approx_hot_items(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Approximate top ``n`` items per sliding hour with guaranteed heavy hitters."""
    views = filters.page_views(read_user_behavior(spark, folder))
    return approx_leaderboard(views, "item_id", "epoch_s", behavior.WINDOW_S, behavior.SLIDE_S, n)


def approx_hot_urls(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Approximate top ``n`` URLs per sliding 10 minutes with guaranteed heavy hitters."""
    reqs = filters.requests(read_access_log(spark, folder))
    return approx_leaderboard(reqs, "url", "epoch_s", access.WINDOW_S, access.SLIDE_S, n)
