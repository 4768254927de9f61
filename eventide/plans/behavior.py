"""Analyses of the behaviour feed: page-view windows, leaderboards and funnels.

Defaults follow the hot-items job: 1-hour windows sliding every 5 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import filters
from eventide.operators.ranking import SHARE, front_runners, in_shares, top_n, top_of_windows
from eventide.operators.windows import (
    BLOCK,
    PANE,
    assign_sliding_windows as assign_windows,
    in_windows,
    pane_of,
    sliding_counts,
    sliding_distinct_counts,
    sliding_sums,
    tumbling_counts,
)
from eventide.sources.tables import read_user_behavior

WINDOW_S = 3600
SLIDE_S = 300


def sliding_leaderboard(
    events: DataFrame,
    key: str,
    n: int,
    count_col: str,
    size_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    group: tuple[str, ...] = (),
) -> DataFrame:
    """Top ``n`` keys per sliding window (and ``group``) by event count, then key."""
    if not group:
        panes = events.groupBy(key, pane_of("epoch_s", slide_s).alias(PANE)).agg(F.count(F.lit(1)).alias(count_col))
        return top_of_windows(in_windows(panes, size_s, slide_s), key, count_col, n, size_s, slide_s)
    counts = sliding_counts(
        in_shares(events, key), [*group, SHARE, key], "epoch_s", size_s, slide_s, count_col,
        near=[*group, SHARE], pick=lambda sums: front_runners(sums, group, key, count_col, n),
    )
    # a group's windows of one block are in one task already
    ranked = top_n(counts, ["window_end", BLOCK, *group], count_col, key, n)
    return ranked.select("window_end", *group, "rank", key, count_col)


def hot_items(behavior: DataFrame, n: int = 1, size_s: int = WINDOW_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Per window, the ``n`` most viewed items: window_end, rank, item_id, view_count."""
    return sliding_leaderboard(filters.page_views(behavior), "item_id", n, "view_count", size_s, slide_s)


def filter_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views that can be counted, with the feed's own columns."""
    return filters.page_views(read_user_behavior(spark, folder))


def assign_sliding_windows(
    spark: SparkSession, folder: str, size_s: int = WINDOW_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Each countable page view once per window that contains it."""
    views = filter_page_views(spark, folder)
    return assign_windows(views, "epoch_s", size_s, slide_s, keep=["seq", "item_id"])


def item_view_counts(
    spark: SparkSession, folder: str, size_s: int = WINDOW_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Page views per item and sliding window: window_end, item_id, view_count."""
    views = filter_page_views(spark, folder)
    return sliding_counts(views, ["item_id"], "epoch_s", size_s, slide_s, "view_count")


def hot_items_leaderboard(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The hot-items leaderboard over a feed folder."""
    return hot_items(read_user_behavior(spark, folder), n)


def category_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per category (each row's own category) and sliding window."""
    views = filters.page_views(read_user_behavior(spark, folder), key="category_id")
    return sliding_counts(views, ["category_id"], "epoch_s", WINDOW_S, SLIDE_S, "view_count")


def hot_categories(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per window, the ``n`` most viewed categories."""
    views = filters.page_views(read_user_behavior(spark, folder), key="category_id")
    return sliding_leaderboard(views, "category_id", n, "view_count")


def hot_items_per_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per window and category, the ``n`` most viewed items."""
    behavior = read_user_behavior(spark, folder)
    views = filters.page_views(behavior).where(F.col("category_id").isNotNull())
    return sliding_leaderboard(views, "item_id", n, "view_count", group=("category_id",))


def hot_viewers(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per window, the ``n`` users with the most page views (scraper watch)."""
    views = filters.page_views(read_user_behavior(spark, folder), key="user_id")
    return sliding_leaderboard(views, "user_id", n, "view_count")


def hot_bought_items(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per window, the ``n`` items bought most often."""
    buys = filters.behavior_events(read_user_behavior(spark, folder), filters.BUY)
    return sliding_leaderboard(buys, "item_id", n, "buy_count")


def hourly_hot_items(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per UTC clock hour, the ``n`` most viewed items."""
    views = filter_page_views(spark, folder)
    counts = tumbling_counts(views, ["item_id"], "epoch_s", 3600, "view_count")
    ranked = top_n(counts, ["window_end"], "view_count", "item_id", n)
    return ranked.select("window_end", "rank", "item_id", "view_count")


def item_behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and sliding window, the count of each exact shopping action."""
    rows = read_user_behavior(spark, folder).where(filters.present("item_id", "epoch_s"))
    measures = {
        f"{b}_count": (F.col("behavior") == F.lit(b)).cast("int") for b in filters.BEHAVIORS
    }
    rows = rows.where(F.col("behavior").isin(*filters.BEHAVIORS))
    return sliding_sums(rows, ["item_id"], "epoch_s", WINDOW_S, SLIDE_S, measures)


def window_view_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per sliding window: views, distinct items and distinct users viewing."""
    views = filter_page_views(spark, folder)
    out = sliding_distinct_counts(views, "epoch_s", WINDOW_S, SLIDE_S, ["item_id", "user_id"], "views")
    return out.select(
        "window_end",
        "views",
        F.col("distinct_item_id").alias("distinct_items"),
        F.col("distinct_user_id").alias("distinct_users"),
    )


def item_leaderboard_report(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The hot-items leaderboard as one fixed-layout text report per window."""
    from eventide.functions.text import ITEM_LABEL
    from eventide.operators.reports import leaderboard_report

    return leaderboard_report(hot_items_leaderboard(spark, folder, n), "item_id", ITEM_LABEL, "view_count")
