"""What shoppers do one step after another: visits, returns, next views, and the way to a purchase.

One account may hold a large part of the feed, so no step sorts all rows of a
shopper. Rows are summed or ordered per shopper and time block, and only one
row per block is carried on from block to block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import event_time, floor_div, utc_day
from eventide.operators import filters
from eventide.operators.ranking import top_n
from eventide.operators.sequences import first_follower
from eventide.sources.tables import read_user_behavior

SESSION_GAP_S = 1800
NEXT_VIEW_S = 3600
HISTORY_BLOCK_S = 86_400


def sessions(behavior: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Visits of each shopper: a new one starts ``gap_s`` or more after the shopper's last action.

    Returns user_id, session_start, session_end, actions, views, purchases and
    items (different ones). Two actions in one block of ``gap_s`` seconds always
    belong to one visit, so only a shopper's blocks are put in order.
    """
    rows = behavior.where(filters.present("user_id", "epoch_s"))
    rows = rows.select("user_id", "item_id", "behavior", "epoch_s", floor_div("epoch_s", gap_s).alias("_block"))
    blocks = rows.groupBy("user_id", "_block").agg(F.min("epoch_s").alias("_first"), F.max("epoch_s").alias("_last"))
    in_order = Window.partitionBy("user_id").orderBy("_block")
    before = F.lag("_last").over(in_order)
    starts = F.when(before.isNull() | (F.col("_first") - before >= gap_s), F.col("_first"))
    blocks = blocks.withColumn("_starts", starts)
    blocks = blocks.withColumn("_start", F.last("_starts", ignorenulls=True).over(in_order))

    per_item = rows.groupBy("user_id", "_block", "item_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(filters.is_page_view()).alias("views"),
        F.count_if(F.col("behavior") == F.lit(filters.BUY)).alias("purchases"),
    )
    per_item = per_item.join(blocks.select("user_id", "_block", "_start", "_last"), ["user_id", "_block"])
    sums = [F.sum(c).alias(c) for c in ("actions", "views", "purchases")]
    per_item = per_item.groupBy("user_id", "_start", "item_id").agg(F.max("_last").alias("_last"), *sums)
    visits = per_item.groupBy("user_id", "_start").agg(F.max("_last").alias("_last"), *sums, F.count("item_id").alias("items"))
    return visits.select(
        "user_id",
        event_time("_start").alias("session_start"),
        event_time("_last").alias("session_end"),
        "actions",
        "views",
        "purchases",
        "items",
    )


def user_sessions(spark: SparkSession, folder: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Each shopper's actions split into visits, one row per visit."""
    return sessions(read_user_behavior(spark, folder), gap_s)


def retention(behavior: DataFrame) -> DataFrame:
    """Shoppers by the UTC day of their first page view, and how many viewed again on each later day.

    Returns cohort_day, days_later, cohort_users, active_users and retention. A
    shopper is reduced to the set of their days before anything else.
    """
    views = filters.page_views(behavior, key="user_id")
    days = views.groupBy("user_id").agg(F.collect_set(utc_day("epoch_s")).alias("_days"))
    active = days.select(F.array_min("_days").alias("cohort_day"), F.explode("_days").alias("_day"))
    active = active.groupBy("cohort_day", F.date_diff("_day", "cohort_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    first_day = F.when(F.col("days_later") == 0, F.col("active_users"))
    active = active.withColumn("cohort_users", F.max(first_day).over(Window.partitionBy("cohort_day")))
    share = F.col("active_users") / F.col("cohort_users")
    return active.select("cohort_day", "days_later", "cohort_users", "active_users", share.alias("retention"))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's new viewers that came back on each later day."""
    return retention(read_user_behavior(spark, folder))


def next_items(behavior: DataFrame, n: int = 3, horizon_s: int = NEXT_VIEW_S) -> DataFrame:
    """For each item, the ``n`` other items that most shoppers viewed right after it.

    A move counts if the next view comes less than ``horizon_s`` later, and once
    for each shopper. Returns item_id, rank, next_item_id and users.
    """
    views = filters.page_views(behavior).where(F.col("user_id").isNotNull())
    every = F.lit(True)
    followed = first_follower(views, "user_id", "epoch_s", "seq", every, every, horizon_s, payload=["item_id"])
    moves = followed.select("user_id", "item_id", F.col("match.item_id").alias("next_item_id"))
    moves = moves.where(F.col("item_id") != F.col("next_item_id")).distinct()
    users = moves.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("users"))
    return top_n(users, ["item_id"], "users", "next_item_id", n).select("item_id", "rank", "next_item_id", "users")


def next_viewed_items(spark: SparkSession, folder: str, n: int = 3, horizon_s: int = NEXT_VIEW_S) -> DataFrame:
    """The items most often viewed next, ranked for each item."""
    return next_items(read_user_behavior(spark, folder), n, horizon_s)


def views_before_purchases(behavior: DataFrame, block_s: int = HISTORY_BLOCK_S) -> DataFrame:
    """Every purchase with the shopper's earlier views of the item: their number and the latest one.

    Views in the purchase's own block are counted in (time, seq) order. Those of
    earlier blocks come from one row per shopper, item and block.
    """
    pair = ["user_id", "item_id"]
    is_buy = F.col("behavior") == F.lit(filters.BUY)
    rows = behavior.where((filters.is_page_view() | is_buy) & filters.present(*pair, "epoch_s"))
    rows = rows.select(*pair, "seq", "epoch_s", is_buy.alias("_buy"), floor_div("epoch_s", block_s).alias("_block"))
    view = F.when(~F.col("_buy"), F.struct("epoch_s", "seq"))

    earlier = Window.partitionBy(*pair, "_block").orderBy("epoch_s", "seq").rowsBetween(Window.unboundedPreceding, -1)
    buys = rows.select("*", F.count(view).over(earlier).alias("_n"), F.max(view).over(earlier).alias("_view")).where("_buy")

    blocks = rows.groupBy(*pair, "_block").agg(
        F.count(view).alias("_n"), F.max(view).alias("_view"), F.bool_or("_buy").alias("_any_buy")
    )
    earlier = Window.partitionBy(*pair).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        *pair, "_block", "_any_buy", F.sum("_n").over(earlier).alias("_n_before"), F.max("_view").over(earlier).alias("_view_before")
    ).where("_any_buy")

    latest = F.coalesce("_view", "_view_before")
    return buys.join(carried, [*pair, "_block"]).select(
        F.col("seq").alias("buy_seq"),
        *pair,
        F.col("epoch_s").alias("buy_epoch_s"),
        (F.col("_n") + F.coalesce("_n_before", F.lit(0))).alias("views_before"),
        latest["seq"].alias("last_view_seq"),
        (F.col("epoch_s") - latest["epoch_s"]).alias("seconds_since_view"),
    )


def purchase_view_history(spark: SparkSession, folder: str) -> DataFrame:
    """How many views, and how much time since the last one, each purchase took."""
    return views_before_purchases(read_user_behavior(spark, folder))
