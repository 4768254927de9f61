"""Feed quality and lateness audits.

Lateness is measured in arrival order: a row's reference time is the largest
event time among rows with a smaller feed position, whatever their kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import orders as order_fn
from eventide.functions.time import utc_day
from eventide.operators import filters
from eventide.operators.lateness import prior_max
from eventide.operators.windows import sliding_counts
from eventide.plans import access as access_plans
from eventide.plans import behavior as behavior_plans
from eventide.sources.tables import (
    read_access_log,
    read_login_attempts,
    read_order_lines,
    read_user_behavior,
)

# Bound of the record-at-a-time stream: rows more than 5 s behind are late.
STREAM_DELAY_S = 5


def _feed_counts(name: str, df: DataFrame, time_missing, key_missing) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(time_missing).alias("null_time_rows"),
        F.count_if(~time_missing & key_missing).alias("null_key_rows"),
    ).select(F.lit(name).alias("table_name"), "row_count", "null_time_rows", "null_key_rows")


def ingest_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows read, rows without a time, and rows with a time but no key."""
    no_time = F.col("epoch_s").isNull()
    parts = [
        _feed_counts("user_behavior", read_user_behavior(spark, folder), no_time, F.col("item_id").isNull()),
        _feed_counts("access_log", read_access_log(spark, folder), no_time, F.col("url").isNull()),
        _feed_counts("login_attempts", read_login_attempts(spark, folder), no_time, F.col("user_id").isNull()),
    ]
    lines = order_fn.parse_order_lines(read_order_lines(spark, folder))
    parts.append(_feed_counts("order_lines", lines, F.col("reject_reason").isNotNull(), F.lit(False)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_behavior_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: rows, rows repeating an earlier payload, and distinct payloads."""
    rows = read_user_behavior(spark, folder).where(F.col("epoch_s").isNotNull())
    payload = ["user_id", "item_id", "category_id", "behavior", "epoch_s"]
    per_payload = rows.groupBy(*payload).agg(F.count(F.lit(1)).alias("_n"))
    return per_payload.groupBy(utc_day("epoch_s").alias("day")).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).alias("distinct_payloads"),
    )


def item_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Items seen under several categories, with their main category and its share."""
    rows = read_user_behavior(spark, folder).where(filters.present("item_id", "category_id"))
    per_cat = rows.groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("_n"))
    # Most rows first, then the smallest category: max of (count, -category).
    best = F.max(F.struct(F.col("_n"), (-F.col("category_id")).alias("_neg")))
    per_item = per_cat.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("category_count"), F.sum("_n").alias("_total"), best.alias("_best")
    )
    return per_item.where(F.col("category_count") >= 2).select(
        "item_id",
        "category_count",
        (-F.col("_best._neg")).cast("int").alias("main_category_id"),
        (F.col("_best._n") / F.col("_total")).alias("main_share"),
    )


def _late_rows(df: DataFrame, strictly_behind_by: int) -> DataFrame:
    timed = df.where(F.col("epoch_s").isNotNull())
    marked = prior_max(timed, "seq", "epoch_s", "max_prior_epoch_s")
    late = F.col("max_prior_epoch_s").isNotNull() & (
        F.col("epoch_s") < F.col("max_prior_epoch_s") - strictly_behind_by
    )
    return marked.where(late).withColumn("lag_s", F.col("max_prior_epoch_s") - F.col("epoch_s"))


def late_behavior_events(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour rows more than 5 s behind the largest event time seen before them."""
    late = _late_rows(read_user_behavior(spark, folder), STREAM_DELAY_S)
    return late.select("seq", "epoch_s", "max_prior_epoch_s", "lag_s")


def late_login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-in attempts behind the largest event time seen before them (equal is on time)."""
    late = _late_rows(read_login_attempts(spark, folder), 0)
    return late.select("seq", "user_id", "result", "epoch_s", "max_prior_epoch_s", "lag_s")


def _late_aware_counts(df: DataFrame, key: str, size_s: int, slide_s: int, keep) -> DataFrame:
    """Sliding counts where each event skips the windows already closed when it arrived.

    A window ending at e is closed once the largest prior time M satisfies
    e <= M - delay; the event counts in its windows with e > M - delay.
    """
    timed = df.where(F.col("epoch_s").isNotNull())
    marked = prior_max(timed, "seq", "epoch_s", "_m")
    counted = marked.where(keep)
    # First open window end index: floor((M - delay) / slide) + 1, in slides.
    open_from = F.when(
        F.col("_m").isNotNull(),
        F.floor((F.col("_m") - STREAM_DELAY_S) / F.lit(slide_s)).cast("bigint") + 1,
    )
    return sliding_counts(counted, [key], "epoch_s", size_s, slide_s, "view_count", first_end=open_from)


def late_aware_item_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Item view counts as a stream with a 5 s lateness bound produces them."""
    keep = filters.is_page_view() & F.col("item_id").isNotNull()
    return _late_aware_counts(
        read_user_behavior(spark, folder), "item_id", behavior_plans.WINDOW_S, behavior_plans.SLIDE_S, keep
    )


def late_aware_url_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """URL request counts as a stream with a 5 s lateness bound produces them."""
    return _late_aware_counts(
        read_access_log(spark, folder), "url", access_plans.WINDOW_S, access_plans.SLIDE_S,
        F.col("url").isNotNull(),
    )
