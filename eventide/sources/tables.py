"""Batch readers for the raw feeds.

A feed folder holds one Parquet table per feed, named ``<feed>.parquet``. Every
reader applies the feed's declared schema, so nothing is inferred and a column
that changed type fails loudly instead of silently. Only the columns a query
selects are read, and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import schemas
from eventide.functions.time import event_time


def feed_path(folder: str, feed: str) -> str:
    return f"{folder.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read one feed with its fixed schema."""
    return spark.read.schema(schemas.FEEDS[feed]).parquet(feed_path(folder, feed))


def read_user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "user_behavior")


def read_access_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "access_log")


def read_login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "login_attempts")


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "order_lines")


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``, the instant ``epoch_s`` seconds after the epoch (null stays null)."""
    return df.withColumn("event_time", event_time("epoch_s"))


def scan_user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Every behaviour row as stored, plus its event time."""
    return with_event_time(read_user_behavior(spark, folder))


def scan_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every request as logged, plus its event time."""
    return with_event_time(read_access_log(spark, folder))


def scan_login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Every sign-in attempt as stored, plus its event time."""
    return with_event_time(read_login_attempts(spark, folder))
