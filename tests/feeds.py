"""Write small made-up feed tables into a folder, the way the jobs receive them."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from eventide import schemas

# 2025-06-02 00:00:00 UTC, where the made-up feeds start.
SAMPLE_EPOCH = 1748822400


def write_feed(spark: SparkSession, folder: str, feed: str, rows: list[tuple]) -> None:
    """Write ``rows`` (without seq; their position becomes seq) as ``<feed>.parquet``."""
    with_seq = [(i + 1, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(with_seq, schemas.FEEDS[feed]).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{feed}.parquet"))


def write_all(spark: SparkSession, folder: str, **feeds: list[tuple]) -> str:
    for feed in schemas.FEEDS:
        write_feed(spark, folder, feed, feeds.get(feed, []))
    return folder
