"""The current status of every order, merged one slice of the raw order feed at a time.

The table folder holds three tables:

* ``changes``: one row per order and slice, under ``slice=<lo>_<hi>``. A run
  overwrites only its own slice, so a rerun changes nothing.
* ``rejects``: the slice's unusable lines with their reason, stored likewise.
* ``status``: one row per order, merged from all slices' changes.

Each run reads its slice of the feed once; earlier lines are never read again.
A line counts by its own time, so the order in which slices or lines arrive
doesn't matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import orders as order_fn
from eventide.functions.time import event_time
from eventide.plans.incremental import refuse_overlap, seq_slices
from eventide.plans.orders import rejects
from eventide.session import run_dir
from eventide.sources.tables import read_order_lines


def order_changes(parsed: DataFrame) -> DataFrame:
    """Per order: its latest usable line by (time, seq), its earliest time, and the number of lines."""
    line = F.struct("epoch_s", "seq", "status", "price")
    return order_fn.usable(parsed).groupBy("order_id").agg(
        F.max(line).alias("latest"), F.min("epoch_s").alias("first_s"), F.count(F.lit(1)).alias("line_count")
    )


def current_status(changes: DataFrame) -> DataFrame:
    """The changes of all slices merged into one row per order."""
    merged = changes.groupBy("order_id").agg(
        F.max("latest").alias("latest"), F.min("first_s").alias("first_s"), F.sum("line_count").alias("line_count")
    )
    return merged.select(
        "order_id",
        "latest.status",
        event_time("latest.epoch_s").alias("status_time"),
        "latest.price",
        event_time("first_s").alias("first_time"),
        "line_count",
    )


def merge_order_slice(spark: SparkSession, lines: DataFrame, lo: int, hi: int, table: str) -> DataFrame:
    """Merge the lines with ``lo <= seq < hi`` into the table at ``table`` and return its status rows.

    A slice may be merged again, but may not overlap another one.
    """
    refuse_overlap(spark, f"{table}/changes", lo, hi)
    parsed = order_fn.parse_order_lines(lines.where((F.col("seq") >= lo) & (F.col("seq") < hi)))
    rejects(parsed).write.mode("overwrite").parquet(f"{table}/rejects/slice={lo}_{hi}")
    changes = order_changes(parsed)
    changes.write.mode("overwrite").parquet(f"{table}/changes/slice={lo}_{hi}")
    status = current_status(spark.read.schema(changes.schema).parquet(f"{table}/changes"))
    status.write.mode("overwrite").parquet(f"{table}/status")
    return spark.read.schema(status.schema).parquet(f"{table}/status")


def run_order_status(spark: SparkSession, folder: str, table: str, bounds: Sequence[tuple[int, int]]) -> DataFrame:
    """Merge each (lo, hi) slice of seq in turn; return the status table after the last."""
    lines = read_order_lines(spark, folder)
    return [merge_order_slice(spark, lines, lo, hi, table) for lo, hi in bounds][-1]


def order_status_table_job(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """The order feed merged as ``parts`` consecutive slices; the final status of every order."""
    bounds = seq_slices(read_order_lines(spark, folder), parts)
    return run_order_status(spark, folder, f"{run_dir(spark, 'order_status_table_job')}/table", bounds)
