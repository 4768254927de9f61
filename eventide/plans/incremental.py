"""Incremental hot-items leaderboard, merged one slice of the behaviour feed at a time.

The table folder holds two tables:

* ``counts``: per-window item view counts of each slice, under
  ``slice=<lo>_<hi>/window_day=<day>``. Neighbouring windows in which an item has
  the same count are one row, with the first and the last of their ends. A run overwrites only its own slice's
  folder, so rerunning a slice replaces identical counts.
  Slices may not overlap, as shared rows would count twice.
* ``leaderboard``: the ranked rows, partitioned by the UTC day of the window
  end. A run rewrites only the days its slice touched, from the counts of all
  slices for those days (dynamic partition overwrite), so late rows rewrite
  the windows they change and stale ranks disappear.

Each run reads the new slice once and the stored counts of the touched days
only; the feed seen earlier is never reread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_div
from eventide.operators import filters
from eventide.operators.ranking import top_of_windows
from eventide.operators.windows import FIRST, LAST, PANE, in_windows, pane_of, steady_sums
from eventide.plans.behavior import SLIDE_S, WINDOW_S
from eventide.session import run_dir
from eventide.sources.tables import read_user_behavior

LEADERBOARD_COLUMNS = ["window_end", "rank", "item_id", "view_count"]


def _window_day(ts: str):
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def window_counts(views: DataFrame) -> DataFrame:
    """Views per item, once for each run of windows of one day in which they stay the same."""
    panes = views.groupBy("item_id", pane_of("epoch_s", SLIDE_S).alias(PANE)).agg(F.count(F.lit(1)).alias("view_count"))
    sums = steady_sums(in_windows(panes, WINDOW_S, SLIDE_S), ["item_id"], ["view_count"], WINDOW_S, SLIDE_S)
    per_day = 86400 // SLIDE_S
    days = F.explode(F.sequence(floor_div(FIRST, per_day), floor_div(LAST, per_day))).alias("_day")
    begin = F.col("_day") * per_day
    return sums.select("*", days).select(
        "item_id",
        "view_count",
        F.greatest(FIRST, begin).alias(FIRST),
        F.least(F.col(LAST), begin + (per_day - 1)).alias(LAST),
        F.date_from_unix_date(F.col("_day").cast("int")).alias("window_day"),
    )


def stored_slices(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """Bounds of the slices stored below ``path``."""
    try:
        names = spark.read.schema("slice string").parquet(path).distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [tuple(map(int, r.slice.split("_"))) for r in names]


def refuse_overlap(spark: SparkSession, path: str, lo: int, hi: int) -> None:
    """Raise an error if another slice stored below ``path`` shares rows with this one."""
    for other in stored_slices(spark, path):
        if other != (lo, hi) and lo < other[1] and other[0] < hi:
            raise ValueError(f"slice {lo} to {hi} overlaps the merged slice {other[0]} to {other[1]}")


def merge_slice(
    spark: SparkSession, behavior: DataFrame, lo: int, hi: int, table: str, n: int = 1
) -> None:
    """Add the rows with ``lo <= seq < hi`` to the leaderboard table at ``table``.

    A slice may be merged again, but may not overlap another one.
    """
    refuse_overlap(spark, f"{table}/counts", lo, hi)
    rows = behavior.where((F.col("seq") >= lo) & (F.col("seq") < hi))
    counts = window_counts(filters.page_views(rows))
    slice_path = f"{table}/counts/slice={lo}_{hi}"
    counts.write.mode("overwrite").partitionBy(
        "window_day"
    ).parquet(slice_path)
    # The touched days: one value per day, a small list.
    days = [r[0] for r in spark.read.schema(counts.schema).parquet(slice_path).select("window_day").distinct().collect()]
    if not days:
        return
    stored = spark.read.schema(counts.schema).parquet(f"{table}/counts").where(F.col("window_day").isin(days))
    ranked = top_of_windows(stored.drop("window_day"), "item_id", "view_count", n, WINDOW_S, SLIDE_S)
    ranked = ranked.withColumn("window_day", _window_day("window_end"))
    (
        ranked.select(*LEADERBOARD_COLUMNS, "window_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_day")
        .parquet(f"{table}/leaderboard")
    )


def run_incremental(
    spark: SparkSession, folder: str, table: str, bounds: Sequence[tuple[int, int]], n: int = 1
) -> DataFrame:
    """Merge each (lo, hi) slice of seq in order; return the leaderboard after the last."""
    behavior = read_user_behavior(spark, folder)
    for lo, hi in bounds:
        merge_slice(spark, behavior, lo, hi, table, n)
    # a feed without any view has written no window yet
    schema = "window_end timestamp, rank int, item_id bigint, view_count bigint, window_day date"
    spark.createDataFrame([], schema).write.mode("append").partitionBy("window_day").parquet(f"{table}/leaderboard")
    return spark.read.schema(schema).parquet(f"{table}/leaderboard").select(*LEADERBOARD_COLUMNS)


def seq_slices(df: DataFrame, parts: int) -> list[tuple[int, int]]:
    """``parts`` consecutive seq ranges of about equal row counts, covering every row."""
    cuts = df.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.001)
    edges = [-(2**63), *sorted({int(c) for c in cuts}), 2**63 - 1]
    return list(zip(edges[:-1], edges[1:]))


def hot_items_incremental(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """The feed merged as ``parts`` consecutive slices; the final leaderboard table."""
    bounds = seq_slices(read_user_behavior(spark, folder), parts)
    return run_incremental(spark, folder, f"{run_dir(spark, 'hot_items_incremental')}/table", bounds)
