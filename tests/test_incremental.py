"""The incremental leaderboard equals the batch leaderboard and reruns are idempotent."""

from __future__ import annotations

import os

from eventide.plans import behavior
from eventide.plans.incremental import run_incremental, seq_slices, window_counts
from eventide.sources.tables import read_user_behavior
from tests.compare import assert_same_rows, spark_rows


def test_slices_merge_to_batch_result(spark, sf001, scratch):
    table = os.path.join(scratch, "board")
    bounds = seq_slices(read_user_behavior(spark, sf001), 4)
    merged = spark_rows(run_incremental(spark, sf001, table, bounds))
    assert_same_rows(merged, spark_rows(behavior.hot_items_leaderboard(spark, sf001, 1)))
    again = spark_rows(run_incremental(spark, sf001, table, bounds[1:2]))
    assert_same_rows(again, merged)


def test_partial_feed_then_rest(spark, sf0001, scratch):
    table = os.path.join(scratch, "board")
    bounds = seq_slices(read_user_behavior(spark, sf0001), 3)
    first = run_incremental(spark, sf0001, table, bounds[:1])
    assert first.count() > 0
    final = spark_rows(run_incremental(spark, sf0001, table, bounds[1:]))
    assert_same_rows(final, spark_rows(behavior.hot_items_leaderboard(spark, sf0001, 1)))


def test_equal_counts_of_neighbouring_windows_are_one_row(spark):
    # made-up views: one before midnight, and two of another item in one slide
    views = spark.createDataFrame([(1, 86400 - 600), (2, 7200), (2, 7201)], "item_id bigint, epoch_s bigint")
    rows = window_counts(views).select("item_id", "view_count", "_first", "_last", "window_day").collect()
    assert sorted((*r[:4], str(r[4])) for r in rows) == [(1, 1, 287, 287, "1970-01-01"), (1, 1, 288, 298, "1970-01-02"), (2, 2, 25, 36, "1970-01-01")]
