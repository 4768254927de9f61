"""Tables stored as folders, feeds without usable rows, and strictly shaped times."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.time import utc_text_seconds
from eventide.plans.incremental import run_incremental
from eventide.plans.jobs import run_order_timeout_monitor


def test_a_feed_without_creates_has_no_outcomes(spark, scratch):
    # invented lines
    lines = [(1, "od1,2,2025-06-02 10:00:00,5.0"), (2, "broken")]
    spark.createDataFrame(lines, "seq long, value string").write.parquet(f"{scratch}/order_lines.parquet")
    assert run_order_timeout_monitor(spark, scratch, f"{scratch}/out").count() == 0


def test_a_slice_without_views_changes_nothing(spark, scratch):
    rows = [(0, 1, 7, 1, "pv", 1748822400), (1, 1, 7, 1, "buy", 1748822401)]
    schema = "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/user_behavior.parquet")
    once = run_incremental(spark, scratch, f"{scratch}/one", [(0, 1)]).count()
    assert run_incremental(spark, scratch, f"{scratch}/two", [(0, 1), (1, 2)]).count() == once == 12


def test_a_feed_without_views_has_an_empty_leaderboard(spark, scratch):
    schema = "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long"
    spark.createDataFrame([(0, 1, 7, 1, "buy", 1748822400)], schema).write.parquet(f"{scratch}/user_behavior.parquet")
    assert run_incremental(spark, scratch, f"{scratch}/board", [(0, 1)]).collect() == []


def test_overlapping_slices_are_refused(spark, scratch):
    rows = [(i, 1, 7, 1, "pv", 1748822400 + i) for i in range(4)]
    schema = "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/user_behavior.parquet")
    run_incremental(spark, scratch, f"{scratch}/board", [(0, 2)])
    with pytest.raises(ValueError, match="overlaps"):
        run_incremental(spark, scratch, f"{scratch}/board", [(0, 4)])
    merged = run_incremental(spark, scratch, f"{scratch}/board", [(0, 2), (2, 4)])
    assert {r.view_count for r in merged.collect()} == {4}


def test_times_have_exactly_one_shape(spark):
    texts = ["2025-06-02 00:00:00", "+12025-06-02 00:00:00", "-2025-06-02 00:00:00", "2025-06-02 00:00:00\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(utc_text_seconds(F.col("t")).alias("s")).collect()
    assert [r.s for r in rows] == [1748822400, None, None, None, None]
