"""Sums that stay the same over a run of windows, and leaderboards made from them; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.operators.ranking import contenders, sure_sums
from eventide.operators.sequences import first_follower
from eventide.operators.windows import sliding_counts, steady_sums
from eventide.plans.behavior import sliding_leaderboard

WINDOWS = "key string, n bigint, _first bigint, _last bigint"


def test_sums_change_only_where_rows_enter_or_leave(spark):
    rows = spark.createDataFrame([("a", 2, 1, 120), ("a", 1, 101, 220), ("b", 1, 1900, 2019), ("late", 5, 10, 9)], WINDOWS)
    runs = sorted(tuple(r) for r in steady_sums(rows, ["key"], ["n"], 600, 5).select("key", "_first", "_last", "n").collect())
    # the second key crosses the edge of a block
    assert runs == [("a", 1, 100, 2), ("a", 101, 120, 3), ("a", 121, 220, 1), ("b", 1900, 1919, 1), ("b", 1920, 2019, 1)]


def test_keys_that_cannot_win_are_left_out(spark):
    rows = spark.createDataFrame([("top", 9, 1, 120)] + [(f"k{i}", 1, 1, 120) for i in range(50)], WINDOWS)
    sums = steady_sums(rows, ["key"], ["n"], 600, 5)
    left = contenders(sums, rows, "key", "n", 1, 60).where(F.col("_first").between(60, 119))
    assert {r.key for r in left.collect()} == {"top"}


def spread_finely(spark, rows, total, task=F.spark_partition_id):
    """Whether there are ``total`` rows, of which no task holds a quarter of a usual partition."""
    per_task = [r["count"] for r in rows.groupBy(task()).count().collect()]
    shuffled_into = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return sum(per_task) == total and max(per_task) < total / shuffled_into / 4


def test_no_task_holds_a_large_share_of_many_keys(spark):
    events = spark.range(20000).select(F.col("id").alias("key"), (F.col("id") % 900).alias("epoch_s"))
    assert spread_finely(spark, sliding_counts(events, ["key"], "epoch_s", 300, 300), 20000)


def test_no_task_holds_a_large_share_of_the_sums_that_rule_keys_out(spark):
    rows = spark.range(20000).select(F.col("id").alias("key"), F.lit(1).alias("n"), F.lit(6).alias("_first"), F.lit(11).alias("_last"))
    assert spread_finely(spark, sure_sums(rows, "key", "n", 6), 20000)


def test_no_task_holds_a_large_share_of_many_sequences(spark):
    events = spark.range(20000).select(F.col("id").alias("key"), F.col("id").alias("seq"), F.lit(0).alias("epoch_s"))
    assert spread_finely(spark, first_follower(events, "key", "epoch_s", "seq", F.lit(True), F.lit(False), 900, []), 20000)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_events_are_shuffled_once(spark):
    events = spark.range(100).select(F.col("id").alias("key"), F.col("id").alias("epoch_s"))
    assert shuffles(sliding_counts(events, ["key"], "epoch_s", 60, 5)) == 1


@pytest.mark.parametrize("n", [1, 3])
def test_leaderboard_per_group_equals_brute_force(spark, n):
    rng = random.Random(n)
    # one large group, a missing one, equal counts and repeated events
    events = [(rng.choice(["big", "big", "big", "small", None]), rng.randrange(60), rng.randrange(-700, 700)) for _ in range(1500)] * 2
    windows: dict[tuple, Counter] = {}
    for group, key, second in events:
        for end in range(second // 5 + 1, second // 5 + 13):
            windows.setdefault((end * 5, group), Counter())[key] += 1
    expected = {
        (*window, rank, key, count)
        for window, counts in windows.items()
        for rank, (key, count) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:n], 1)
    }
    rows = spark.createDataFrame(events, "shop string, key int, epoch_s bigint")
    board = sliding_leaderboard(rows, "key", n, "views", 60, 5, group=("shop",))
    # sums are shuffled, not their rows per window
    assert shuffles(board) == 2
    assert "hashpartitioning(window_end" not in board._jdf.queryExecution().executedPlan().toString()
    found = [tuple(r) for r in board.withColumn("window_end", F.unix_seconds("window_end")).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected


def test_counts_of_odd_events_equal_brute_force(spark):
    rng = random.Random(5)
    # repeated events, a missing key, an empty one, a missing time, times around zero, and events that come after their windows
    events = [(rng.choice(["hot", "hot", "hot", "", None, "rare"]), rng.randrange(-700, 700), rng.choice([None, None, -20, 90])) for _ in range(500)]
    events += events[:50] + [("hot", None, None)]
    expected: Counter = Counter()
    for key, second, first_end in events:
        if second is not None:
            ends = range(second // 5 + 1, second // 5 + 13)
            expected.update((end * 5, key) for end in ends if first_end is None or end >= first_end)
    rows = spark.createDataFrame(events, "key string, epoch_s bigint, open_from bigint")
    counts = sliding_counts(rows, ["key"], "epoch_s", 60, 5, first_end=F.col("open_from"))
    found = [tuple(r) for r in counts.select(F.unix_seconds("window_end"), "key", "view_count").collect()]
    assert len(found) == len(expected)
    assert {(end, key): count for end, key, count in found} == expected


@pytest.mark.parametrize("n", [1, 3])
def test_leaderboard_equals_brute_force(spark, n):
    rng = random.Random(n)
    events = [(f"k{int(rng.paretovariate(0.7)) % 40}", rng.randrange(-200, 400)) for _ in range(600)]
    windows: dict[int, Counter] = {}
    for key, second in events:
        for end in range(second // 5 + 1, second // 5 + 13):
            windows.setdefault(end * 5, Counter())[key] += 1
    expected = {
        (end, rank, key, count)
        for end, counts in windows.items()
        for rank, (key, count) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:n], 1)
    }
    board = sliding_leaderboard(spark.createDataFrame(events, "key string, epoch_s bigint"), "key", n, "views", 60, 5)
    assert {tuple(r) for r in board.withColumn("window_end", F.unix_seconds("window_end")).collect()} == expected
