"""Approximate counts and leaderboards stay inside their error bounds."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from eventide.operators.approx import approx_leaderboard, pruned_sliding_counts
from eventide.operators.windows import sliding_counts
from eventide.plans import approximate, behavior

BASE = 1_748_822_400  # 2025-06-02 00:00:00 UTC, a multiple of 300


def dense_views(spark):
    # Made-up views: one pane dominated by item 1 with a long tail of single views,
    # a few mid-sized items, and a sparse later pane.
    rows = [(1, BASE + 10) for _ in range(1500)]
    rows += [(1000 + i, BASE + 20) for i in range(1000)]
    rows += [(7, BASE + 30)] * 3 + [(8, BASE + 40)] * 2
    rows += [(9, BASE + 400), (9, BASE + 401), (10, BASE + 402)]
    return spark.createDataFrame(rows, "item_id bigint, epoch_s bigint")


def _by_window(df, key, count):
    out = defaultdict(dict)
    for r in df.select(F.unix_seconds("window_end").alias("w"), key, count).collect():
        out[r["w"]][r[key]] = r[count]
    return out


def test_pruned_counts_within_bound_and_complete(spark):
    views = dense_views(spark)
    exact = _by_window(sliding_counts(views, ["item_id"], "epoch_s", 3600, 300, "view_count"), "item_id", "view_count")
    approx = _by_window(pruned_sliding_counts(views, "item_id", "epoch_s", 3600, 300), "item_id", "view_count")
    pruned_somewhere = False
    for w, counts in exact.items():
        total = sum(counts.values())
        got = approx.get(w, {})
        for item, c in got.items():
            assert item in counts, "approximation names an item without views"
            assert abs(c - counts[item]) <= 0.001 * total
        for item, c in counts.items():
            if c >= 0.002 * total:
                assert item in got
        if total < 500:
            assert got == counts
        pruned_somewhere |= len(got) < len(counts)
    assert pruned_somewhere, "the dense pane should drop its long tail"


def test_approx_leaderboard_keeps_heavy_hitters(spark):
    views = dense_views(spark)
    exact = _by_window(sliding_counts(views, ["item_id"], "epoch_s", 3600, 300, "view_count"), "item_id", "view_count")
    board = approx_leaderboard(views, "item_id", "epoch_s", 3600, 300, n=3)
    listed = defaultdict(list)
    for r in board.select(F.unix_seconds("window_end").alias("w"), "rank", "item_id").collect():
        listed[r["w"]].append(r["item_id"])
    for w, counts in exact.items():
        total = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c_n = ranked[2] if len(ranked) >= 3 else 0
        assert len(listed[w]) <= 3
        for item in listed[w]:
            assert counts[item] >= c_n - 0.002 * total
        for item, c in counts.items():
            if c > c_n + 0.002 * total:
                assert item in listed[w]


def test_sparse_feed_is_exact(spark, sf001):
    approx = approximate.approx_item_view_counts(spark, sf001)
    exact = behavior.item_view_counts(spark, sf001)
    assert approx.exceptAll(exact).count() == 0
    assert exact.exceptAll(approx).count() == 0
