"""Visits, returns, next views, purchases, takeovers, price differences, paths and order status.

Each is compared with its reference SQL; the small feeds are made up for the test.
"""

from __future__ import annotations

import pytest

from eventide.plans import jobs, order_status, shoppers
from eventide.sources.tables import read_order_lines
from tests.compare import assert_same_rows, spark_rows
from tests.feeds import SAMPLE_EPOCH as T
from tests.feeds import write_all


def test_visits_end_after_the_gap_and_cross_block_edges(spark, scratch):
    seen = [(5, "pv", 1700), (5, "buy", 1900), (None, None, 3699), (6, "pv", 5499), (6, "PV", 5499)]
    folder = write_all(spark, scratch, user_behavior=[(1, item, 1, kind, T + at) for item, kind, at in seen])
    rows = shoppers.user_sessions(spark, folder).orderBy("session_start").collect()
    assert [(r.session_start.timestamp() - T, r.session_end.timestamp() - T) for r in rows] == [(1700, 3699), (5499, 5499)]
    assert [tuple(r)[3:] for r in rows] == [(3, 1, 1, 1), (2, 1, 0, 1)]


def test_purchases_see_views_of_earlier_days(spark, scratch):
    day = 86_400
    seen = [("buy", 0), ("pv", 0), ("pv", 5), ("buy", 3 * day), ("pv", 4 * day), ("buy", 4 * day), ("buy", 5 * day)]
    folder = write_all(spark, scratch, user_behavior=[(1, 7, 1, kind, T + at) for kind, at in seen])
    rows = shoppers.purchase_view_history(spark, folder).orderBy("buy_seq").collect()
    assert [(r.buy_seq, r.views_before, r.last_view_seq, r.seconds_since_view) for r in rows] == [
        (1, 0, None, None), (4, 2, 3, 3 * day - 5), (6, 3, 5, 0), (7, 3, 5, day),
    ]


def test_takeovers_need_a_rapid_pair_since_the_last_success(spark, scratch):
    tries = [
        ("ann", 0, "failed"), ("ann", 1, "failed"), ("ann", 9000, "success"), ("ann", 9001, "failed"), ("ann", 9002, "success"),
        ("bob", 0, "failed"), ("bob", 2, "failed"), ("bob", 3, "success"), ("-", 0, "failed"), ("-", 0, "failed"), ("-", 0, "success"),
    ]
    visits = [("ann", 8999), ("ann", 9000), ("ann", 9599), ("ann", 9600), ("-", 1)]
    folder = write_all(
        spark, scratch,
        login_attempts=[(None, user, T + at, result) for user, at, result in tries],
        access_log=[("ip", user, T + at, "GET", "/") for user, at in visits],
    )
    found = jobs.run_account_takeovers(spark, folder, f"{scratch}/out").collect()
    assert {(r.success_seq, r.failures, r.seconds_since_failure, r.requests) for r in found} == {(3, 2, 8999, 2), (11, 2, 0, 0)}


def test_daily_sums_of_price_differences(spark, scratch):
    lines = [("a", 1, "10", "00:00"), ("a", 2, "10.00", "00:01"), ("b", 1, "10", "00:00"), ("b", 1, "12", "00:01"), ("b", 2, "11", "00:02")]
    folder = write_all(spark, scratch, order_lines=[(f"{o},{s},2025-06-02 {at}:00,{p}",) for o, s, p, at in lines])
    for _ in range(2):
        found = jobs.run_price_mismatches(spark, folder, f"{scratch}/out")
    assert {(r.create_seq, r.price_diff) for r in found.collect()} == {(3, 1.0), (4, -1.0)}
    assert [(r.mismatches, r.price_diff) for r in spark.read.parquet(f"{scratch}/out/daily").collect()] == [(2, 0.0)]


def test_order_status_does_not_depend_on_slices_or_reruns(spark, sf0001, scratch):
    whole = spark_rows(order_status.run_order_status(spark, sf0001, f"{scratch}/one", [(0, 2**62)]))
    bounds = order_status.seq_slices(read_order_lines(spark, sf0001), 3)
    cut = order_status.run_order_status(spark, sf0001, f"{scratch}/cut", [*reversed(bounds), bounds[1]])
    assert_same_rows(spark_rows(cut), whole)
    rejected = spark.read.parquet(f"{scratch}/cut/rejects")
    assert rejected.count() == spark.read.parquet(f"{scratch}/one/rejects").count() > 0
    with pytest.raises(ValueError, match="overlaps"):
        order_status.run_order_status(spark, sf0001, f"{scratch}/cut", [(0, 2**62)])
