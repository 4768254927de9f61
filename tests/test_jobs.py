"""Every table that the publishing jobs write, from small feeds made up for the test.

The feeds hold ties, several ranks, and events exactly on window and horizon
edges. Each job runs twice into the same folder: a rerun replaces its tables.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from eventide.plans import jobs, orders
from tests.feeds import SAMPLE_EPOCH as T
from tests.feeds import write_all


def twice(job, spark, scratch, feed, rows, **options):
    """Run the job twice over one feed; its result and output folder."""
    folder = write_all(spark, f"{scratch}/in", **{feed: rows})
    for _ in range(2):
        result = job(spark, folder, f"{scratch}/out", **options)
    return result, f"{scratch}/out"


def by_end(board, key):
    out = {}
    for r in board.select((F.unix_seconds("window_end") - T).alias("end"), "rank", key, "view_count").orderBy("end", "rank").collect():
        out.setdefault(r.end, []).append((r[key], r.view_count))
    return out


def test_login_alert_tables(spark, scratch):
    tries = [("kim", 0, "failed"), ("kim", 1, "failed"), ("kim", 1, "failed"), ("kim", 2, "success"), ("kim", 3, "failed"), ("lee", 1, "failed")]
    rows = [(f"10.0.0.{i}", user, T + at, result) for i, (user, at, result) in enumerate(tries)]
    pairs, out = twice(jobs.run_login_failure_alerts, spark, scratch, "login_attempts", rows)
    assert sorted((r.first_seq, r.second_seq, r.first_ip, r.second_ip) for r in pairs.collect()) == [
        (1, 2, "10.0.0.0", "10.0.0.1"), (1, 3, "10.0.0.0", "10.0.0.2"), (2, 3, "10.0.0.1", "10.0.0.2"),
    ]
    lines = [r.line for r in spark.read.parquet(f"{out}/alerts").orderBy("first_seq", "second_seq", "line_no").collect()]
    assert len(lines) == 6
    assert lines[:2] == [f"第一条数据：kim, eventTime：{T}", f"第二条数据：kim, eventTime：{T + 1}"]


def test_order_monitor_tables(spark, scratch):
    rows = [
        ("early,1,2025-06-02 00:00:00,19.9",),
        ("early,2,2025-06-02 00:14:59,19.5",),
        ("late,1,2025-06-02 00:00:00,7",),
        ("late,2,2025-06-02 00:15:00,7",),
        ("odd,1,yesterday,3",),
    ]
    outcomes, out = twice(jobs.run_order_timeout_monitor, spark, scratch, "order_lines", rows)
    assert {(r.outcome, r.order_id, r.status, r.price) for r in outcomes.collect()} == {
        ("paid", "early", "2", 19.5), ("timeout", "late", "1", 7.0),
    }
    for outcome, order in (("paid", "early"), ("timeout", "late")):
        assert [r.order_id for r in spark.read.parquet(f"{out}/outcomes/outcome={outcome}").collect()] == [order]
    assert [r.seq for r in spark.read.parquet(f"{out}/rejects").collect()] == [5]
    assert {r.value for r in spark.read.text(f"{out}/export").collect()} == {
        "支付成功的订单：> early\t2\t2025-06-02 00:14:59\t19.5",
        "超时的订单：> late\t1\t2025-06-02 00:00:00\t7.0",
    }


def test_latency_percentiles_keep_their_rank_bound(spark, sf001):
    accuracy = 100
    latencies = {}
    for r in orders.payment_latency(spark, sf001).select(F.to_date("create_time").alias("day"), "latency_s").collect():
        latencies.setdefault(r.day, []).append(r.latency_s)
    found = orders.approx_payment_latency_quantiles(spark, sf001, accuracy).collect()
    assert {r.day: r.paid_orders for r in found} == {day: len(all_of) for day, all_of in latencies.items()}
    for r in found:
        all_of = latencies[r.day]
        for share, value in ((0.5, r.p50_latency_s), (0.9, r.p90_latency_s), (0.99, r.p99_latency_s)):
            slack = len(all_of) / accuracy + 1
            assert value in all_of
            assert sum(x < value for x in all_of) - slack <= share * len(all_of) <= sum(x <= value for x in all_of) + slack
