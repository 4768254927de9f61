"""Edge cases: window boundaries, ties, horizons, repeated payments, bad lines, empty input.

All rows are made up for the test, including the deliberately malformed order lines.
"""

from __future__ import annotations

import datetime as dt


from eventide.plans import behavior, orders, quality
from tests.feeds import SAMPLE_EPOCH, write_all

T = SAMPLE_EPOCH  # a multiple of 300 seconds


def ends(df):
    return sorted(int(r[0].timestamp()) - T for r in df.select("window_end").distinct().collect())


def order_rows(spark, items):
    """Order lines from (order_id, status, seconds after T[, price]) tuples."""
    out = []
    for item in items:
        order_id, status, offset_s = item[:3]
        price = item[3] if len(item) > 3 else "10"
        text = dt.datetime.fromtimestamp(T + offset_s, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        out.append((f"{order_id},{status},{text},{price}",))
    return out


def test_view_windows_are_half_open(spark, scratch):
    folder = write_all(spark, scratch, user_behavior=[(1, 5, 1, "pv", T + 300)])
    assert ends(behavior.item_view_counts(spark, folder)) == list(range(600, 3901, 300))


def test_ties_go_to_the_smaller_key_and_short_windows_keep_what_they_have(spark, scratch):
    folder = write_all(spark, scratch, user_behavior=[(1, 9, 1, "pv", T + 10), (1, 4, 1, "pv", T + 20)])
    one = behavior.hot_items_leaderboard(spark, folder, n=1).collect()
    assert {r.item_id for r in one} == {4}
    three = behavior.hot_items_leaderboard(spark, folder, n=3)
    per_window = three.groupBy("window_end").count().collect()
    assert {r["count"] for r in per_window} == {2}


def test_exact_spellings_only(spark, scratch):
    rows = [(1, 1, 1, b, T) for b in ("PV", "pv ", "", None)] + [(1, None, 1, "pv", T), (1, 2, 1, "pv", None)]
    folder = write_all(spark, scratch, user_behavior=rows)
    assert behavior.item_view_counts(spark, folder).count() == 0
    assert behavior.hot_items_leaderboard(spark, folder).count() == 0


def outcomes(spark, scratch, items):
    folder = write_all(spark, scratch, order_lines=order_rows(spark, items))
    return {r.create_seq: r for r in orders.order_outcomes(spark, folder).collect()}


def test_payment_just_inside_and_at_the_horizon(spark, scratch):
    got = outcomes(spark, scratch, [("o", "1", 0, "10"), ("o", "2", 899, "11")])
    assert got[1].outcome == "paid" and got[1].price == 11.0
    got = outcomes(spark, scratch, [("o", "1", 0, "10"), ("o", "2", 900, "11")])
    assert got[1].outcome == "timeout" and got[1].price == 10.0


def test_first_payment_wins_and_creates_share_it(spark, scratch):
    got = outcomes(spark, scratch, [("o", "1", 0), ("o", "2", 10, "1"), ("o", "2", 20, "2")])
    assert got[1].outcome == "paid" and got[1].price == 1.0
    got = outcomes(spark, scratch, [("o", "1", 0), ("o", "1", 5), ("o", "2", 10, "7")])
    assert got[1].price == 7.0 and got[2].price == 7.0 and got[1].outcome == got[2].outcome == "paid"


def test_payment_before_create_does_not_count(spark, scratch):
    got = outcomes(spark, scratch, [("o", "2", 0), ("o", "1", 1)])
    assert got[2].outcome == "timeout"


def test_match_across_a_bucket_edge(spark, scratch):
    # A create late in one 15-minute bucket, paid early in the next.
    got = outcomes(spark, scratch, [("o", "1", 890), ("o", "2", 905, "3")])
    assert got[1].outcome == "paid" and got[1].price == 3.0


def test_bad_lines_get_reasons(spark, scratch):
    lines = [
        ("a,1",),
        ("",),
        ("o,1,2025-06-02 00:00:00,x",),
        ("o,1,bad,10",),
        ("o,1,2025-02-30 00:00:00,10",),
        ("o,1,2025-06-02 00:00:00,NaN",),
        ("o,1,2025-06-02 00:00:00, 12.5\r",),
        ("o,1,2025-06-02 00:00:00,12,5",),
        ("o,1,2025-06-02 00:00:00,9,app",),
    ]
    folder = write_all(spark, scratch, order_lines=lines)
    got = {r.seq: r for r in orders.parse_order_lines(spark, folder).collect()}
    assert [got[i].reject_reason for i in range(1, 10)] == [
        "too_few_fields", "too_few_fields", "bad_price", "bad_time", "bad_time", "bad_price", None, None, None,
    ]
    assert got[7].price == 12.5 and got[8].price == 12.0 and got[9].price == 9.0
    rejects = {r.seq: r.value for r in orders.order_line_rejects(spark, folder).collect()}
    assert rejects[1] == "a,1" and set(rejects) == {1, 2, 3, 4, 5, 6}


def test_status_with_space_is_not_a_payment(spark, scratch):
    folder = write_all(spark, scratch, order_lines=[("o,1,2025-06-02 00:00:00,5",), ("o, 2,2025-06-02 00:01:00,5",)])
    got = orders.order_outcomes(spark, folder).collect()
    assert [r.outcome for r in got] == ["timeout"]
    assert [r.seq for r in orders.orphan_payments(spark, folder).collect()] == []


def test_pending_and_late_payments(spark, scratch):
    items = [("a", "1", 0), ("a", "2", 1000, "4"), ("b", "1", 2000), ("c", "1", 2990), ("c", "2", 2995, "6")]
    folder = write_all(spark, scratch, order_lines=order_rows(spark, items))
    # Latest time 2995, stream event time 2990: b (deadline 2900) is settled; c's payment at 2995 is not yet.
    assert [r.create_seq for r in orders.pending_orders_at_end(spark, folder).collect()] == [4]
    late = orders.late_payments(spark, folder).collect()
    assert [(r.create_seq, r.pay_seq, r.delay_s) for r in late] == [(1, 2, 1000)]
    assert [r.seq for r in orders.orphan_payments(spark, folder).collect()] == [2]


def test_lateness_flags(spark, scratch):
    rows = [(1, 1, 1, "pv", T + 100), (1, 1, 1, "cart", T + 200), (1, 1, 1, "pv", T + 194), (1, 1, 1, "pv", T + 195), (1, 1, 1, "pv", 0)]
    folder = write_all(spark, scratch, user_behavior=rows)
    late = {r.seq: r.lag_s for r in quality.late_behavior_events(spark, folder).collect()}
    assert late == {3: 6, 5: T + 200}
