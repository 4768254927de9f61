"""Operators against brute force on random small inputs (generated, made up for the test)."""

from __future__ import annotations


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.lateness import prior_max
from eventide.operators.sequences import first_follower, pair_counts, pairs_within
from eventide.operators.windows import sliding_counts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

events = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 40), st.sampled_from(["1", "2", "3"])), min_size=0, max_size=40
)


def with_seq(rows):
    return [(i + 1, *r) for i, r in enumerate(rows)]


@SETTINGS
@given(rows=events, horizon=st.integers(1, 7))
def test_pairs_within_equal_brute_force(spark, rows, horizon):
    data = with_seq(rows)
    df = spark.createDataFrame(data or [(0, 0, 0, "x")], "seq long, k long, t long, s string")
    if not data:
        df = df.where(F.lit(False))
    got = {(r.first_seq, r.second_seq) for r in pairs_within(df, ["k"], "t", "seq", horizon).collect()}
    want = {
        (a[0], b[0])
        for a in data
        for b in data
        if a[1] == b[1] and (b[2], b[0]) > (a[2], a[0]) and b[2] - a[2] < horizon
    }
    assert got == want


@SETTINGS
@given(rows=events, horizon=st.integers(1, 12))
def test_first_follower_equal_brute_force(spark, rows, horizon):
    data = with_seq(rows)
    df = spark.createDataFrame(data or [(0, 0, 0, "x")], "seq long, k long, t long, s string")
    if not data:
        df = df.where(F.lit(False))
    out = first_follower(
        df, "k", "t", "seq", F.col("s") == "1", F.col("s") == "2", horizon, payload=["s"]
    ).collect()
    got = {r.seq: (r.match.seq if r.match else None) for r in out}
    want = {}
    for c in data:
        if c[3] != "1":
            continue
        later = sorted((p[2], p[0]) for p in data if p[1] == c[1] and p[3] == "2" and (p[2], p[0]) > (c[2], c[0]))
        want[c[0]] = later[0][1] if later and later[0][0] - c[2] < horizon else None
    assert got == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 50)), min_size=1, max_size=60))
def test_prior_max_across_blocks(spark, values):
    data = [(i * 3 + 7, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "seq long, v long")
    got = {r.seq: r.m for r in prior_max(df, "seq", "v", "m", block_width=5, blocks_per_group=2).collect()}
    running, want = None, {}
    for seq, v in data:
        want[seq] = running
        if v is not None:
            running = v if running is None else max(running, v)
    assert got == want


@SETTINGS
@given(times=st.lists(st.integers(0, 5000), min_size=1, max_size=50), slide=st.sampled_from([5, 60, 300]))
def test_window_counts_sum_to_events_times_windows(spark, times, slide):
    size = slide * 4
    df = spark.createDataFrame([(t % 3, t) for t in times], "k long, t long")
    counts = sliding_counts(df, ["k"], "t", size, slide, "n").collect()
    assert sum(r.n for r in counts) == len(times) * 4
    for r in counts:
        end = int(r.window_end.timestamp())
        assert r.n == sum(1 for t in times if t % 3 == r.k and end - size <= t < end)


def test_outcomes_cover_every_create_once(spark, sf001):
    from eventide.plans import orders

    parsed = orders.parsed_lines(spark, sf001)
    creates = orders.events(parsed).where(F.col("status") == "1").count()
    o = orders.order_outcomes(spark, sf001)
    assert o.count() == creates == o.select("create_seq").distinct().count()


@SETTINGS
@given(
    fails=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 9), st.sampled_from(["x", "y", None])), min_size=1, max_size=30),
    horizon=st.integers(1, 4),
)
def test_pair_counts_equal_listed_pairs(spark, fails, horizon):
    df = spark.createDataFrame([(i, *f) for i, f in enumerate(fails)], "seq long, user_id string, epoch_s long, ip string")
    got = {(r.user_id, r.epoch_s): (r.pairs, r.paired) for r in pair_counts(df, "user_id", "epoch_s", horizon).collect()}
    want = {}
    for i, (user, at, _) in enumerate(fails):
        others = [(t, j) for j, (u, t, _) in enumerate(fails) if u == user and j != i and abs(t - at) < horizon]
        pairs, paired = want.get((user, at), (0, False))
        want[user, at] = pairs + sum(other < (at, i) for other in others), paired or bool(others)
    assert got == want
