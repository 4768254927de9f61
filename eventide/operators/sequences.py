"""Two-step event sequences per key, as temporal joins.

Events of one key are ordered by ``(time, seq)``; ``seq`` (the feed position)
breaks ties in time, so the order is total and repeatable.

All operators bucket time by the horizon. Every pair they can emit lies in one
bucket or two neighbouring buckets, so keys are joined together with a bucket
number: a hot key is split into its buckets instead of comparing all its
events with each other in one task, and candidate pairs are limited to events
at most two horizons apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div
from eventide.operators.windows import dealt

BUCKET = "_bucket"


def after(b_time: Column, b_seq: Column, a_time: Column, a_seq: Column) -> Column:
    """``(b_time, b_seq) > (a_time, a_seq)``."""
    return (b_time > a_time) | ((b_time == a_time) & (b_seq > a_seq))


def within(b_time: Column, a_time: Column, horizon_s: int) -> Column:
    """The horizon is strict: the second event is less than ``horizon_s`` after the first."""
    return (b_time - a_time) < F.lit(horizon_s)


def pairs_within(
    events: DataFrame,
    keys: Sequence[str],
    time_s: str,
    seq: str,
    horizon_s: int,
    payload: Sequence[str] = (),
    first_prefix: str = "first_",
    second_prefix: str = "second_",
    extra: Column | None = None,
) -> DataFrame:
    """Every ordered pair (a, b) of one key with b after a and less than the horizon later.

    Output: the keys, then ``<first_prefix><c>`` and ``<second_prefix><c>`` for
    ``seq``, ``time_s`` and each payload column. ``extra`` may add a condition on
    the prefixed columns. k events within the horizon of each other give
    k(k-1)/2 pairs.
    """
    if horizon_s <= 0:
        raise ValueError("horizon must be positive")
    cols = [seq, time_s, *payload]
    bucket = floor_div(F.col(time_s), horizon_s)
    first = events.select(
        *keys,
        *[F.col(c).alias(first_prefix + c) for c in cols],
        F.explode(F.array(bucket, bucket + 1)).alias(BUCKET),
    )
    second = events.select(
        *keys, *[F.col(c).alias(second_prefix + c) for c in cols], bucket.alias(BUCKET)
    )
    a_t, a_s = F.col(first_prefix + time_s), F.col(first_prefix + seq)
    b_t, b_s = F.col(second_prefix + time_s), F.col(second_prefix + seq)
    cond = after(b_t, b_s, a_t, a_s) & within(b_t, a_t, horizon_s)
    if extra is not None:
        cond = cond & extra
    joined = first.join(second, [*keys, BUCKET], "inner").where(cond)
    return joined.select(*keys, *[first_prefix + c for c in cols], *[second_prefix + c for c in cols])


def pair_counts(events: DataFrame, key: str, time_s: str, horizon_s: int) -> DataFrame:
    """How many pairs of ``pairs_within`` end in each second, without listing them.

    One row per key and second with an event: ``key``, ``time_s``, ``pairs`` (pairs
    whose later event lies in this second) and ``paired`` (whether the second's
    events belong to any pair). Every event is counted in its own second and in
    those less than the horizon away, combined map-side, so a hot key costs one
    row per second and task. Meant for horizons of a few seconds.
    """
    if horizon_s <= 0:
        raise ValueError("horizon must be positive")
    shift = F.explode(F.sequence(F.lit(1 - horizon_s), F.lit(horizon_s - 1))).alias("_shift")
    spread = events.select(key, F.col(time_s).alias("_time"), shift)
    counts = spread.groupBy(key, (F.col("_time") + F.col("_shift")).alias(time_s)).agg(
        F.count_if(F.col("_shift") == 0).alias("_own"),
        F.count_if(F.col("_shift") > 0).alias("_before"),
        F.count_if(F.col("_shift") < 0).alias("_after"),
    )
    inside = F.expr("_own * (_own - 1) div 2")
    return counts.where(F.col("_own") > 0).select(
        key,
        time_s,
        (inside + F.col("_own") * F.col("_before")).alias("pairs"),
        (F.col("_own") + F.col("_before") + F.col("_after") > 1).alias("paired"),
    )


def first_follower(
    events: DataFrame,
    key: str,
    time_s: str,
    seq: str,
    is_lead: Column,
    is_follow: Column,
    horizon_s: int,
    payload: Sequence[str],
) -> DataFrame:
    """For each lead event, the first follow event of its key after it, if within the horizon.

    Returns every lead row with its own columns (``key``, ``time_s``, ``seq``,
    payload) and ``match``, a struct of the follower's ``time_s``, ``seq`` and
    payload, or null. Several leads may share one follower.

    A match of a lead in bucket b = floor(t / horizon) lies in bucket b or b + 1.
    Every follow event is therefore also copied into the bucket before its own
    (one ``explode``, no second scan), and one running window per (key, bucket),
    ordered backwards in time, carries the nearest later follower to each lead.
    One shuffle on (key, bucket), no join, and no task holds more than two
    buckets of one key.
    """
    fields = [time_s, seq, *payload]
    own = floor_div(F.col(time_s), horizon_s)
    tagged = events.select(
        key,
        *fields,
        is_lead.alias("_lead"),
        is_follow.alias("_follow"),
        own.alias("_own"),
    ).where(F.col("_lead") | F.col("_follow"))
    buckets = F.when(F.col("_follow"), F.array(F.col("_own"), F.col("_own") - 1)).otherwise(F.array(F.col("_own")))
    spread = dealt(tagged.select("*", F.explode(buckets).alias(BUCKET)), key, BUCKET)
    follower = F.struct(*[F.col(c) for c in fields])
    backwards = (
        Window.partitionBy(key, BUCKET)
        .orderBy(F.col(time_s).desc(), F.col(seq).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    nearest = F.last(F.when(F.col("_follow"), follower), ignorenulls=True).over(backwards)
    leads = spread.withColumn("_next", nearest).where(F.col("_lead") & (F.col(BUCKET) == F.col("_own")))
    match = F.when(within(F.col("_next")[time_s], F.col(time_s), horizon_s), F.col("_next"))
    return leads.select(key, *fields, match.alias("match"))


def next_follower_unbounded(
    events: DataFrame,
    key: str,
    time_s: str,
    seq: str,
    is_lead: Column,
    is_follow: Column,
    bucket_s: int,
    payload: Sequence[str],
) -> DataFrame:
    """For each lead event, the first follow event of its key after it, however much later.

    Returns every lead row with its ``key``, ``time_s``, ``seq``, payload and
    ``next``, a struct of the follower's ``time_s``, ``seq`` and payload, or null.

    The follower inside the lead's own bucket comes from a running window per
    (key, bucket). Later buckets are searched on bucket-level rows only (the first
    follower of each bucket), so the running window per key holds one row per
    bucket, never the raw events of a hot key.
    """
    fields = [time_s, seq, *payload]
    tagged = events.select(
        key,
        *fields,
        is_lead.alias("_lead"),
        is_follow.alias("_follow"),
        floor_div(F.col(time_s), bucket_s).alias(BUCKET),
    ).where(F.col("_lead") | F.col("_follow"))
    follower = F.struct(*[F.col(c) for c in fields])
    backwards = (
        Window.partitionBy(key, BUCKET)
        .orderBy(F.col(time_s).desc(), F.col(seq).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    leads = tagged.withColumn(
        "_same", F.last(F.when(F.col("_follow"), follower), ignorenulls=True).over(backwards)
    ).where(F.col("_lead"))
    firsts = tagged.where(F.col("_follow")).groupBy(key, BUCKET).agg(F.min(follower).alias("_first"))
    marks = (
        leads.select(key, BUCKET)
        .distinct()
        .withColumn("_first", F.lit(None).cast(firsts.schema["_first"].dataType))
    )
    both = firsts.withColumn("_is_mark", F.lit(False)).unionByName(marks.withColumn("_is_mark", F.lit(True)))
    by_bucket = (
        Window.partitionBy(key)
        .orderBy(F.col(BUCKET).desc(), F.col("_is_mark").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later = (
        both.withColumn("_later", F.last("_first", ignorenulls=True).over(by_bucket))
        .where(F.col("_is_mark"))
        .select(key, BUCKET, "_later")
    )
    out = leads.join(later, [key, BUCKET], "left")
    return out.select(key, *fields, F.coalesce("_same", "_later").alias("next"))
