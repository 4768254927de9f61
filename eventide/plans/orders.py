"""Order monitor analyses over the raw order status feed.

A create (status '1') is paid when the first payment (status '2') of its
order after it, in (time, seq) order, comes less than the horizon (15 minutes)
later; otherwise it times out. Creates may share a payment, and every create
gets exactly one outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import orders as order_fn
from eventide.functions.text import PAID_LABEL, PRINT_PREFIX, TIMEOUT_LABEL, double_text
from eventide.functions.time import hour_start, utc_day
from eventide.operators.lateness import prior_max
from eventide.operators.sequences import first_follower, next_follower_unbounded
from eventide.sources.tables import read_order_lines

HORIZON_S = 900
# Lateness bound of the order stream: event time trails the largest time seen by 5 s.
STREAM_DELAY_S = 5

PAID = "paid"
TIMEOUT = "timeout"


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return order_fn.parse_order_lines(read_order_lines(spark, folder))


def parse_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per raw line, with ``reject_reason`` null when the line is usable."""
    return parsed_lines(spark, folder).select(
        "seq", "order_id", "status", "time_text", "event_time", "price", "reject_reason"
    )


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).select("seq", "value", "reject_reason")


def order_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable lines with their raw text and the first reason that applies."""
    return rejects(parsed_lines(spark, folder))


def events(parsed: DataFrame) -> DataFrame:
    """Usable creates and payments with their epoch seconds."""
    return order_fn.order_events(parsed).select(
        "seq", "order_id", "status", "time_text", "epoch_s", "event_time", "price"
    )


def filter_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Usable creates and payments, typed."""
    return events(parsed_lines(spark, folder)).drop("epoch_s")


def match_outcomes(order_events: DataFrame, horizon_s: int = HORIZON_S) -> DataFrame:
    """One row per create: its outcome, its own fields and its matching payment's fields."""
    matched = first_follower(
        order_events,
        key="order_id",
        time_s="epoch_s",
        seq="seq",
        is_lead=F.col("status") == F.lit(order_fn.CREATED),
        is_follow=F.col("status") == F.lit(order_fn.PAID),
        horizon_s=horizon_s,
        payload=["status", "time_text", "price"],
    )
    m = F.col("match")
    return matched.select(
        F.when(m.isNotNull(), F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("outcome"),
        F.col("seq").alias("create_seq"),
        "order_id",
        F.col("status").alias("create_status"),
        F.col("time_text").alias("create_time_text"),
        F.col("epoch_s").alias("create_epoch_s"),
        F.col("price").alias("create_price"),
        m["seq"].alias("pay_seq"),
        m["status"].alias("pay_status"),
        m["time_text"].alias("pay_time_text"),
        m["epoch_s"].alias("pay_epoch_s"),
        m["price"].alias("pay_price"),
    )


def routed(outcomes: DataFrame) -> DataFrame:
    """The monitor's output row: a paid create shows its payment, a timeout itself."""
    paid = F.col("outcome") == F.lit(PAID)
    return outcomes.select(
        "outcome",
        "create_seq",
        "order_id",
        F.when(paid, F.col("pay_status")).otherwise(F.col("create_status")).alias("status"),
        F.when(paid, F.col("pay_time_text")).otherwise(F.col("create_time_text")).alias("time_text"),
        F.timestamp_seconds(
            F.when(paid, F.col("pay_epoch_s")).otherwise(F.col("create_epoch_s"))
        ).alias("event_time"),
        F.when(paid, F.col("pay_price")).otherwise(F.col("create_price")).alias("price"),
    )


def outcomes_of(spark: SparkSession, folder: str, horizon_s: int = HORIZON_S) -> DataFrame:
    return match_outcomes(events(parsed_lines(spark, folder)), horizon_s)


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each create labelled paid or timeout, with the fields the monitor routes."""
    return routed(outcomes_of(spark, folder))


def paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Creates paid within the horizon, shown with their payment."""
    return order_outcomes(spark, folder).where(F.col("outcome") == F.lit(PAID))


def timed_out_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Creates left unpaid for the horizon, shown as created."""
    return order_outcomes(spark, folder).where(F.col("outcome") == F.lit(TIMEOUT))


def outcome_lines(routed_rows: DataFrame) -> DataFrame:
    """The labelled, tab-separated export line of each outcome."""
    label = F.when(F.col("outcome") == F.lit(PAID), F.lit(PAID_LABEL)).otherwise(F.lit(TIMEOUT_LABEL))
    body = F.concat_ws("\t", "order_id", "status", "time_text", double_text("price"))
    return routed_rows.select("create_seq", "outcome", F.concat(label, F.lit(PRINT_PREFIX), body).alias("line"))


def order_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled, tab-separated export line of every create's outcome."""
    return outcome_lines(order_outcomes(spark, folder))


def payment_latency(spark: SparkSession, folder: str) -> DataFrame:
    """For each paid create, the matching payment and the seconds it took."""
    o = outcomes_of(spark, folder).where(F.col("outcome") == F.lit(PAID))
    return o.select(
        "create_seq",
        "order_id",
        F.timestamp_seconds("create_epoch_s").alias("create_time"),
        "create_price",
        "pay_seq",
        F.timestamp_seconds("pay_epoch_s").alias("pay_time"),
        "pay_price",
        (F.col("pay_epoch_s") - F.col("create_epoch_s")).alias("latency_s"),
    )


def price_mismatches(outcomes: DataFrame) -> DataFrame:
    """Paid creates whose payment has another price, with the UTC day of the create."""
    return outcomes.where(F.col("create_price") != F.col("pay_price")).select(
        utc_day("create_epoch_s").alias("day"),
        "create_seq",
        "order_id",
        "create_price",
        "pay_seq",
        "pay_price",
        (F.col("pay_price") - F.col("create_price")).alias("price_diff"),
    )


def approx_payment_latency_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Per UTC day of creation: paid creates and approximate latency percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per task and returns
    observed values, with rank error at most 1 / ``accuracy`` of the day's count.
    """
    o = outcomes_of(spark, folder).where(F.col("outcome") == F.lit(PAID))
    lat = (F.col("pay_epoch_s") - F.col("create_epoch_s")).alias("latency_s")
    rows = o.select(utc_day("create_epoch_s").alias("day"), lat)
    q = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("day").agg(F.count(F.lit(1)).alias("paid_orders"), q.alias("_q"))
    return agg.select(
        "day",
        "paid_orders",
        F.col("_q")[0].cast("bigint").alias("p50_latency_s"),
        F.col("_q")[1].cast("bigint").alias("p90_latency_s"),
        F.col("_q")[2].cast("bigint").alias("p99_latency_s"),
    )


def late_payments(spark: SparkSession, folder: str, horizon_s: int = HORIZON_S) -> DataFrame:
    """Timed-out creates that were paid later anyway, with the first later payment."""
    nxt = next_follower_unbounded(
        events(parsed_lines(spark, folder)),
        key="order_id",
        time_s="epoch_s",
        seq="seq",
        is_lead=F.col("status") == F.lit(order_fn.CREATED),
        is_follow=F.col("status") == F.lit(order_fn.PAID),
        bucket_s=horizon_s,
        payload=["price"],
    )
    # A create has timed out if even its first payment came no sooner than the horizon.
    nxt = nxt.where(F.col("next.epoch_s") - F.col("epoch_s") >= horizon_s)
    return nxt.select(
        F.col("seq").alias("create_seq"),
        "order_id",
        F.timestamp_seconds("epoch_s").alias("create_time"),
        F.col("next.seq").alias("pay_seq"),
        F.timestamp_seconds("next.epoch_s").alias("pay_time"),
        F.col("next.price").alias("pay_price"),
        (F.col("next.epoch_s") - F.col("epoch_s")).alias("delay_s"),
    )


def orphan_payments(spark: SparkSession, folder: str, horizon_s: int = HORIZON_S) -> DataFrame:
    """Usable payments that are the match of no create."""
    ev = events(parsed_lines(spark, folder))
    matched = match_outcomes(ev, horizon_s).where(F.col("pay_seq").isNotNull()).select(
        F.col("pay_seq").alias("seq")
    ).distinct()
    pays = ev.where(F.col("status") == F.lit(order_fn.PAID))
    return pays.join(matched, "seq", "left_anti").select("seq", "order_id", "time_text", "event_time", "price")


def order_outcome_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of creation: creates, paid and timed out (creates = paid + timed_out)."""
    o = outcomes_of(spark, folder)
    return o.groupBy(hour_start("create_epoch_s").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count_if(F.col("outcome") == F.lit(PAID)).alias("paid"),
        F.count_if(F.col("outcome") == F.lit(TIMEOUT)).alias("timed_out"),
    )


def pending_orders_at_end(
    spark: SparkSession, folder: str, horizon_s: int = HORIZON_S, delay_s: int = STREAM_DELAY_S
) -> DataFrame:
    """Creates whose outcome an open stream could not know yet after the whole feed.

    The stream's event time at the end is the largest usable time, of any
    status, minus the lateness bound; a match after it, or a deadline after it,
    is still open.
    """
    parsed = parsed_lines(spark, folder)
    latest = order_fn.usable(parsed).agg(F.max("epoch_s")).first()[0]
    ev = events(parsed)
    o = match_outcomes(ev, horizon_s)
    if latest is None:
        return o.where(F.lit(False)).select(
            "create_seq", "order_id", F.col("create_time_text").alias("time_text"),
            F.col("create_price").alias("price"),
        )
    w = F.lit(latest - delay_s)
    pending = (F.col("pay_epoch_s").isNotNull() & (F.col("pay_epoch_s") > w)) | (
        F.col("pay_epoch_s").isNull() & ((F.col("create_epoch_s") + horizon_s) > w)
    )
    return o.where(pending).select(
        "create_seq",
        "order_id",
        F.col("create_time_text").alias("time_text"),
        F.col("create_price").alias("price"),
    )


def on_time_lines(parsed: DataFrame, delay_s: int = STREAM_DELAY_S) -> DataFrame:
    """Usable lines that are not more than ``delay_s`` behind the largest usable time seen before them."""
    lines = order_fn.usable(parsed)
    marked = prior_max(lines, "seq", "epoch_s", "_max_prior")
    late = F.col("_max_prior").isNotNull() & (F.col("epoch_s") < F.col("_max_prior") - delay_s)
    return marked.where(~late).drop("_max_prior")


def late_aware_order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes as a record-at-a-time stream finds them when it drops lines behind event time."""
    return routed(match_outcomes(events(on_time_lines(parsed_lines(spark, folder)))))
