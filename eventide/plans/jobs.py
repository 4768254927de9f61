"""The publishing jobs: read a feed, compute, and write result tables.

Each job takes its input folder, an output folder and its parameters, writes
its tables below the output folder (a rerun replaces them), and returns the
main table read back from storage. Derived outputs (reports, alert lines) are
computed from the written table, which also cuts the lineage: a lost executor
later on recomputes from the written files, not from the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import ITEM_LABEL, URL_LABEL
from eventide.operators.reports import leaderboard_report
from eventide.plans import access, behavior, logins, orders, shoppers
from eventide.session import run_dir
from eventide.sources.tables import read_access_log, read_login_attempts, read_user_behavior


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def _leaderboard_job(
    spark: SparkSession, board: DataFrame, output: str, key: str, label: str
) -> DataFrame:
    _write(board, f"{output}/leaderboard")
    written = spark.read.parquet(f"{output}/leaderboard")
    _write(leaderboard_report(written, key, label, "view_count"), f"{output}/report")
    return written.select("window_end", "rank", key, "view_count")


def run_hot_items(spark: SparkSession, source: str, output: str, n: int = 1) -> DataFrame:
    """Hot items: top ``n`` items per 1-hour window sliding by 5 minutes, table and report."""
    board = behavior.hot_items(read_user_behavior(spark, source), n)
    return _leaderboard_job(spark, board, output, "item_id", ITEM_LABEL)


def run_hot_urls(spark: SparkSession, source: str, output: str, n: int = 1) -> DataFrame:
    """Hot URLs: top ``n`` URLs per 10-minute window sliding by 5 seconds, table and report."""
    board = access.hot_urls(read_access_log(spark, source), n)
    return _leaderboard_job(spark, board, output, "url", URL_LABEL)


def run_login_failure_alerts(
    spark: SparkSession, source: str, output: str, horizon_s: int = logins.HORIZON_S
) -> DataFrame:
    """Rapid failed sign-in pairs, as a table and as two alert lines per pair."""
    pairs = logins.failure_pairs(read_login_attempts(spark, source), horizon_s)
    _write(pairs, f"{output}/pairs")
    written = spark.read.parquet(f"{output}/pairs")
    _write(logins.alert_lines(written), f"{output}/alerts")
    return written


OUTCOME_COLUMNS = ["outcome", "create_seq", "order_id", "status", "time_text", "event_time", "price"]


def run_order_timeout_monitor(
    spark: SparkSession, source: str, output: str, horizon_s: int = orders.HORIZON_S
) -> DataFrame:
    """Parse the order feed, quarantine bad lines, and route paid and timed-out creates.

    Outcomes are written once, partitioned by outcome, so paid and timed-out
    orders land in two labelled outputs in one pass; the tab-separated export
    is written from that table.
    """
    parsed = orders.parsed_lines(spark, source)
    _write(orders.rejects(parsed), f"{output}/rejects")
    routed = orders.routed(orders.match_outcomes(orders.events(parsed), horizon_s))
    _write(routed, f"{output}/outcomes", partition_by="outcome")
    written = spark.read.schema(routed.schema).parquet(f"{output}/outcomes").select(*OUTCOME_COLUMNS)
    orders.outcome_lines(written).select("line").write.mode("overwrite").text(f"{output}/export")
    return written


def _published(df: DataFrame, path: str) -> DataFrame:
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_user_sessions(spark: SparkSession, source: str, output: str, gap_s: int = shoppers.SESSION_GAP_S) -> DataFrame:
    """Shoppers' visits, as a table."""
    return _published(shoppers.user_sessions(spark, source, gap_s), f"{output}/sessions")


def run_visitor_retention(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Returning viewers by first day, as a table."""
    return _published(shoppers.visitor_retention(spark, source), f"{output}/retention")


def run_next_viewed_items(
    spark: SparkSession, source: str, output: str, n: int = 3, horizon_s: int = shoppers.NEXT_VIEW_S
) -> DataFrame:
    """The items viewed next most often, as a table."""
    return _published(shoppers.next_viewed_items(spark, source, n, horizon_s), f"{output}/next_items")


def run_account_takeovers(
    spark: SparkSession, source: str, output: str, horizon_s: int = logins.HORIZON_S, activity_s: int = logins.ACTIVITY_S
) -> DataFrame:
    """Sign-ins that succeeded after a burst of failures, with the activity that followed, as a table."""
    successes = logins.successes_after_bursts(read_login_attempts(spark, source), horizon_s)
    return _published(logins.with_activity(successes, read_access_log(spark, source), activity_s), f"{output}/takeovers")


def run_price_mismatches(spark: SparkSession, source: str, output: str, horizon_s: int = orders.HORIZON_S) -> DataFrame:
    """Payments that differ from the order's price, as a table, and their number and sum for each day."""
    found = _published(orders.price_mismatches(orders.outcomes_of(spark, source, horizon_s)), f"{output}/mismatches")
    daily = found.groupBy("day").agg(F.count(F.lit(1)).alias("mismatches"), F.sum("price_diff").alias("price_diff"))
    _write(daily, f"{output}/daily")
    return found


def hot_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the hot-items leaderboard (top 1) and its report under the shared folder."""
    return run_hot_items(spark, folder, run_dir(spark, "hot_items_job"))


def hot_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the hot-URLs leaderboard (top 1) and its report under the shared folder."""
    return run_hot_urls(spark, folder, run_dir(spark, "hot_urls_job"))


def login_failure_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish rapid failed sign-in pairs and their alert lines under the shared folder."""
    return run_login_failure_alerts(spark, folder, run_dir(spark, "login_failure_alert_job"))


def order_timeout_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish quarantined lines, routed order outcomes and the export under the shared folder."""
    return run_order_timeout_monitor(spark, folder, run_dir(spark, "order_timeout_monitor_job"))


def quarantine_order_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unusable order lines to a quarantine table and return it."""
    out = f"{run_dir(spark, 'order_line_rejects')}/quarantine"
    _write(orders.order_line_rejects(spark, folder), out)
    return spark.read.parquet(out)


def user_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each shopper's visits under the shared folder."""
    return run_user_sessions(spark, folder, run_dir(spark, "user_sessions_job"))


def visitor_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish how many of each day's new viewers came back, and when."""
    return run_visitor_retention(spark, folder, run_dir(spark, "visitor_retention_job"))


def next_viewed_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three items most often viewed next after each item."""
    return run_next_viewed_items(spark, folder, run_dir(spark, "next_viewed_items_job"))


def account_takeover_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sign-ins that succeeded after a burst of failures, with the activity that followed."""
    return run_account_takeovers(spark, folder, run_dir(spark, "account_takeover_job"))


def payment_price_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Publish payments that differ from the order's price, and their daily sums."""
    return run_price_mismatches(spark, folder, run_dir(spark, "payment_price_mismatches"))
