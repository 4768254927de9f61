"""Command-line entry points for the publishing and streaming jobs.

    python -m eventide hot-items --input FEEDS --output OUT [--n 1]
    python -m eventide hot-urls --input FEEDS --output OUT [--n 1]
    python -m eventide login-alerts --input FEEDS --output OUT [--horizon-s 2]
    python -m eventide order-monitor --input FEEDS --output OUT [--horizon-s 900]
    python -m eventide hot-items-stream --source DIR --checkpoint CKPT --output OUT [--n 1]
    python -m eventide hot-urls-stream --source DIR --checkpoint CKPT --output OUT [--n 1]
    python -m eventide login-alerts-stream --source DIR --checkpoint CKPT --output OUT [--horizon-s 2]
    python -m eventide order-monitor-stream --source DIR --checkpoint CKPT --output OUT [--horizon-s 900]
    python -m eventide land-order-lines --source DIR --checkpoint CKPT --output OUT
    python -m eventide live-monitor --source DIR --checkpoint CKPT --output OUT [--login-horizon-s 2] [--order-horizon-s 900]

Batch jobs read ``<feed>.parquet`` tables from the input folder; streaming
jobs read every Parquet file that arrives in the source folder; the live monitor
has a folder for each feed there. Streams take what is there and stop, or go on
with ``--every "30 seconds"``. ``--files-per-batch`` limits a micro-batch, and
``--drain`` closes what is open once the stream has stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventide.plans import jobs
from eventide.streaming.ingest import run_ingest_order_lines
from eventide.streaming.logins import LoginStream
from eventide.streaming.monitor import LiveMonitor, serve
from eventide.streaming.orders import OrderStream
from eventide.streaming.sources import StreamSource
from eventide.streaming.windows import leaderboard_stream

BATCH = {
    "hot-items": lambda s, a: jobs.run_hot_items(s, a.input, a.output, a.n),
    "hot-urls": lambda s, a: jobs.run_hot_urls(s, a.input, a.output, a.n),
    "login-alerts": lambda s, a: jobs.run_login_failure_alerts(s, a.input, a.output, a.horizon_s or 2),
    "order-monitor": lambda s, a: jobs.run_order_timeout_monitor(s, a.input, a.output, a.horizon_s or 900),
}

FEEDS = ("user_behavior", "access_log", "login_attempts", "order_lines")


def source(a: argparse.Namespace, feed: str, folder: str | None = None) -> StreamSource:
    return StreamSource(folder or a.source, feed, max_files_per_trigger=a.files_per_batch)


STREAMS = {
    "hot-items-stream": lambda s, a: leaderboard_stream(s, source(a, "user_behavior"), a.checkpoint, a.output, a.n),
    "hot-urls-stream": lambda s, a: leaderboard_stream(s, source(a, "access_log"), a.checkpoint, a.output, a.n),
    "login-alerts-stream": lambda s, a: LoginStream(s, source(a, "login_attempts"), a.checkpoint, a.output, a.horizon_s or 2),
    "order-monitor-stream": lambda s, a: OrderStream(s, source(a, "order_lines"), a.checkpoint, a.output, a.horizon_s or 900),
}


def run_stream(spark: SparkSession, a: argparse.Namespace) -> None:
    stream = STREAMS[a.job](spark, a)
    stream.start(a.every).awaitTermination()
    if a.drain:
        stream.flush()


def run_monitor(spark: SparkSession, a: argparse.Namespace) -> None:
    sources = {feed: source(a, feed, f"{a.source}/{feed}") for feed in FEEDS}
    monitor = LiveMonitor(spark, sources, a.checkpoint, a.output, a.login_horizon_s, a.order_horizon_s)
    serve(spark, monitor, a.every, a.drain).show(truncate=False)


def land_lines(spark: SparkSession, a: argparse.Namespace) -> None:
    run_ingest_order_lines(spark, source(a, "order_lines"), a.checkpoint, a.output, a.every)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="eventide")
    sub = p.add_subparsers(dest="job", required=True)
    for name in BATCH:
        j = sub.add_parser(name)
        j.add_argument("--input", required=True)
        j.add_argument("--output", required=True)
        j.add_argument("--n", type=int, default=1)
        j.add_argument("--horizon-s", type=int, default=None)
    for name in (*STREAMS, "land-order-lines", "live-monitor"):
        j = sub.add_parser(name)
        j.add_argument("--source", required=True)
        j.add_argument("--checkpoint", required=True)
        j.add_argument("--output", required=True)
        j.add_argument("--every", help='trigger interval, like "30 seconds"; without it, the stream stops after what is there')
        j.add_argument("--files-per-batch", type=int)
        j.add_argument("--n", type=int, default=1)
        j.add_argument("--horizon-s", type=int)
        j.add_argument("--login-horizon-s", type=int, default=2)
        j.add_argument("--order-horizon-s", type=int, default=900)
        j.add_argument("--drain", action="store_true")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    if args.job in BATCH:
        print(f"{args.job}: {BATCH[args.job](spark, args).count()} rows")
    else:
        {"land-order-lines": land_lines, "live-monitor": run_monitor}.get(args.job, run_stream)(spark, args)


if __name__ == "__main__":
    main()
