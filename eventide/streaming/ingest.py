"""Durable landing of the raw order line feed.

Lines are copied byte for byte (empty lines, carriage returns and extra
fields included) into a Parquet table through the file sink, whose commit log
makes each line land exactly once, also across a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.streaming.sources import StreamSource, feed_stream


def run_ingest_order_lines(
    spark: SparkSession, source: StreamSource, checkpoint: str, output: str, every: str | None = None
) -> DataFrame:
    """Land the lines that are there; with an interval like ``"30 seconds"``, go on until stopped."""
    lines = feed_stream(spark, source).select("seq", "value")
    writer = (
        lines.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/landing")
        .option("path", f"{output}/lines")
    )
    (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start().awaitTermination()
    return spark.read.parquet(f"{output}/lines")
