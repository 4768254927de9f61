"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is first
reduced to one row per text, then joined to the index by a sort-merge anti-join
that reads the index where it lies, without shuffling it; unseen digests are
appended. The work for a batch therefore follows the batch, not the history.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.shared import saved, spaced


def digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space, as 32 bytes."""
    return F.unhex(F.sha2(spaced(text).cast("binary"), 256))


def first_per_key(docs: DataFrame, key: Column, id: str = "doc_id") -> DataFrame:
    """One whole row per key, that with the smallest id (null last), as ``doc`` and ``key``.

    Each task passes on at most one row of a key, so large groups of copies
    never meet in one place.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), key.alias("key"), docs[id].alias("order_id"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.asc_nulls_last("order_id")))
    return rows.withColumn("place", place).where("place = 1").select("doc", "key")


class DigestIndex:
    """Digests of every text seen so far, kept in ``path`` across runs.

    ``buckets`` is fixed when the index is made; choose it so that one bucket's
    digests sort in a task's memory (about 40 bytes each).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        if not re.fullmatch(r"[^'`\\]+", path):
            raise ValueError(f"path with quotes: {path}")
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, keep_row BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, groups: DataFrame) -> str:
        """Append the digests of ``groups`` (one row each: digest, keep_id, keep_row) that the index lacks; returns the batch's name."""
        batch = uuid.uuid4().hex
        known = self.spark.table(self.table).select("digest")
        new = groups.join(known.hint("merge"), "digest", "left_anti")
        new = new.select("digest", "keep_id", "keep_row", F.lit(batch).alias("batch")).repartition(self.buckets, "digest")
        new.write.insertInto(self.table)
        return batch

    def entries(self) -> DataFrame:
        """The index as a plain table, for joins that may have to split a frequent digest."""
        return self.spark.read.schema(self.spark.table(self.table).schema).parquet(self.path)

    def classify(self, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
        """Add a batch; one row per document: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

        Texts are equal if they agree up to the kind and length of white space;
        null counts as empty. The first document of a text stays: one of an
        earlier batch, else the smallest id of this one, null last; among rows
        that repeat an id, exactly one. ``group_size`` counts this batch's
        documents with the text. Other columns are ignored.
        """
        rows = docs.select(docs[id].cast("long").alias("id"), digest(docs[text]).alias("digest"))
        rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "exact-rows")
        least = F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("row")))
        groups = rows.groupBy("digest").agg(least.alias("first"), F.count("*").alias("group_size"))
        groups = groups.select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size")
        groups = saved(groups, "exact-groups")
        batch = self.add(groups)
        seen = self.entries().join(groups.select("digest", "group_size"), "digest")
        seen = saved(seen, "exact-seen")
        kept = (F.col("batch") == batch) & (F.col("row") == F.col("keep_row"))
        return rows.join(seen, "digest").select("id", "keep_id", "group_size", kept.alias("kept"), "digest")

    def unseen(self, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
        """Add a batch and return its new documents whole, one row per text, with the columns of ``docs``."""
        rows = docs.select(docs[id].cast("long").alias("id"), digest(docs[text]).alias("digest"))
        groups = rows.groupBy("digest").agg(F.min("id").alias("keep_id")).withColumn("keep_row", F.lit(None).cast("long"))
        batch = self.add(groups)
        new = self.entries().where(F.col("batch") == batch).select(F.col("digest").alias("key"))
        return first_per_key(docs, digest(docs[text]), id).join(new, "key", "left_semi").select("doc.*")
