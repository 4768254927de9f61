"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and its result is written before
the next stage reads it. All stages but the last return whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import exact, mixing, near, packing, queries, toxicity
from eventide.llm.shared import read_table, saved
from eventide.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity machine, trained on the folder's labels, doesn't reject."""
    return toxicity.without_toxic(docs, queries.toxicity_machine(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact.DigestIndex(spark, run_dir(spark, "digest-index")).unseen(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of similar texts."""
    return near.one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of all sources takes them."""
    return mixing.mixed_documents(docs, queries.cycled_weight())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
