"""The corpus operators with production settings, over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import collocations, exact, language, language_model, mixing, near, neighbors, packing, passages, search, secrets, toxicity, urls
from eventide.llm.shared import crc_remainder, read_table, saved
from eventide.session import run_dir


def cycled_weight() -> Column:
    """Weights 5, 2, 1 over the sources in code point order, repeating."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.pmod(F.col("rank") - 1, F.lit(3)) + 1).cast("int"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), cycled_weight())
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    return packing.pack(read_table(spark, folder, "documents"))


#: Site rules as (verdict, host/path).
SITE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url."""
    return urls.judge_urls(read_table(spark, folder, "pages"), SITE_RULES)


def deduplicate_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and whether the document stays."""
    index = exact.DigestIndex(spark, run_dir(spark, "digest-index"))
    rows = index.classify(read_table(spark, folder, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document."""
    ledger = secrets.SecretLedger(spark, run_dir(spark, "secret-ledger"))
    rows = ledger.scan(read_table(spark, folder, "documents"))
    count = lambda kind: F.coalesce(F.size(F.filter("found", lambda x: x["kind"] == kind)), F.lit(0)).cast("long")
    base = secrets.spans_text(F.col("found"), ("assign", "access", "hex"))
    return rows.select(
        F.col("id").alias("doc_id"),
        count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"), secrets.spans_text(F.col("found")).alias("spans"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a network that a fifth of the documents is held out from."""
    docs = read_table(spark, folder, "documents")
    network = language.train(docs.where(crc_remainder(F.col("doc_id"), 5) != 0))
    found = language.identify(docs, network)
    return found.select("doc_id", (crc_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")


#: Labelled documents that the toxicity machine learns from.
LABELLED_ROWS = 12_000


def toxicity_machine(spark: SparkSession, folder: str) -> toxicity.StringMachine:
    """Trained on labelled documents; a third of all documents is held out."""
    labels = read_table(spark, folder, "labels").where("doc_id is not null and toxic is not null")
    labels = labels.where(crc_remainder(F.col("doc_id"), 3) != 1).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = saved(labels.orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS), "toxicity-labels")
    return toxicity.train(read_table(spark, folder, "documents").select("doc_id", "text").join(sample, "doc_id"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity.score(read_table(spark, folder, "documents"), toxicity_machine(spark, folder))
    held_out = crc_remainder(F.col("doc_id"), 3) == 1
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def join_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document; texts are linked from a similarity of 0.8 of their five-word runs."""
    return near.similarity_classes(read_table(spark, folder, "documents"))


def find_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbors.nearest(read_table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model that a seventh of the documents is held out from."""
    docs = read_table(spark, folder, "documents")
    remainder = crc_remainder(F.col("doc_id"), 7)
    model = language_model.train(docs.where(remainder != 2))
    return language_model.score(docs, model).withColumn("held_out", remainder == 2)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents have."""
    rows = passages.without_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    kept = F.length("kept").cast("long")
    return rows.select(
        F.col("id").alias("doc_id"), (kept + count(removed)).alias("n_bytes"), count(removed).alias("n_removed"),
        count(F.size("spans")).alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two or three words that belong together, the 2000 strongest of each language."""
    found = collocations.collocations(read_table(spark, folder, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
