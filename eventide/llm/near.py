"""Similarity join of texts by the Jaccard similarity of their word n-grams.

1. Texts with the same words are one node, whatever the number of copies.
2. Each node gets MinHash values. Nodes that agree in a band of them are
   candidates; each is linked to the smallest node of its band's bucket only, so
   the links grow with the nodes. Their connected components are the groups
   within which similar texts can lie.
3. Within a group all pairs are compared by MinHash values, a few at a time. A
   pair is dropped once the posterior probability that it reaches the threshold
   is below the tolerance; the others are verified on the n-grams themselves.
   Large groups are split into cells that are compared two by two.

A task hands on counts and one link per text, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.exact import first_per_key
from eventide.llm.shared import computed, saved, spaced

BANDS, ROWS = 32, 5
#: MinHash values that are compared before each decision to drop a pair.
STEP = 32
#: Texts and characters of one cell, about.
CELL_TEXTS, CELL_CHARS = 1000, 16_000_000

MULTIPLIERS = np.random.default_rng(20).integers(0, 2**31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def node(text: Column) -> Column:
    """Number of a text: a 64-bit hash of its words."""
    return F.xxhash64(F.trim(spaced(text)))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Distinct hashes of the runs of ``words`` words; a shorter text is one run, an empty one has none."""
    found = (text or "").encode("utf-8", "replace").split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, found)), np.uint64)
    size = min(words, len(found))
    runs = np.zeros(len(found) - size + 1, np.uint64)
    for k in range(size):
        runs = (runs ^ (runs >> np.uint64(31))) * MIX + hashes[k : k + len(runs)]
    runs = (runs ^ (runs >> np.uint64(33))) * MIX
    return np.unique(runs ^ (runs >> np.uint64(29)))


def minhash(runs: np.ndarray) -> np.ndarray:
    """Smallest value of the runs under each of the hash functions."""
    least = np.full(len(MULTIPLIERS), 2**32 - 1, np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (MULTIPLIERS[:, None] * short[None, at : at + 2048]).min(axis=1), out=least)
    return least


def bands(least: np.ndarray) -> np.ndarray:
    """One hash for each band of MinHash values."""
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    out = np.arange(1, BANDS + 1, dtype=np.uint64) * MIX
    for k in range(ROWS):
        out = (out ^ (out >> np.uint64(29)) ^ rows[:, k]) * MIX
    return (out ^ (out >> np.uint64(32))).view(np.int64)


def fewest_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After so many compared values, the fewest matches with which a pair stays.

    With a uniform prior the posterior of the similarity is a beta distribution,
    whose upper tail is a binomial sum.
    """
    out = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        tail = 0.0
        for m in range(n + 1):
            # P(similarity >= threshold | m matches of n) = P(Binomial(n + 1, threshold) <= m)
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if tail >= tolerance:
                out[n] = m
                break
    return out


def linked(texts: list[str | None], side: np.ndarray | None, words: int, threshold: float, tolerance: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, the later texts with at least the threshold's similarity; only of the other side, if sides are given."""
    sets = [shingles(t, words) for t in texts]
    sizes = np.array([len(s) for s in sets])
    values = np.stack([minhash(s) for s in sets])
    ends = np.cumsum(sizes)
    vocabulary, ids = np.unique(np.concatenate(sets), return_inverse=True)
    fewest = fewest_matches(threshold, tolerance)
    held = np.zeros(len(vocabulary), bool)
    for i in range(len(texts) - 1):
        later = np.arange(i + 1, len(texts))
        if side is not None:
            later = later[side[later] != side[i]]
        low, high = np.minimum(sizes[later], sizes[i]), np.maximum(sizes[later], sizes[i])
        later = later[(low > 0) & (low >= threshold * high - 1e-9)]
        matches = np.zeros(len(later), np.int64)
        for n, least in fewest.items():
            matches += (values[later, n - STEP : n] == values[i, n - STEP : n]).sum(axis=1)
            later, matches = later[matches >= least], matches[matches >= least]
        if len(later):
            own = ids[ends[i] - sizes[i] : ends[i]]
            held[own] = True
            common = np.array([held[ids[ends[j] - sizes[j] : ends[j]]].sum() for j in later])
            held[own] = False
            yield i, later[common >= threshold * (sizes[later] + sizes[i] - common) - 1e-9]


def similar_texts(docs: DataFrame, id: str, text: str, words: int, threshold: float, tolerance: float) -> tuple[DataFrame, DataFrame]:
    """``rows`` (id, node) of all documents, and ``nodes`` (node, first_id, copies, class, links) of all texts."""

    def banded(texts: list[str | None]) -> dict[str, list]:
        runs = [shingles(t, words) for t in texts]
        return {"runs": [len(r) for r in runs], "bands": [bands(minhash(r)) if len(r) else [] for r in runs]}

    rows = docs.select(docs[id].cast("long").alias("id"), node(docs[text]).alias("node"), F.length(docs[text]).cast("long").alias("chars"), docs[text].alias("text"))
    rows = saved(computed(rows, "text", banded, runs="long", bands="array<long>"), "near-rows")
    buckets = rows.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    shared = saved(shared.select("bucket", "least"), "near-buckets")
    groups = connected_components(buckets.join(shared, "bucket").select(F.col("node").alias("a"), F.col("least").alias("b")))

    nodes = rows.groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.max("chars").alias("chars"), F.max("runs").alias("runs"))
    nodes = saved(nodes, "near-nodes")
    members = saved(nodes.join(groups, "node"), "near-members")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / CELL_TEXTS), F.ceil(F.sum("chars") / CELL_CHARS)).alias("cells"))
    members = saved(members.join(sizes, "component").select("node", "component", "copies", "runs", "cells"), "near-members")

    # a cell of a large group holds texts of like size, as only those can be similar; it meets the cells of its own and the next size
    level = F.when(F.col("cells") > 1, F.floor(F.log(F.col("runs").cast("double")) / log(1 / threshold))).otherwise(0).cast("long")
    cell = lambda level, part: F.struct(level.alias("level"), part.cast("long").alias("part"))
    own = cell(F.col("level"), F.pmod(F.xxhash64("node"), F.col("cells")))
    others = F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)
    two = lambda a, b: F.struct(F.least(a, b).alias("one"), F.greatest(a, b).alias("two"))
    at_level = lambda level: lambda part: two(F.col("own"), cell(level, part))
    meets = F.when(F.col("cells") == 1, F.array(two(own, own))).otherwise(
        F.concat(*[F.transform(others, at_level(F.col("level") + step)) for step in (-1, 0, 1)])
    )
    texts = first_per_key(docs.select(docs[id].alias("id"), docs[text].alias("text")), node(F.col("text")), "id")
    texts = texts.select(F.col("key").alias("node"), "doc.text").join(members, "node").withColumn("level", level)
    texts = texts.withColumn("own", own).withColumn("meet", F.explode(meets))

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        side = None if group["one_cell"].iloc[0] else group["first"].to_numpy()
        copies, links, root = group["copies"].to_numpy(), np.zeros(len(group), np.int64), np.arange(len(group))
        for i, found in linked(list(group["text"]), side, words, threshold, tolerance):
            links[i] += copies[found].sum()
            links[found] += copies[i]
            for j in found.tolist():
                a, b = i, j
                while root[a] != a:
                    root[a] = a = root[root[a]]
                while root[b] != b:
                    root[b] = b = root[root[b]]
                root[max(a, b)] = min(a, b)
        for i in range(len(root)):
            root[i] = root[root[i]]
        return pd.DataFrame({"node": group["node"], "links": links, "root": group["node"].to_numpy()[root]})

    texts = texts.select("node", "component", "text", "copies", "meet", (F.col("meet.one") == F.col("meet.two")).alias("one_cell"), (F.col("own") == F.col("meet.one")).alias("first"))
    found = saved(texts.groupBy("component", "meet").applyInPandas(compared, "node long, links long, root long").where("links > 0"), "near-links")
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("component", "class")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(links, "node", "left").join(classes, "node", "left")
    nodes = nodes.select("node", "first_id", "copies", F.coalesce("class", "node").alias("class"), F.coalesce("links", F.lit(0)).alias("links"))
    return rows.select("id", "node"), saved(nodes, "near-classes")


def similarity_classes(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """``id``, ``class_id``, ``n_links`` and ``n_copies`` of every document.

    Documents are linked if at least ``threshold`` of their distinct word n-grams
    agree. ``n_links`` counts a document's partners, copies included, and
    ``n_copies`` the documents with the same words, itself included. A class is
    what links connect; its id is the smallest of its documents' ids. White space
    doesn't matter, case does. A text with fewer words than ``words`` is one
    n-gram. Null and empty texts are copies of each other. Repeated rows count as
    copies. Other columns are ignored.
    """
    rows, nodes = similar_texts(docs, id, text, words, threshold, tolerance)
    ids = nodes.groupBy("class").agg(F.min("first_id").alias("class_id"))
    nodes = saved(nodes.join(ids, "class").select("node", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("n_copies")), "near-result")
    return rows.join(nodes, "node").select(F.col("id").alias(id), "class_id", "n_links", "n_copies")


def one_of_each_class(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class, the document with the smallest id, with all columns."""
    _, nodes = similar_texts(docs, id, text, words, threshold, tolerance)
    first = F.min(F.struct(F.col("first_id").isNull(), F.col("first_id"), F.col("node")))
    stays = nodes.groupBy("class").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select("class", F.col("first.node").alias("stays"))
    goes = saved(nodes.join(stays, "class").where("node != stays").select(F.col("node").alias("key")), "near-dropped")
    return first_per_key(docs, node(docs[text]), id).join(goes, "key", "left_anti").select("doc.*")
