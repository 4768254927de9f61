"""Ranked lexical search by scanning the documents for the terms of all queries.

There is no index of the documents. The terms of all items go into one
Aho-Corasick automaton with a space on both sides of each, so that only whole
terms match, and every text runs through it once. The first scan sums what the
weights need (how many documents hold a term, how long they are); the second
scores each document and keeps the best of each item.

Items are searched in blocks whose automaton has a bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import saved

#: Characters of items that are searched for together.
BLOCK = 20_000_000
#: Scores that a task holds at a time.
SCORES = 4_000_000
#: Parts in which the best documents of one item are ranked first.
PARTS = 64
LETTERS = bytes(range(48, 58)) + bytes(range(97, 123))
#: Lower-cases A-Z; ASCII characters that aren't letters or digits become spaces.
PLAIN = bytes(b if b in LETTERS or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def spaced(text: bytes) -> str:
    """A translated text with spaces around it, so that each of its terms has one on both sides."""
    return f" {text.decode('utf-8', 'replace')} "


class Items:
    """Terms of a block of items, and which items hold each, once for every time they do."""

    def __init__(self, texts: list[bytes]):
        held = [Counter(spaced(t.translate(PLAIN)).split(" ")) for t in texts]
        self.size = len(texts)
        self.terms = sorted({term for terms in held for term in terms if term})
        places = {term: i for i, term in enumerate(self.terms)}
        pairs = sorted((places[term], item, n) for item, terms in enumerate(held) for term, n in terms.items() if term)
        self.term, self.item, self.times = (np.array(c, np.int64) for c in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 3
        self.starts = np.searchsorted(self.term, np.arange(len(self.terms) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            out.add_word(f" {term} ", i)
        out.make_automaton()
        return out

    def scores(self, terms: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Score of each item for a document that gains so much from each of its terms."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - (np.cumsum(sizes) - sizes), sizes)
        out = np.zeros(self.size, np.int64)
        np.add.at(out, self.item[at], self.times[at] * np.repeat(gains, sizes))
        return out


def found(automaton: ahocorasick.Automaton, text: bytes | None) -> tuple[int, Counter]:
    """Number of terms in a text, and how often each of the automaton's occurs."""
    text = (text or b"").translate(PLAIN)
    return len(text.split()), Counter(i for _, i in automaton.iter(spaced(text))) if len(automaton) else Counter()


def counted(items: Broadcast):
    """Sums over the documents of a task: (term, documents); term -1 is any term, and -2 has all terms with repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, sums = items.value.automaton(), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                n, terms = found(automaton, text)
                sums.update(terms.keys())
                sums[-1] += n > 0
                sums[-2] += n
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array(sums.values(), pa.int64())], ["term", "n"])

    return run


def ranked(items: Broadcast, weights: Broadcast, documents: int, length: int, top: int):
    """The ``top`` documents (item, id, score) of each item in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Items = items.value
        automaton, weight = block.automaton(), weights.value
        best = [np.zeros(0, np.int64)] * 3  # item, score, id

        def keep(ids: list[int], scores: list[np.ndarray]) -> list[np.ndarray]:
            table = np.array(scores)
            row, item = np.nonzero(table)
            item, score, id = (np.concatenate(c) for c in zip(best, (item, table[row, item], np.array(ids, np.int64)[row])))
            order = np.lexsort((id, -score, item))
            item, score, id = item[order], score[order], id[order]
            place = np.arange(len(item)) - np.searchsorted(item, item)
            return [c[place < top] for c in (item, score, id)]

        ids, scores = [], []
        for batch in batches:
            for id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n, terms = found(automaton, text)
                if not terms:
                    continue
                term, times = np.fromiter(terms.keys(), np.int64), np.fromiter(terms.values(), np.int64)
                relative = 25 + 75 * n * documents // length
                ids.append(id)
                scores.append(block.scores(term, weight[term] * (1_000_000_000 * times // (1000 * times + 8 * relative))))
                if len(ids) * block.size > SCORES:
                    best = keep(ids, scores)
                    ids, scores = [], []
        if ids:
            best = keep(ids, scores)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["item", "score", "id"])

    return run


def search(docs: DataFrame, items: DataFrame, top: int = 10, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents of each item with a score above 0: ``item``, ``rank``, ``id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. A term weighs ``1000 * ln((2N + 2) / (2df + 1))``, with N documents
    that have terms, df of them with this one. Its occurrences count less and less,
    and the less the longer the document is. Equal scores rank by id.

    Null texts have no terms. Items that repeat an id count as one with all their
    distinct texts; documents without an id can't be found, but count in the
    statistics. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id].cast("long").alias("id"), docs[text].cast("binary").alias("text"))
    queries = items.select(items[item].alias("item"), items[item_text].alias("text")).where("text is not null")
    queries = queries.groupBy("item").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").cast("binary").alias("text"))
    # each item goes to one of as many blocks as keep an automaton small
    blocks = max(1, -(-(queries.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK))
    queries = saved(queries.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks))), "search-items")
    result = None
    for number in range(blocks):
        block = queries.where(F.col("block") == number).select("item", "text").toArrow()
        sent = spark.sparkContext.broadcast(Items(block["text"].to_pylist()))
        sums = texts.select("text").mapInArrow(counted(sent), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        sums = dict(zip(sums["term"].to_pylist(), sums["n"].to_pylist()))
        documents, length = sums.get(-1, 0), max(1, sums.get(-2, 0))
        holding = np.array([sums.get(i, 0) for i in range(len(sent.value.terms))], np.float64)
        weights = spark.sparkContext.broadcast(np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64))
        best = texts.where("id is not null").mapInArrow(ranked(sent, weights, documents, length, top), "item long, score long, id long")
        best = best.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
        for keys in (["item", "part"], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(block)), pa.int64()), "name": block["item"]}))
        best = saved(best.join(names, "item").select(F.col("name").alias(item), "rank", F.col("id").alias(id), "score"), "search-results")
        result = best if result is None else result.unionByName(best)
    return result
