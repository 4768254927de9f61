"""Phrases whose words occur together more often than apart, from an FM-index per shard.

A shard is a bounded run of one language's text, as numbers of words. Its index
holds the words that stand before its suffixes in their sorted order (the
Burrows-Wheeler transform), from which everything else follows: rows that begin
with a phrase lie together, so the phrase is an interval of rows. Its right
extensions are the runs within the interval, and its left extensions are the
words that the transform has there.

Each shard lists its words and pairs with their intervals. Only phrases that are
frequent over all shards are extended by a further word, so rare phrases, which
are most of them, cost nothing beyond two words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import saved

#: Bytes of text that one index covers.
SHARD = 16_000_000
UNKNOWN = "und"
#: What ends a piece of text; phrases don't reach beyond it.
ENDS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(bytes(range(65, 91)) + ENDS, bytes(range(97, 123)) + b"." * len(ENDS))
GRAMS = "lang string, shard long, phrase string, n long, low int"


def transform(numbers: np.ndarray, depth: int) -> np.ndarray:
    """The word before each suffix, with the suffixes sorted by their first ``depth`` words; the text is taken as a ring."""
    order = np.arange(len(numbers))
    for k in reversed(range(depth)):
        order = order[np.argsort(np.roll(numbers, -k)[order], kind="stable")]
    return np.roll(numbers, 1)[order]


class PhraseIndex:
    """Intervals of phrases in a shard; 0 stands between pieces."""

    def __init__(self, before: np.ndarray):
        self.before = before
        #: Row of the suffix that is one word shorter, and the other way round.
        self.shorter = np.argsort(before, kind="stable")
        self.longer = np.empty(len(before), np.int64)
        self.longer[self.shorter] = np.arange(len(before))

    def pairs(self) -> tuple[np.ndarray, ...]:
        """First word, second word (0 for a single word), first row and number of rows of all words and pairs."""
        first = self.before[self.shorter].astype(np.int64)
        second = first[self.shorter]
        out = []
        for keys, wanted in ((first, first > 0), ((first << 32) | second, (first > 0) & (second > 0))):
            begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            sizes = np.diff(np.append(begins, len(keys)))
            held = wanted[begins]
            out.append((first[begins[held]], second[begins[held]] * (len(out) > 0), begins[held], sizes[held]))
        return tuple(np.concatenate(c) for c in zip(*out))

    def left(self, lows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Phrases one word longer than the given ones: place of the given phrase, new first word, first row, number of rows.

        The given phrases must have equal lengths. A longer phrase is left out unless
        it also extends one of them to the right.
        """
        owner = np.repeat(np.arange(len(lows)), sizes)
        rows = np.arange(len(owner)) + np.repeat(lows - (np.cumsum(sizes) - sizes), sizes)
        words = self.before[rows].astype(np.int64)
        inside, rows, owner = words > 0, rows[words > 0], owner[words > 0]
        keys, at, counts = np.unique((owner << 32) | words[inside], return_index=True, return_counts=True)
        new = self.longer[rows[at]]
        order = np.argsort(lows)
        near = order[np.searchsorted(lows[order], new, "right") - 1]
        held = (lows[near] <= new) & (new < lows[near] + sizes[near])
        return (keys >> 32)[held], (keys & (2**32 - 1))[held], new[held], counts[held]


def indexed(depth: int):
    """Make indexes of the rows (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)

        def index(lang: str) -> pa.RecordBatch:
            numbers: dict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            numbers[b"."] = 0
            words = np.fromiter((numbers[w] for text in held.pop(lang) for w in text.split()), np.int32)
            sizes.pop(lang)
            names = pa.array([b.decode("utf-8", "replace") for b in numbers])
            return pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names), pa.array([transform(words, depth).tobytes()])],
                ["lang", "words", "before"],
            )

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = (text.translate(PLAIN) + b".").replace(b".", b" . ")
                # a very long text is cut between pieces
                start = 0
                while start < len(text):
                    end = len(text) if len(text) - start <= SHARD else text.index(b".", start + SHARD) + 1
                    held[lang].append(text[start:end])
                    sizes[lang] += end - start
                    start = end
                    if sum(sizes.values()) > SHARD:
                        yield index(max(sizes, key=sizes.get))
        for lang in list(held):
            yield index(lang)

    return run


def grams(lang: str, shard: int, phrases: pa.Array, n: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    size = len(phrases)
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, size), pa.repeat(pa.scalar(shard, pa.int64()), size), phrases, pa.array(n, pa.int64()), pa.array(low, pa.int32())],
        ["lang", "shard", "phrase", "n", "low"],
    )


def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs of each index (shard, lang, words, before)."""
    for batch in batches:
        for row in range(len(batch)):
            shard, lang, before = (batch.column(c)[row].as_py() for c in ("shard", "lang", "before"))
            words = batch.column("words")[row].values
            first, second, low, n = PhraseIndex(np.frombuffer(before, np.int32)).pairs()
            for start in range(0, len(low), 500_000):
                part = slice(start, start + 500_000)
                a, b = words.take(pa.array(first[part])), words.take(pa.array(second[part]))
                phrases = pc.if_else(pa.array(second[part] > 0), pc.binary_join_element_wise(a, b, " "), a)
                yield grams(lang, shard, phrases, n[part], low[part])


def extended(index: pa.Table, phrases: pa.Table) -> pa.Table:
    """Phrases one word longer than the frequent ones of a shard (phrase, n, low)."""
    if not len(index) or not len(phrases):
        return pa.Table.from_batches([], pa.schema([("lang", pa.string()), ("shard", pa.int64()), ("phrase", pa.string()), ("n", pa.int64()), ("low", pa.int32())]))
    before = np.frombuffer(index["before"][0].as_py(), np.int32)
    low, n = phrases["low"].to_numpy().astype(np.int64), phrases["n"].to_numpy()
    of, word, new, counts = PhraseIndex(before).left(low, n)
    longer = pc.binary_join_element_wise(index["words"][0].values.take(pa.array(word)), phrases["phrase"].combine_chunks().take(pa.array(of)), " ")
    return pa.Table.from_batches([grams(index["lang"][0].as_py(), index["shard"][0].as_py(), longer, counts, new)])


def frequent_phrases(docs: DataFrame, least: int, longest: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``phrase``, ``words`` and count ``n`` of all phrases of up to ``longest`` words that occur ``least`` times, and all single words."""
    rows = docs.select(F.coalesce(docs[lang].cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(docs[text], F.lit("")).cast("binary").alias("text"))
    indexes = rows.mapInArrow(indexed(max(2, longest - 1)), "lang string, words array<string>, before binary")
    indexes = saved(indexes.withColumn("shard", F.monotonically_increasing_id()), "phrase-indexes")
    level = indexes.select("shard", "lang", "words", "before").mapInArrow(listed, GRAMS)
    total = F.sum("n").over(Window.partitionBy("lang", "phrase"))
    single = ~F.col("phrase").contains(" ")
    found = []
    for size in range(2, longest + 1):
        # a phrase has at most one row for each shard, so no group is large
        level = saved(level.withColumn("total", total).where((F.col("total") >= least) | single), f"phrases-{size}")
        found.append(level)
        if size < longest:
            alive = level.where(~single).select("shard", "phrase", "n", "low")
            level = indexes.groupBy("shard").cogroup(alive.groupBy("shard")).applyInArrow(extended, GRAMS)
    every = found[0]
    for level in found[1:]:
        every = every.unionByName(level)
    counts = every.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return saved(counts.withColumn("words", F.size(F.split("phrase", " "))), "phrase-counts")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, share: int = 50, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much oftener their parts occur together than chance has it.

    Phrases have 2 to ``longest`` words and occur ``a >= least`` times. Cutting one
    in two parts that occur ``l`` and ``r`` times scores ``a * a / (l * r)`` in
    millionths, rounded down; the cut with the lowest score counts, the first of
    equal ones. A phrase goes if a longer one holds it and occurs at least
    ``share`` percent as often. ``n`` is the number of words in the language.

    A null language is ``und``, and a null text is empty. Repeated rows count each
    time. Other columns are ignored. Very long texts are indexed in several parts.
    """
    counts = frequent_phrases(docs, least, longest, lang, text)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("all_words"))
    phrases = counts.where("words > 1")

    parts = F.split("phrase", " ")
    within = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(parts, i, k), ' '))))")
    longer = phrases.where("words > 2").withColumn("parts", parts).select("lang", F.explode(within).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("n")))

    cut = lambda k: F.struct(k.alias("k"), F.array_join(F.slice("parts", F.lit(1), k), " ").alias("first"), F.array_join(F.slice("parts", k + 1, F.col("words")), " ").alias("rest"))
    cuts = kept.withColumn("parts", parts).select("lang", "phrase", F.col("n").alias("a"), F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), cut)).alias("cut"))
    part = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.select("lang", "phrase", "a", "cut.*").join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.withColumn("above", F.lit(1_000_000).cast("decimal(7,0)") * wide("a") * wide("a")).withColumn("below", wide("l") * wide("r"))
    scored = cuts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"))

    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "worst.l", "worst.r", F.col("all_words").alias("n"), "worst.score")
