"""Language-model scores with word pair counts in a log-frequency Bloom filter.

Counts are rounded down to a growing scale. A pair on step q of it is put into
the filter q times, once for each step up to its own; probing step after step
until one is missing gives the count back.

The filter holds every pair of the training texts, so it grows with them. It is
made of many small blocks, each built by one task from its own pairs, and is
sent to the workers in parts of a fixed size: the texts, as numbers of words by
then, are read once for each part.

The model tells the most frequent words apart; all others are one class when
they stand in a pair, and share its probability by their own counts. Unknown
words get what a discount on the counts of that class leaves, divided by an
estimate of how many words the training texts don't show.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import computed, saved

#: Words that are told apart in pairs.
FREQUENT = 200_000
#: Bytes of the filter that are sent to every task at a time.
PART = 64_000_000
#: Training tokens for each block of the filter; it has fewer pairs.
BLOCK = 16384
BITS, PROBES = 16, 11
#: How many sightings of a word the single words count as, when the next word is predicted.
PRIOR = 300.0
DISCOUNT = 0.5
#: The end of a text is a token, and also stands before the first one; no word is empty.
END = b""
#: What counts are rounded down to: exact up to 5, then steps of a fifth.
SCALE = [1]
while SCALE[-1] < 2**62:
    SCALE.append(max(SCALE[-1] + 1, SCALE[-1] * 6 // 5))
SCALE = np.array(SCALE)


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def probes(pairs: np.ndarray, steps: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of each (pair, step)."""
    x = (pairs.astype(np.uint64) + steps.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)) * np.uint64(0x9E3779B97F4A7C15)
    for _ in range(PROBES):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        yield x ^ (x >> np.uint64(29))


def filter_block(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """The block of a filter that holds these pairs."""
    steps = np.searchsorted(SCALE, counts, "right")
    begins = np.cumsum(steps) - steps
    each = np.arange(steps.sum()) - np.repeat(begins, steps) + 1
    size = -(-len(each) * BITS // 8)
    bits = np.zeros(size * 8, bool)
    for place in probes(np.repeat(pairs, steps), each):
        bits[place % np.uint64(size * 8)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class FilterPart:
    """Every ``parts``-th block of a filter."""

    def __init__(self, blocks: int, parts: int, table: pa.Table):
        self.blocks, self.parts = blocks, parts
        sizes = np.zeros(-(-blocks // parts) + 1, np.int64)
        order = np.argsort(table["block"].to_numpy())
        held = [table["bits"][int(i)].as_py() for i in order]
        sizes[table["block"].to_numpy()[order] // parts + 1] = [len(b) for b in held]
        self.starts, self.bits = np.cumsum(sizes), np.frombuffer(b"".join(held), np.uint8)

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """Rounded count of each of this part's pairs; 0 if it is missing."""
        alive, at = np.arange(len(pairs)), pairs % self.blocks // self.parts
        start, size = self.starts[at] * 8, (self.starts[at + 1] - self.starts[at]) * 8
        alive, start, size = alive[size > 0], start[size > 0], size[size > 0].astype(np.uint64)
        steps, step = np.zeros(len(pairs), np.int64), 1
        while len(alive):
            left = np.arange(len(alive))
            for place in probes(pairs[alive], np.array([step])):
                place = start[left] + (place[left] % size[left]).astype(np.int64)
                left = left[(self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1) > 0]
            alive, start, size = alive[left], start[left], size[left]
            steps[alive] = step
            step += 1
        return np.where(steps > 0, SCALE[steps - 1], 0)


@dataclass
class Vocabulary:
    """The frequent words with their counts, and the sizes of the training texts.

    Place 0 stands for all other words, and counts one more than they do.
    """

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    unseen: float  # estimated number of words that the training texts don't show

    @property
    def single(self) -> np.ndarray:
        """Probability of each place without regard to the word before."""
        return self.counts / (self.total + 1)

    @property
    def before(self) -> np.ndarray:
        """What the counts of pairs with each first word are divided by.

        The filter takes a few pairs for seen that weren't; their expected number is added.
        """
        return self.counts + PRIOR + len(self.counts) * 2.0**-PROBES

    def places(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words, 1)}

    def chance(self, n: Column) -> Column:
        """log10 probability of a word that isn't frequent, among all of them, by its count."""
        others = self.distinct - len(self.words)
        return F.log10(F.when(n > 0, n - DISCOUNT).otherwise((1 + DISCOUNT * others) / self.unseen) / float(self.counts[0]))


@dataclass
class LanguageModel:
    """``others`` has the words that aren't frequent (``word``, ``n``), ``pairs`` the blocks of the filter (``block``, ``bits``)."""

    vocabulary: Vocabulary
    others: DataFrame
    pairs: DataFrame
    blocks: int


def frequent_from(counts: DataFrame, limit: int) -> int:
    """The count from which on words are frequent: the least with which at most ``limit`` are, to within 1 %."""
    level = F.floor(F.log(F.col("n").cast("double")) / float(np.log(1.01)))
    steps = counts.groupBy(level.alias("level")).agg(F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("words")).collect()
    held, cut = 0, max((s.most for s in steps), default=0) + 1
    for step in sorted(steps, key=lambda s: -s.level):
        held += step.words
        if held > limit:
            break
        cut = step.least
    return cut


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all tokens."""

    def counted(texts: list[str | None]) -> dict[str, list]:
        counts = Counter()
        for text in texts:
            counts.update(tokens(text))
        # one list for the whole batch, on its first row
        rest = [[]] * (len(texts) - 1)
        return {"words": [[w.decode("utf-8", "replace") for w in counts], *rest][: len(texts)], "times": [list(counts.values()), *rest][: len(texts)]}

    counts = computed(texts, "text", counted, words="array<string>", times="array<long>")
    return counts.select(F.explode(F.arrays_zip("words", "times")).alias("x")).groupBy(F.col("x.words").alias("word")).agg(F.sum("x.times").alias("n"))


def numbered(places: dict[bytes, int], words: list[bytes]) -> np.ndarray:
    """Places of a text's tokens, with the end before them too."""
    return np.fromiter(map(places.get, [END, *words], repeat(0)), np.int64, len(words) + 1)


def train(docs: DataFrame, text: str = "text") -> LanguageModel:
    """A model of all texts; null counts as an empty one."""
    texts = docs.select(docs[text].alias("text"))
    counts = saved(count_words(texts), "lm-counts")
    total, distinct, once, twice = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    # words seen once stay with the others, since they tell most about unknown ones
    least = max(2, frequent_from(counts.where("n > 1"), FREQUENT))
    top = counts.where(F.col("n") >= least).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    frequent = top["n"].to_numpy(np.int64)
    total = int(total or 0)
    # Chao's estimate, and as many again as are known, so that no unknown word is likelier than a known one
    unseen = distinct + 3 + once * once / (2 * max(1, twice))
    vocabulary = Vocabulary([w.encode() for w in top["word"]], np.append(total - frequent.sum() + 1, frequent), total, distinct, unseen)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary.words)

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {w: i for i, w in enumerate(sent.value, 1)}
        for batch in batches:
            numbers = [numbered(places, tokens(t)) for t in batch.column(0).to_pylist()]
            if numbers:
                pairs, times = np.unique(np.concatenate([(n[:-1] << 32) | n[1:] for n in numbers]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])

    def built(table: pa.Table) -> pa.Table:
        bits = filter_block(table["pair"].to_numpy(), table["n"].to_numpy())
        return pa.table({"block": table["block"][:1], "bits": pa.array([bits], pa.binary())})

    blocks = total // BLOCK + 1
    pairs = texts.mapInArrow(paired, "pair long, n long").withColumn("block", F.col("pair") % blocks)
    # dealt by block, so that counting and building need one shuffle
    pairs = pairs.repartition("block").groupBy("block", "pair").agg(F.sum("n").alias("n"))
    pairs = saved(pairs.groupBy("block").applyInArrow(built, "block long, bits binary"), "lm-pairs")
    return LanguageModel(vocabulary, counts.where(F.col("n") < least), pairs, blocks)


def pair_gains(numbers: DataFrame, model: LanguageModel) -> DataFrame:
    """``row`` and ``gain``: what the pairs that the filter knows add to the log10 probability of each text."""
    spark = numbers.sparkSession
    parts = max(1, -(-(model.pairs.agg(F.sum(F.length("bits"))).first()[0] or 0) // PART))
    single = spark.sparkContext.broadcast(model.vocabulary.single)
    gains, model_blocks = None, model.blocks
    for part in range(parts):
        blocks = model.pairs.where(F.col("block") % parts == part).toArrow()
        sent = spark.sparkContext.broadcast(FilterPart(model.blocks, parts, blocks))

        def gained(batches: Iterator[pa.RecordBatch], part=part, sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [np.frombuffer(b, np.int32) for b in batch.column(1).to_pylist()]
                if not texts:
                    continue
                # pairs across the bounds of texts belong to none
                ends = np.cumsum([len(t) for t in texts])
                words = np.concatenate(texts).astype(np.int64)
                pairs = (words[:-1] << 32) | words[1:]
                held = pairs % model_blocks % parts == part
                held[ends[:-1] - 1] = False
                own, back = np.unique(pairs[held], return_inverse=True)
                gain = np.log10(1 + sent.value.counts(own) / (PRIOR * single.value[own & (2**32 - 1)]))
                of = np.searchsorted(ends, np.flatnonzero(held), "right")
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.bincount(of, gain[back], len(texts)))], ["row", "gain"])

        found = saved(numbers.mapInArrow(gained, "row long, gain double"), "lm-gains")
        sent.destroy()
        gains = found if gains is None else gains.unionByName(found)
    return gains.groupBy("row").agg(F.sum("gain").alias("gain"))


def score(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every whole text.

    ``base_score`` is the log10 probability by add-one counts of single words,
    ``score`` that of the model. Null counts as an empty text, which is one end
    token. Repeated rows are scored each for itself; other columns are ignored.
    """
    vocabulary = model.vocabulary
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.select(docs[id].alias("id")).schema[0].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = sent.value.places()
        exact, single, before = np.log10(sent.value.counts + 1.0), np.log10(PRIOR * sent.value.single), np.log10(sent.value.before)
        exact[0] = 0
        for batch in batches:
            columns = [[], [], [], [], [], []]
            for text in batch.column(2).to_pylist():
                words = tokens(text)
                numbers = numbered(places, words)
                rare = np.flatnonzero(numbers[1:] == 0)
                row = (len(words), len(words) - len(rare), exact[numbers[1:]].sum(), single[numbers[1:]].sum() - before[numbers[:-1]].sum(),
                       [words[i].decode("utf-8", "replace") for i in rare], numbers.astype(np.int32).tobytes())
                for column, value in zip(columns, row):
                    column.append(value)
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string()), pa.binary()]
            arrays = [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "row", "n_tokens", "n_frequent", "base", "model", "others", "numbers"])

    rows = docs.select(docs[id].alias("id"), F.monotonically_increasing_id().alias("row"), docs[text].alias("text"))
    rows = saved(rows.mapInArrow(measured, f"id {kind}, row long, n_tokens long, n_frequent long, base double, model double, others array<string>, numbers binary"), "lm-texts")
    n = F.coalesce("n", F.lit(0))
    words = rows.select("row", F.explode("others").alias("word")).join(model.others, "word", "left")
    rest = words.groupBy("row").agg(F.count("n").alias("rest_known"), F.sum(F.log10(n + 1.0)).alias("rest_base"), F.sum(vocabulary.chance(n)).alias("rest_model"))
    gains = pair_gains(rows.select("row", "numbers"), model)
    zero = lambda name: F.coalesce(name, F.lit(0))
    return rows.join(rest, "row", "left").join(gains, "row", "left").select(
        F.col("id").alias(id), "n_tokens", (F.col("n_frequent") + zero("rest_known")).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rest_base") - F.col("n_tokens") * float(np.log10(vocabulary.total + vocabulary.distinct + 1))).alias("base_score"),
        (F.col("model") + zero("rest_model") + zero("gain")).alias("score"),
    )
