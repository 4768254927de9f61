"""Toxicity scores from a string-kernel support vector machine.

The kernel compares words by the letter triples that they share in order, with
less weight the wider a triple is spread, so an insult is found again with
letters inserted, dots between its letters, or an unknown ending. A few
landmark words stand for all others (the Nystroem method). With them the
machine's answer for a word is a sum over the word's own triples, read from one
table. A text scores as its worst words do.

Labels belong to whole texts, most of whose sentences are harmless. So training
first finds the words that occur, in ever new surroundings, in toxic texts
alone; these and ordinary words are what the machine learns to tell apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import computed, saved

SYMBOLS = 32
#: Letters of a word that are compared at once; longer ones are cut into overlapping parts.
REACH = 24
#: Weight of a triple for each letter that it skips, and the widest triple.
DECAY, SPAN = 0.6, 6
GAPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
#: Times that training adds the ordinary words which the machine gets wrong.
HARDER = 3
#: Scored words that a task remembers.
REMEMBERED = 1_000_000
#: Texts whose words are looked up together.
TOGETHER = 200

NOT_LETTER = re.compile(r"[\W\d_]+")
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
SPELLED = re.compile(r"(?<!\S)(?:[^\W\d_][^\w\s]?\s+){2,}[^\W\d_](?![^\W_])")


def units(text: str | None) -> set[str]:
    """Distinct words, and runs of single letters joined into a word."""
    text = (text or "").lower()
    found = set(text.split())
    found.update(NOT_LETTER.sub("", run) for run in SPELLED.findall(text))
    return found


def letters(word: str) -> str:
    """The word's letters; digits and signs within it count as the letters that they resemble."""
    core = word.strip(".,;:!?\"'()[]{}*#%&$")
    return core if core.isalpha() else NOT_LETTER.sub("", core.translate(LOOKALIKES) if NOT_LETTER.sub("", core) else "")


def encoded(words: list[str]) -> np.ndarray:
    """Symbols of each word from a start mark on, in REACH columns, filled up with zeros."""
    out = np.zeros((len(words), REACH), np.int64)
    for i, word in enumerate(words):
        codes = [ord(c) - 95 if "a" <= c <= "z" else 28 + ord(c) % 4 for c in word[: REACH - 1]]
        out[i, : len(codes) + 1] = [1, *codes]
    return out


def triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip letters: the triples' numbers, whether they lie in the word, and their weight."""
    for a, b in GAPS:
        last = codes[:, b:]
        yield (codes[:, :-b] * SYMBOLS + codes[:, a : a - b]) * SYMBOLS + last, last > 0, DECAY ** (b - 2)


def lengths(codes: np.ndarray) -> np.ndarray:
    """Norm of a word's triples; it depends on the number of letters alone."""
    return np.sqrt(sum(inside.sum(1) * weight**2 for _, inside, weight in triples(codes)) + 1e-9)


def feature_map(words: list[str]) -> np.ndarray:
    """Weights of all triples of each word; products of two rows are kernel values."""
    codes = encoded(words)
    out = np.zeros((len(words), SYMBOLS**3), np.float32)
    rows = np.arange(len(words))[:, None]
    for number, inside, weight in triples(codes):
        np.add.at(out, (np.broadcast_to(rows, number.shape)[inside], number[inside]), weight)
    return out / lengths(codes)[:, None].astype(np.float32)


@dataclass
class StringMachine:
    """The folded machine: ``table`` holds what each triple adds to a word's margin."""

    table: np.ndarray
    bias: float
    slope: float = 8.0
    middle: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def margins(self, words: list[str]) -> np.ndarray:
        codes = encoded(words)
        total = sum((self.table[number] * inside).sum(1) * weight for number, inside, weight in triples(codes))
        return np.where((codes[:, 3] > 0), total / lengths(codes) + self.bias, -1.0)

    def learn_words(self, raw: Iterable[str]) -> None:
        """Remember the margins of words that weren't seen yet."""
        new = [w for w in raw if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(raw)
        step = REACH // 2
        parts, owner = [], []
        for i, word in enumerate(new):
            word = letters(word)
            for at in range(0, max(1, len(word) - step), step) if len(word) >= REACH else (0,):
                parts.append(word[at : at + REACH - 1])
                owner.append(i)
        worst = np.full(len(new), -1.0)
        for at in range(0, len(parts), 20_000):
            np.maximum.at(worst, owner[at : at + 20_000], self.margins(parts[at : at + 20_000]))
        self.known.update(zip(new, worst.tolist()))

    def worst(self, texts: Iterable[str | None]) -> np.ndarray:
        """The largest margin of each text's words; -1 without words."""
        out, texts = [], iter(texts)
        while part := [units(text) for text in islice(texts, TOGETHER)]:
            every = set().union(*part)
            if not every <= self.known.keys():
                self.learn_words(every)
            out += [max(map(self.known.__getitem__, found), default=-1.0) for found in part]
        return np.clip(out, -3.0, 3.0)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (self.worst(texts) - self.middle)))


def support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 1000, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = weight / weight.sum()
    step = 1 / (2 * np.linalg.norm((x * weight[:, None]).T @ x, 2) + penalty)
    w = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * x.T @ (weight * y * slack))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def disguised(words: list[str], seed: int = 0) -> list[str]:
    """Each word once with a letter inserted and once with a letter left out."""
    rng = np.random.default_rng(seed)
    out = []
    for word in words:
        at, other = int(rng.integers(1, len(word))), int(rng.integers(1, len(word)))
        out += [word[:at] + chr(97 + int(rng.integers(26))) + word[at:], word[:other] + word[other + 1 :]]
    return out


def fit(bad: list[str], plain: list[str], landmarks: int = 400, seed: int = 0) -> StringMachine:
    """Train on toxic and ordinary words, both represented by their kernel values with landmark words."""
    if not bad or not plain:
        return StringMachine(np.zeros(SYMBOLS**3, np.float32), -1.0)
    rng = np.random.default_rng(seed)
    half = landmarks // 2
    chosen = [*bad[: half // 2], *rng.permutation(bad[half // 2 :])[: half // 2], *plain[: half // 2], *rng.permutation(plain[half // 2 :])[: half // 2]]
    base = feature_map([str(w) for w in chosen])
    values, vectors = np.linalg.eigh((base @ base.T).astype(np.float64))
    keep = values > 1e-6
    root = vectors[:, keep] / np.sqrt(values[keep])
    bad = bad + disguised(bad)
    words = bad + plain
    near = np.concatenate([feature_map(words[i : i + 500]) @ base.T for i in range(0, len(words), 500)]) @ root
    y = np.repeat([1.0, -1.0], [len(bad), len(plain)])
    # a harmless text has many words, and none of them may look like an insult
    weight = np.where(y > 0, 1 / len(bad), 4 / len(plain))
    w, bias = support_vectors(near, y, weight)
    return StringMachine((base.T @ (root @ w)).astype(np.float32), bias)


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic", most: int = 12_000) -> StringMachine:
    """Fit the machine to ``labelled`` texts, of which at most about ``most`` should be given.

    A word speaks for toxicity if it stands in toxic texts only, between so many
    different neighbours that chance, or copies of one text, can't explain it.
    """

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for body, label in zip(batch["text"], batch["toxic"]):
                words = [letters(w) for w in body.lower().split()]
                around = [f"{a} {b}" for a, b in zip(["", *words], [*words[1:], ""])]
                yield pd.DataFrame({"word": words, "around": around, "toxic": label})

    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).alias("toxic")).where("text is not null and toxic is not null")
    rows = saved(rows, "toxicity-sample")
    seen = rows.mapInPandas(surroundings, "word string, around string, toxic int").where(F.length("word").between(3, REACH - 1))
    words = seen.groupBy("word", F.xxhash64("around").alias("around")).agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("least"))
    words = words.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("least") == 0).alias("plain"))
    words = saved(words, "toxicity-words")
    bad, plain = words.agg(F.sum("bad"), F.sum("plain")).first()
    share = (bad or 0) / max(1, (bad or 0) + (plain or 0))
    if not 0 < share < 1:
        return fit([], [])
    needed = max(3, int(np.ceil(np.log(1e-6) / np.log(share))))
    telling = words.where((F.col("bad") >= needed) & (F.col("plain") * 50 <= F.col("bad"))).orderBy(F.desc("bad"), "word").limit(2000)
    usual = words.where("plain > 0 and plain * 4 >= bad")
    common = usual.orderBy(F.desc("plain"), "word").limit(2000).union(usual.orderBy(F.xxhash64("word")).limit(4000))
    bad_words, plain_words = [r.word for r in telling.collect()], sorted({r.word for r in common.collect()})
    machine = fit(bad_words, plain_words)
    for _ in range(HARDER):
        plain_words = hardest(usual, machine) + plain_words
        machine = fit(bad_words, list(dict.fromkeys(plain_words)))
    calibrate(machine, rows)
    return machine


def hardest(words: DataFrame, machine: StringMachine, most: int = 2000) -> list[str]:
    """The ordinary words that the machine takes for insults, or nearly so, worst first."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "margin": machine.margins(list(batch["word"]))})

    found = words.select("word").mapInPandas(measured, "word string, margin double").where("margin > -0.8")
    return [r.word for r in found.orderBy(F.desc("margin"), "word").limit(most).collect()]


def calibrate(machine: StringMachine, rows: DataFrame) -> None:
    """Set the logistic curve from margins to scores by the labels of whole texts."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"worst": machine.worst(batch["text"]), "toxic": batch["toxic"]})

    seen = rows.mapInPandas(measured, "worst double, toxic int").toPandas()
    x, y = seen["worst"].to_numpy(), seen["toxic"].to_numpy() > 0
    # the cut with the fewest errors, in the middle of the widest gap that has it
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + (~y).sum() - np.concatenate([[0], np.cumsum(~y)])
    gaps = np.diff(np.concatenate([[x[0] - 0.1], x, [x[-1] + 0.1]]))
    # of the machine's own margin, which a few labels can't move it out of
    edges = np.concatenate([[x[0] - 0.1], x, [x[-1] + 0.1]])
    allowed = (gaps > 0) & (np.abs((edges[1:] + edges[:-1]) / 2) <= 1)
    if not allowed.any():
        return
    best = np.flatnonzero((errors == errors[allowed].min()) & allowed)
    k = best[gaps[best].argmax()]
    # a score of 0.7 lies on the cut
    machine.middle = float((edges[k] + edges[k + 1]) / 2 - np.log(0.7 / 0.3) / machine.slope)


def score(docs: DataFrame, machine: StringMachine, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is worse) of every whole text.

    Null and empty texts get the score of a text without any telling word.
    Repeated rows are scored alike; other columns are ignored.
    """

    rows = docs.select(docs[id].cast("long").alias(id), docs[text].alias("text"))
    return computed(rows, "text", lambda texts: {"score": machine.scores(texts)}, score="double")


def without_toxic(docs: DataFrame, machine: StringMachine, limit: float = 0.7, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(machine.scores(batch.column(text).to_pylist()) < limit))

    return docs.mapInArrow(kept, docs.schema)
