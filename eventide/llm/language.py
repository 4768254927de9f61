"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over
a window's bytes; the strongest answer of each filter feeds a softmax over the
languages. A text's answer is the mean over all its windows. The network is
trained here, in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import computed

WIDTHS = (2, 3, 4)
FILTERS = 12
WINDOW = 256
#: Windows that are scored at once.
BATCH = 512


def windows_of(data: bytes) -> np.ndarray:
    """The text in rows of WINDOW bytes, the last one filled up with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """One-hot bytes, so a filter is a table of weights by offset and byte."""

    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    @classmethod
    def random(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        f = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        n = FILTERS * len(WIDTHS)
        return cls(languages, [f(w, 256, FILTERS) for w in WIDTHS], np.zeros(n, np.float32), f(n, len(languages)), np.zeros(len(languages), np.float32))

    def pooled(self, x: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter in each window, and where it lies."""
        out, at = [], []
        for table in self.filters:
            width = len(table)
            n = x.shape[1] - width + 1
            response = table[0][x[:, :n]]
            for k in range(1, width):
                response += table[k][x[:, k : k + n]]
            if places:
                at.append(response.argmax(axis=1))
            out.append(response.max(axis=1))
        return np.concatenate(out, axis=1) + self.bias, at

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(np.maximum(self.pooled(x)[0], 0) @ self.dense + self.offset)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 96, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
        """Adam on the cross entropy; a filter learns from the place of its largest response."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.bias, self.dense, self.offset]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            xs, ys = x[rows], y[rows]
            raw, at = self.pooled(xs, places=True)
            hidden = np.maximum(raw, 0)
            error = softmax(hidden @ self.dense + self.offset)
            error[np.arange(batch), ys] -= 1
            error /= batch
            back = (error @ self.dense.T) * (raw > 0)
            grads = []
            for i, (table, place) in enumerate(zip(self.filters, at)):
                own, grad = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(table)
                for k in range(len(table)):
                    seen = np.take_along_axis(xs, place + k, axis=1)
                    np.add.at(grad[k], (seen, np.arange(FILTERS)), own)
                grads.append(grad)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            for w, g, (m, v) in zip(weights, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and mean probability; ``und`` and 0 for null, no letter, or an untrained network."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        x = windows_of(text.encode("utf-8", "replace"))
        mean = sum(self.probabilities(x[i : i + BATCH]).sum(0) for i in range(0, len(x), BATCH)) / len(x)
        best = int(mean.argmax())
        return self.languages[best], float(min(1.0, mean[best]))


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


#: The sample of a language is drawn in so many parts, so that no task ranks all its texts.
SAMPLE_PARTS = 50


def train(
    labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 1500, excerpt: int = 1000
) -> ByteNetwork:
    """Fit the network to at most ``per_language`` labelled texts of each language.

    The hash of id and text decides which ones, and from which place in each text
    an excerpt of at most ``excerpt`` characters is taken. Null texts and labels
    are left out; without any labelled text the network knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(id, text).alias("order"))
    rows = rows.where("text is not null and lang is not null")
    start = F.pmod("order", F.greatest(F.lit(1), F.length("text") - excerpt + 1)).cast("int") + 1
    rows = rows.select("lang", "order", F.substring("text", start, F.lit(excerpt)).alias("text"))
    parts = min(SAMPLE_PARTS, per_language)
    place = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("order"), F.lit(parts))).orderBy("order"))
    rows = rows.withColumn("place", place).where(F.col("place") <= per_language // parts)
    sample = rows.select("lang", "text").toPandas().sort_values(["lang", "text"])
    languages = sorted(set(sample["lang"]))
    network = ByteNetwork.random(languages)
    if languages:
        cut = [(windows_of(t.encode("utf-8", "replace")), languages.index(name)) for name, t in zip(sample["lang"], sample["text"])]
        x, y = np.concatenate([w for w, _ in cut]), np.concatenate([np.full(len(w), i) for w, i in cut])
        # each language counts the same, however many texts it has
        rng, most = np.random.default_rng(0), np.bincount(y).max()
        rows = np.concatenate([rng.choice(np.flatnonzero(y == i), most) for i in range(len(languages))])
        network.fit(x[rows], y[rows])
    return network


def identify(docs: DataFrame, network: ByteNetwork, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Null texts and those without a letter are ``und`` with score 0. Repeated rows
    are judged alike; other columns are ignored.
    """

    def judged(texts: list[str | None]) -> dict[str, list]:
        found = [network.predict(t) for t in texts]
        return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    rows = docs.select(docs[id].cast("long").alias(id), docs[text].alias("text"))
    return computed(rows, "text", judged, lang_pred="string", score="double")
