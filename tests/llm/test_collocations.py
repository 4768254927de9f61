"""Phrase collocations against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm import collocations
from eventide.llm.queries import mine_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, shard string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(rows, least, longest, share=50, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        held = Counter()
        for p, n in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i : i + size]] = max(n, held[p[i : i + size]])
        scored = []
        for p, a in phrases.items():
            if p in held and 100 * held[p] >= share * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_up(seed, n=200):
    rng = random.Random(seed)
    words = ["a", "B", "b", "of", "THE", "é", "中文", "x-y", " ", "it's", "\x1c"]
    gaps = [" "] * 20 + [". ", ",", "\n", "\t", "  ", "!?", "\r\n"]
    text = lambda k: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(k))
    rows = [(i, text(rng.randint(0, 40)), rng.choice(["en", "de", None])) for i in range(n)]
    rows += [(None, None, "en"), (1, "", None), (2, "a a a a a a", "fr"), (3, text(5000), "en")] + rows[:20]
    return [(*r, "clash", 1, "clash") for r in rows]


@pytest.mark.parametrize("longest", [2, 3, 5])
def test_equals_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(collocations, "SHARD", 3000)
    rows = made_up(longest)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    actual = collocations.collocations(df, least=4, longest=longest)
    expected = brute(rows, 4, longest)
    assert sorted(map(tuple, actual.collect())) == expected
    assert len(expected) > 30


def test_only_the_best_are_listed(spark):
    rows = made_up(9)
    actual = collocations.collocations(spark.createDataFrame(rows, SCHEMA), least=3, top=5)
    assert sorted(map(tuple, actual.collect())) == brute(rows, 3, 3, top=5)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_over_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").collect()]
    actual = mine_collocations(spark, sf0001)
    assert actual.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, actual.collect())) == brute(rows, 10, 3)
