"""Ranked lexical search against brute force; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm import search
from eventide.llm.queries import search_documents

DOCS = "doc_id long, text string, item_id string, rank string, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def brute(docs, items, top=10):
    held = [(id, terms(text)) for id, text in docs]
    documents, length = sum(bool(t) for _, t in held), sum(sum(t.values()) for _, t in held)
    df = Counter(w for _, t in held for w in t)
    texts = defaultdict(set)
    for item, text in items:
        texts[item].add(text)
    out = []
    for item, several in texts.items():
        wanted, scored = sum((terms(t) for t in several), Counter()), []
        for id, own in held:
            m = 25 + 75 * sum(own.values()) * documents // max(1, length)
            weight = lambda w: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[w] + 1)))
            score = sum(n * weight(w) * (10**9 * own[w] // (1000 * own[w] + 8 * m)) for w, n in wanted.items() if w in own)
            if score > 0 and id is not None:
                scored.append((-score, id))
        out += [(item, rank, id, -score) for rank, (score, id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up(seed, n=150):
    rng = random.Random(seed)
    words = ["a", "B", "b", "of", "THE", "é", "中文", "x-y", " ", "it's", "r2", "ab", "abc", "_"] + [f"w{i}" for i in range(60)]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", " ", ". ", "\n", "--"]) for _ in range(k))
    docs = [(i, text(rng.randint(0, 30))) for i in range(n)] + [(1000, None), (1001, ""), (None, "a w1"), (1002, text(8000)), (1003, "...")]
    docs += [(i + 2000, t) for i, t in docs[:30]]  # copies, whose scores tie
    items = [(i, text(rng.randint(1, 8))) for i in range(25)] + [(30, None), (31, ""), (32, "a a a b"), (32, "a a a b"), (33, "w1"), (33, "w2 w3"), (34, "nowhere")]
    return docs, items


@pytest.mark.parametrize("block", [200, 10**7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "SCORES", 300)
    docs, items = made_up(4)
    table = spark.createDataFrame([(*d, "clash", "clash", "clash") for d in docs], DOCS).repartition(4)
    actual = search.search(table, spark.createDataFrame(items, "item_id long, text string"))
    expected = brute(docs, [i for i in items if i[1] is not None])
    assert sorted(map(tuple, actual.collect())) == expected
    assert len(expected) > 200


def test_empty_tables(spark):
    docs, items = made_up(5)
    table = spark.createDataFrame([(*d, "", "", "") for d in docs], DOCS)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert search.search(table.limit(0), queries).count() == 0
    assert search.search(table, queries.limit(0)).count() == 0


def test_query_over_documents(spark, sf0001):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(*columns).collect()]
    actual = search_documents(spark, sf0001)
    assert actual.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, actual.collect())) == brute(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
