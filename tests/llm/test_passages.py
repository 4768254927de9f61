"""Removal of repeated passages against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import passages
from eventide.session import shared_dir

SCHEMA = "doc_id long, text string, spans string, kept int, mark string"


def brute(rows):
    """Spans and kept bytes per row, by a dictionary of all strings."""
    ids = [passages.LAST_ID if r[0] is None else r[0] for r in rows]
    texts = [(r[1] or "").encode() for r in rows]
    first: dict[bytes, int] = {}
    for id, text in zip(ids, texts):
        for i in range(len(text) - passages.LENGTH + 1):
            string = text[i : i + passages.LENGTH]
            first[string] = min(id, first.get(string, id))
    out = []
    for id, text in zip(ids, texts):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - passages.LENGTH + 1):
            if first[text[i : i + passages.LENGTH]] < id:
                gone[i : i + passages.LENGTH] = True
        spans = np.flatnonzero(np.diff(np.append(False, gone))).reshape(-1, 2)
        out.append((id, tuple(map(tuple, spans.tolist())), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out)


def made_up(seed=3, n=120):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdéß中", k=rng.randint(1, 6))) for _ in range(200)]
    prose = lambda k: " ".join(rng.choices(words, k=k))
    shared = [prose(rng.randint(8, 60)) for _ in range(6)] + ["license " * 30, "a" * 49, "b" * 50, "ab" * 200]
    rows = [(None, shared[0]), (7000, None), (7001, ""), (7002, "short"), (7003, "a" * 400), (7004, "a" * 49), (7005, prose(4000))]
    for i in range(n):
        parts = [prose(rng.randint(0, 40)), rng.choice(shared), prose(rng.randint(0, 40)), rng.choice(shared)]
        rows.append((rng.randrange(5000) if i % 20 else 5, "".join(parts)))
    rows += [(r[0] + 10_000, r[1]) for r in rows[10:20]] + [rows[30]]
    return [(*r, "clash", 1, "clash") for r in rows]


def found(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(
        (passages.LAST_ID if r.id is None else r.id, tuple((s.start, s.end) for s in r.spans or []), bytes(r.kept))
        for r in passages.without_repeats(df).collect()
    )


def test_removes_what_brute_force_removes(spark):
    rows = made_up()
    actual = found(spark, rows)
    assert actual == brute(rows)
    assert sum(bool(r[1]) for r in actual) > 50


def test_crowded_marks_give_the_same(spark, monkeypatch):
    rows = [r for i, r in enumerate(made_up(5)) if r[0] is not None]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    whole = found(spark, rows)
    assert whole == brute(rows)
    monkeypatch.setattr(passages, "CROWD", 2)
    assert found(spark, rows) == whole


def test_empty_table(spark):
    assert passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_tables_that_the_result_reads_stay(spark):
    tables = lambda: {p.as_uri().replace("file:///", "file:/") for p in Path(shared_dir(spark)).rglob("*.parquet") if p.is_file()}
    before = tables()
    result = passages.without_repeats(spark.createDataFrame(made_up(), SCHEMA))
    assert tables() - before == {f.replace("file:///", "file:/") for f in result.inputFiles()}


def test_joined_texts_have_the_marks_and_stretches_of_each():
    texts = [r[1].encode() for r in made_up(7) if r[1] and len(r[1]) >= passages.LENGTH]
    own = [set(passages.marks(t).tolist()) for t in texts]
    codes = list(range(len(texts)))
    batch = pa.RecordBatch.from_pydict({"text": texts, "code": codes, "key": codes, "first": codes, "wanted": [sorted(m)[::2] for m in own]})
    assert sorted(zip(*passages.marks_of(batch).to_pydict().values())) == sorted((m, i) for i in codes for m in own[i])
    wanted = sorted({m for s in own for m in sorted(s)[::2]})
    alone = [row for i, t in zip(codes, texts) for row in zip(*(list(c) for c in passages.stretches_of(i, i, t, wanted)))]
    assert list(zip(*passages.cut_texts(batch).to_pydict().values())) == alone


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_order(letters):
    rng = np.random.default_rng(letters)
    text = np.append(rng.integers(1, letters + 1, 700), np.zeros(100, int))
    order = np.argsort(passages.suffix_ranks(text, 50))
    prefixes = [tuple(text[i : i + 50]) for i in order if i < 700]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("seed", range(30))
def test_repeats_of_stretches(seed):
    rng = random.Random(seed)
    text = "".join(rng.choices("ab", k=40)).encode() * 4
    cut = lambda: text[(at := rng.randrange(60)) : at + rng.randint(50, 76)]
    stretches = [cut() for _ in range(rng.randint(1, 40))]
    ids = np.array([rng.randrange(20) for _ in stretches])
    first: dict[bytes, int] = {}
    for id, s in zip(ids.tolist(), stretches):
        for i in range(len(s) - 49):
            first[s[i : i + 50]] = min(id, first.get(s[i : i + 50], id))
    expected = [sum((first[s[i : i + 50]] < id) << i for i in range(len(s) - 49)) for id, s in zip(ids.tolist(), stretches)]
    assert passages.repeats(stretches, ids).tolist() == expected


@pytest.mark.parametrize("seed", range(10))
def test_stretches_set_aside_share_no_string(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("ab", k=30)).encode() * 3 + "".join(rng.choices("abc", k=60)).encode() for _ in range(4)]
    texts += [t[rng.randrange(40) :] + b"x" * seed for t in texts]
    rows = []
    for text in texts:
        rows += [(m, s) for m, s in zip(*passages.stretches_of(0, 0, text, passages.marks(text).tolist())[3:])]
    rows = sorted(set(rows))
    kept = set(passages.alike([s for _, s in rows], np.array([m for m, _ in rows])).tolist())
    strings = [{s[i : i + 50] for i in range(len(s) - 49)} for _, s in rows]
    for i, (mark, _) in enumerate(rows):
        if any(i != j and mark == other and strings[i] & strings[j] for j, (other, _) in enumerate(rows)):
            assert i in kept


def test_equal_stretches_with_their_gram_at_the_end():
    text = bytes(range(60, 110))
    gram = passages.gram_hashes(passages.eights(text + bytes(16)))[passages.LENGTH - passages.GRAM]
    assert passages.alike([text, text], np.array([gram, gram])).tolist() == [0, 1]
