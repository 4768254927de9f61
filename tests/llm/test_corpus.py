"""The corpus operators against brute force on small made-up texts, with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import exact, language, language_model, mixing, near, neighbors, packing, secrets, toxicity, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, digest int"


def made_up(n: int = 240, seed: int = 1) -> list[tuple]:
    """Random words, with copies, near copies, nulls, empty texts and a repeated row; all made up for the tests."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n", "a", "a  a", "x" * 5000]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.2:
            texts.append(rng.choice(texts[3:]).replace(" ", "\t ", 2))
        elif kind < 0.5 and len(texts) > 20:
            old = rng.choice(texts[6:]).split()
            old[rng.randrange(len(old))] = "changed"
            texts.append(" ".join(old))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.randint(3, 120))))
    rows = [(i, t, "en", rng.choice(["s1", "s1", "s2", "é", None]), 0, "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[10]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(4)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups(spark, docs, scratch):
    index = exact.DigestIndex(spark, f"{scratch}/index", buckets=4)
    rows = index.classify(docs).collect()
    groups = defaultdict(list)
    for r in made_up():
        groups[normal(r[1])].append(r[0])
    texts = {r[0]: r[1] for r in made_up()}
    assert len(rows) == len(made_up()) and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        own = groups[normal(texts[r.id])]
        assert (r.keep_id, r.group_size) == (min(own), len(own))
        assert bytes(r.digest) == hashlib.sha256(normal(texts[r.id]).encode()).digest()
    again = index.classify(docs.where("doc_id > 100")).collect()
    assert not any(r.kept for r in again)
    assert {(r.id, r.keep_id) for r in again} <= {(r.id, r.keep_id) for r in rows}
    assert index.unseen(docs).count() == 0
    assert index.classify(empty(spark)).count() == 0


def test_unseen_documents_stay_whole(spark, docs, scratch):
    new = exact.DigestIndex(spark, f"{scratch}/index", buckets=4).unseen(docs)
    assert new.columns == docs.columns
    assert new.count() == len({normal(r[1]) for r in made_up()})


def runs(text, n=5):
    words = (text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_similarity_links(spark, docs):
    rows = {r.doc_id: r for r in near.similarity_classes(docs).collect()}
    data = made_up()
    sets = [(r[0], runs(r[1])) for r in data]
    links, root = Counter(), {i: i for i, _ in sets}
    find = lambda x: x if root[x] == x else find(root[x])
    for a in range(len(sets)):
        for b in range(a):
            (i, x), (j, y) = sets[a], sets[b]
            if x == y == set() or len(x & y) >= 0.8 * len(x | y) > 0:
                links[i] += 1
                if i != j:
                    links[j] += 1
                root[max(find(i), find(j))] = min(find(i), find(j))
    repeated = data[-1][0]
    for i, _ in sets:
        assert rows[i].class_id == find(i)
        if i != repeated:
            assert rows[i].n_links == links[i]
    kept = near.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({find(i) for i, _ in sets})
    assert near.similarity_classes(empty(spark)).count() == 0


def test_split_groups_lose_no_link(spark, docs, monkeypatch):
    whole = near.similarity_classes(docs).collect()
    monkeypatch.setattr(near, "CELL_TEXTS", 3)
    assert sorted(near.similarity_classes(docs).collect()) == sorted(whole)


def test_mix_reaches_targets(spark, docs):
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), ((F.col("rank") - 1) % 3 + 1).cast("int"))
    rows = mixing.mix(docs, weight).collect()
    total = sum(r.size for r in rows)
    assert total == sum(len((r[1] or "").split()) for r in made_up()) and len(rows) == len(made_up())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
        assert max(r.copies for r in own) <= 3
    assert math.isclose(sum({r.source: r.target for r in rows}.values()), total)
    again = mixing.mix(docs.repartition(7), weight).collect()
    assert sorted((r.id, r.copies) for r in rows) == sorted((r.id, r.copies) for r in again)
    whole = mixing.mixed_documents(docs, weight)
    assert whole.columns == docs.columns and whole.count() == sum(r.copies for r in rows)
    assert mixing.mix(empty(spark), weight).count() == 0


def test_packing_covers_every_word(spark, docs):
    rows = packing.pack(docs, lengths=(16, 32, 64), group=50).collect()
    sizes = Counter()
    for r in made_up():
        sizes[r[0]] += len((r[1] or "").split())
    found, bins = Counter(), defaultdict(list)
    for r in rows:
        found[r.doc_id] += r.words
        if r.words:
            bins[r.bin].append(r)
    assert +found == +sizes and {r.doc_id for r in rows} == set(sizes)
    for own in bins.values():
        own.sort(key=lambda r: r.offset)
        assert all(a.offset + a.words == b.offset for a, b in zip(own, own[1:]))
        used = own[-1].offset + own[-1].words
        assert own[0].bin_length == min(n for n in (16, 32, 64) if n >= used)
    assert packing.pack(empty(spark)).count() == 0


def test_short_bins_are_opened_where_they_cost_least():
    sizes = np.random.default_rng(6).integers(1, 60, 3000)
    _, _, lengths = packing.pack_sizes(sizes, (512, 1024, 8192), overhead=16)
    assert np.mean(lengths == 512) > 0.9 and sizes.sum() > 0.99 * lengths.sum()
    # opening a bin may cost more than attention saves
    _, _, lengths = packing.pack_sizes(sizes, (512, 1024, 8192), overhead=5000)
    assert lengths[lengths == 8192].sum() > 0.9 * lengths.sum()


def test_secret_places(spark, scratch):
    # invented keys and passwords
    texts = [
        None, "", "é𝄞 password = 'abcdefghijkl' x token:short secret=abcdefghijklmnop",
        "AKIA" + "Z9" * 7 + " AKIAshort " + "0123456789abcdef0", "token=api_key:abcdefghijklmnop", "API_KEY=" + "a1" * 10, "-----BEGIN RSA PRIVATE KEY-----",
    ]
    docs = spark.createDataFrame([*enumerate(texts), (99, texts[2])], "doc_id long, text string")
    ledger = secrets.SecretLedger(spark, f"{scratch}/ledger", secrets.RULES[:2])
    ledger.scan(docs).collect()
    grown = secrets.SecretLedger(spark, f"{scratch}/ledger")
    rows = {r.id: [(f.kind, f.start, f.end) for f in r.found or []] for r in grown.scan(docs).collect()}
    assert rows == {r.id: [(f.kind, f.start, f.end) for f in r.found or []] for r in grown.scan(docs).collect()}
    for i, text in [*enumerate(texts), (99, texts[2])]:
        expected = [
            (m.start(), n, rule.kind, m.end())
            for n, rule in enumerate(secrets.RULES) for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.shortest
        ]
        assert rows[i] == [(kind, start, end) for start, _, kind, end in sorted(expected)]


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/fr")]
    cases = {
        "http://a.com/x": "com/", "http://EXAMPLE.com/en/1?q#f": "example.com/en/", "http://a.www.example.com/en/": "www.example.com/en/",
        "http://www.example.com/de/": "com/", "http://b.net/french": "net/fr", "http://b.net/": None, "http://a.com": None, "nothing": None, None: None,
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert [rows[i].rule for i in range(len(cases))] == list(cases.values())
    assert rows[1].verdict == "block" and rows[7].verdict == "allow" and (rows[1].host, rows[1].path) == ("example.com", "/en/1")


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(v) for v in rng.normal(0, 1, 8)]) for i in range(300)]
    rows += [(300, None), (301, [0.0] * 8), (302, [math.nan] * 8), (303, [None] + [1.0] * 7), (304, rows[0][1]), (305, rows[0][1]), (306, [1.0])]
    found = defaultdict(list)
    for r in neighbors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    usable = [r for r in rows if r[0] not in (300, 301, 302, 303, 306)]
    for i, x in usable:
        if i % 50 == 0:
            order = sorted((math.dist(x, y), j) for j, y in usable if j != i)
            assert found[i] == [j for _, j in order[:5]]
    assert neighbors.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_curves_find_most_neighbours(spark):
    x = np.random.default_rng(8).normal(0, 1, (8000, 64))
    rows = spark.createDataFrame(pd.DataFrame({"id": range(len(x)), "vector": x.tolist()})).withColumn("is_query", F.col("id") % 200 == 0)
    found = {(r.query_id, r.vec_id) for r in neighbors.along_curves(neighbors.with_keys(rows), len(x), 10).collect()}
    true = {(q, int(j)) for q in range(0, len(x), 200) for j in np.argsort(((x - x[q]) ** 2).sum(axis=1))[1:11]}
    assert len(found & true) >= 0.9 * len(true)


@pytest.mark.parametrize("part", [5000, 10**7])
def test_language_model_scores(spark, docs, monkeypatch, part):
    monkeypatch.setattr(language_model, "FREQUENT", 150)
    monkeypatch.setattr(language_model, "PART", part)
    monkeypatch.setattr(language_model, "BLOCK", 500)
    model = language_model.train(docs.where("doc_id % 2 = 0"))
    counts = Counter(w for r in made_up() if r[0] % 2 == 0 for w in language_model.tokens(r[1]))
    frequent = set(model.vocabulary.words)
    assert 0 < len(frequent) <= 150 and min(counts[w] for w in frequent) > 1
    class_of = lambda w: w if w in frequent else None
    total = sum(counts.values())
    others = [w for w in counts if w not in frequent]
    followed = Counter(tuple(map(class_of, p)) for r in made_up() if r[0] % 2 == 0 for p in pairwise([b"", *language_model.tokens(r[1])]))
    rounded = lambda n: max((int(x) for x in language_model.SCALE if x <= n), default=0)
    once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
    unseen = len(counts) + 3 + once**2 / (2 * max(1, twice))
    size = lambda c: counts[c] if c is not None else sum(counts[w] for w in others) + 1
    prior = language_model.PRIOR

    def chance(before, word):
        known = rounded(followed[class_of(before), class_of(word)]) + prior * size(class_of(word)) / (total + 1)
        within = 1 if word in frequent else (counts[word] - 0.5 if word in counts else (1 + 0.5 * len(others)) / unseen) / size(None)
        return within * known / (size(class_of(before)) + prior + (len(frequent) + 1) / 2**language_model.PROBES)

    above = []
    for r in language_model.score(docs, model).collect():
        words = language_model.tokens({d[0]: d[1] for d in made_up()}[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
        above.append(r.score - sum(math.log10(chance(*p)) for p in pairwise([b"", *words])))
    # the filter takes one in 2000 unseen pairs for seen
    assert min(above) > -1e-6 and np.mean(np.abs(above) < 1e-6) > 0.9
    # after any word, all known words and as many unknown ones as are estimated share at most 1
    for before in [*counts, b"unknown"]:
        assert 0.5 < sum(chance(before, w) for w in counts) + unseen * chance(before, b"unknown") <= 1


def test_unknown_words_score_below_rare_ones(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", k=30) + [f"rare{i}"]) for i in range(100)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = [(0, " ".join(f"rare{i}" for i in range(20))), (1, " ".join(f"invented{i}" for i in range(20))), (2, "a b c")]
    scores = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert scores[1] < scores[0] < scores[2] < 0


def test_language_model_of_no_texts(spark):
    model = language_model.train(empty(spark))
    assert language_model.score(empty(spark), model).count() == 0
    row = language_model.score(spark.createDataFrame([(1, "a b", "", "", 0, "", 1)], SCHEMA), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score < 0


def test_pair_filter_returns_rounded_counts():
    counts = np.arange(1, 5000)
    table = pa.table({"block": [0], "bits": [language_model.filter_block(np.arange(len(counts)), counts)]})
    found = language_model.FilterPart(1, 1, table).counts(np.arange(2 * len(counts)))
    held = found[: len(counts)]
    assert (held[:5] == counts[:5]).all() and np.mean((held <= counts) & (held > 0.8 * counts)) > 0.99
    assert np.mean(found[len(counts) :] == 0) > 0.99


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    kinds = {"aa": "abcde ", "bb": "vwxyz ", "cc": "éèàçü "}
    rows = [(i, "".join(rng.choices(kinds[k], k=rng.randint(20, 900))), k) for i, k in enumerate(list(kinds) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train(docs.where("doc_id < 120"))
    rows = language.identify(docs.where("doc_id >= 120"), network).join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95
    assert [network.predict(t)[0] for t in (None, "", "12 !?")] == ["und"] * 3
    assert language.train(docs.limit(0)).predict("abc") == ("und", 0.0)


def test_insults_are_found_in_disguise(spark):
    # invented insults among invented words
    rng = random.Random(4)
    plain = ["".join(rng.choices("aeiourstlnm", k=rng.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=40)
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["zwockel", "pfeffkopp"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(docs.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs.where("doc_id >= 400"), machine).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(t) for i, _, t in rows if i >= 400]) > 0.97
    assert min(machine.scores(["z.w.o.c.k.e.l", "z w o c k e l", "zwoockel", "Zwockel!"])) >= 0.7
    assert max(machine.scores([None, "", "12 345"])) < 0.7
    assert toxicity.without_toxic(docs, machine).columns == docs.columns


def test_places_of_thousands_of_secrets(spark):
    rng = random.Random(4)
    # invented keys, some of them too short to count
    made = " ".join(rng.choice(["é", "token=", "secret: ", "AKIA"]) + "".join(rng.choices("0123456789abcdef", k=rng.randint(5, 30))) for _ in range(3000))
    texts = [made, made[:500], "token=" + "a" * 12, *(" ".join(["token=" + "b" * 12] * n) for n in (127, 128, 129, 256))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    for rule in secrets.RULES:
        rows = df.select("id", secrets.matches(F.col("text"), rule).alias("found")).collect()
        for r in rows:
            assert [(f.start, f.end) for f in r.found] == [
                m.span() for m in re.finditer(rule.pattern, texts[r.id], re.ASCII) if len(m[rule.group]) >= rule.shortest
            ]
