"""Passages that repeat across documents, found byte for byte with suffix arrays.

A string of ``length`` bytes that also starts in a document with a smaller id is
a repeat; every byte that repeats cover can be removed. Texts are far too long to
sort all their suffixes in one place, so the strings are dealt by content first:

1. Equal texts are taken as one. The mark of a string is the least hash of the short grams within it. Equal
   strings have equal marks, and neighbouring strings mostly share theirs. Marks
   that only one document has can't belong to a repeat.
2. Stretches of text whose strings share a repeated mark are shuffled by mark,
   equal stretches as one. A task sorts the suffixes of its stretches with the
   difference-cover algorithm: it sorts sampled triples, recurses on their names,
   merges the remaining suffixes and compares the prefixes of neighbours.
3. Each stretch comes back to its documents with the strings to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import StepTables, saved

LENGTH, GRAM = 50, 16
#: Strings that start in one stretch; the strings to remove are bits of a long.
STARTS = LENGTH - GRAM + 1
#: Bytes that every string has on one side of any gram within it.
SIDE = (LENGTH - GRAM + 1) // 2
#: Stretches of one mark that a suffix sort takes; strings of more crowded marks are compared one by one.
CROWD = 10_000
#: Bytes of stretches that are sorted together, few enough for a processor's cache; three of their ranks fit in 63 bits.
TOGETHER = 200_000
#: Bytes of texts whose marks are found together.
CHUNK = 1 << 18
LAST_ID = 2**63 - 1


def eights(text: bytes) -> np.ndarray:
    """The eight bytes from each place on as a number that sorts like them; zeros follow the text."""
    size = -(-len(text) // 8) * 8
    padded = np.frombuffer(text + bytes(size - len(text) + 8), np.uint8)
    out = np.empty(size, np.uint64)
    for k in range(8):
        out[k::8] = padded[k : k + size].view(">u8")
    return out[: len(text)]


def gram_hashes(x: np.ndarray) -> np.ndarray:
    """48 bits that stand for the gram at each place, from the text's ``eights``; the last eight places have none."""
    mixed = (x[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ ((x[8:] ^ (x[8:] >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(16)).astype(np.int64)


def marks(text: bytes) -> np.ndarray:
    """For each string of ``LENGTH`` bytes, the least hash of the grams within it."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64)
    least, reach = gram_hashes(eights(text))[: len(text) - GRAM + 1], 1
    while reach < STARTS:
        step = min(reach, STARTS - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def runs(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, place, length and mark of each run of strings that share their mark.

    ``text`` is one or more texts of at least ``LENGTH`` bytes, joined, that end at ``ends``.
    """
    own = marks(text)
    new = np.append(True, own[1:] != own[:-1])
    # a run ends with its text, and strings that reach into the next text are left out
    new[np.concatenate([ends[:-1], ends[:-1] - LENGTH + 1])] = True
    at = np.flatnonzero(new)
    sizes = np.diff(np.append(at, len(own)))
    owner = np.searchsorted(ends, at, side="right")
    held = at + LENGTH <= ends[owner]
    return owner[held], at[held], sizes[held], own[at[held]]


def marks_of(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Each mark of each text once, with the text's code."""
    owner, _, _, own = runs(*joined(texts))
    order = np.argsort(own, kind="stable")
    own, owner = own[order], owner[order]
    new = np.append(True, (own[1:] != own[:-1]) | (owner[1:] != owner[:-1]))
    return pa.RecordBatch.from_arrays([pa.array(own[new]), texts.column("code").take(pa.array(owner[new]))], ["mark", "code"])


def packed(*keys: np.ndarray) -> np.ndarray:
    """Up to three columns of numbers below 2**21 as one that sorts like them."""
    out = keys[0]
    for key in keys[1:]:
        out = (out << 21) | key
    return out


def in_order(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values)
    return order, values[order]


def below(values: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many of the others are less than each value; both are given ``in_order``."""
    out = np.empty(len(values[0]), np.int64)
    out[values[0]] = np.searchsorted(others[1], values[1])
    return out


def suffix_ranks(text: np.ndarray, reach: int) -> np.ndarray:
    """How many suffixes come before each, by its first ``reach`` numbers at least; suffixes that agree there lie together in any order.

    The text must end with ``2 * reach`` zeros, and have none before.

    Suffixes at places 1 and 2 modulo 3 are sorted first, as a shorter text of
    named triples. The order of the rest follows from a number and the suffix
    behind it, and so does their place among the sampled ones.
    """
    n = len(text)
    padded = np.append(text, [0, 0, 0])
    first, second, rest = (np.arange(k, n, 3) for k in (1, 2, 0))
    sample = np.concatenate([first, second])
    _, names, counts = np.unique(packed(padded[sample], padded[sample + 1], padded[sample + 2]), return_inverse=True, return_counts=True)
    before = suffix_ranks(names + 1, -(-reach // 3)) if reach > 3 else (np.cumsum(counts) - counts)[names]
    ranks = np.zeros(n + 3, np.int64)
    ranks[sample] = before + 1

    place = np.zeros(n, np.int64)
    place[sample] = before
    by_one = in_order(packed(padded[rest], ranks[rest + 1]))
    by_two = in_order(packed(padded[rest], padded[rest + 1], ranks[rest + 2]))
    of_first = in_order(packed(padded[first], ranks[first + 1]))
    of_second = in_order(packed(padded[second], padded[second + 1], ranks[second + 2]))
    place[rest] = below(by_one, by_one) + below(by_one, of_first) + below(by_two, of_second)
    place[first] += below(of_first, by_one)
    place[second] += below(of_second, by_two)
    return place


def repeats(stretches: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For each stretch, bits of the strings that another stretch with a smaller id has too."""
    text = b"".join(stretches)
    sizes = np.array([len(s) for s in stretches])
    begins = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(stretches)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[owner] + offset

    # without zeros behind it, the last suffixes would run on into others halfway through the recursion
    numbers = np.append(np.frombuffer(text, np.uint8).astype(np.int64) + 1, np.zeros(2 * LENGTH, np.int64))
    order = np.argsort(suffix_ranks(numbers, LENGTH)[at])
    x = eights(text)
    new = np.ones(len(at), bool)
    new[1:] = False
    for step in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        part = x[at[order] + step]
        new[1:] |= part[1:] != part[:-1]
    least = np.minimum.reduceat(ids[owner[order]], np.flatnonzero(new))
    earlier = np.zeros(len(at), bool)
    earlier[order] = least[np.cumsum(new) - 1] < ids[owner[order]]
    return np.add.reduceat(earlier.astype(np.int64) << offset, np.cumsum(counts) - counts)


def alike(stretches: list[bytes], own: np.ndarray) -> np.ndarray:
    """Places of the stretches that may have a string in common with another one of the same mark.

    A string reaches at least ``SIDE`` bytes to the left or to the right of the
    gram that gave its mark, so two equal strings agree on one of these sides.
    """
    sizes = np.array([len(s) for s in stretches])
    ends = np.cumsum(sizes)
    x = eights(b"".join(stretches) + bytes(GRAM + SIDE))
    owner = np.repeat(np.arange(len(stretches)), sizes)
    at = np.flatnonzero(gram_hashes(x)[: len(owner)] == own[owner])
    owner = owner[at]
    may = np.zeros(len(stretches), bool)
    for side, fits in ((-SIDE, at - SIDE >= (ends - sizes)[owner]), (GRAM, at + GRAM + SIDE <= ends[owner])):
        begins, who = at[fits] + side, owner[fits]
        key = own[who].astype(np.uint64)
        for step in (0, 8, SIDE - 8):
            key = (key ^ x[begins + step]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        order = np.argsort(key)
        same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        may[who[order[same]]] = may[who[order[same + 1]]] = True
    return np.flatnonzero(may)


def sorted_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches with ``repeats``, found for whole marks at a time; the rows (mark, stretch, id) come in order of their marks."""
    held: list[tuple] = []
    size = start = 0  # start: where the last mark's rows begin

    def done(rows: list[tuple]) -> pa.RecordBatch:
        marks, stretches, ids = zip(*rows)
        own = np.array(marks)
        same = own[1:] == own[:-1]
        # a stretch that is alone with its mark has nothing to be compared with
        left = np.flatnonzero(np.append(same, False) | np.append(False, same))
        left = left[alike([stretches[i] for i in left], own[left])] if len(left) else left
        texts, ids = [stretches[i] for i in left], np.array(ids, np.int64)[left]
        bits = repeats(texts, ids) if len(left) else np.zeros(0, np.int64)
        some = np.flatnonzero(bits)
        return pa.RecordBatch.from_arrays([pa.array([texts[i] for i in some], pa.binary()), pa.array(ids[some]), pa.array(bits[some])], ["stretch", "first", "bits"])

    for batch in batches:
        for row in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if held and row[0] != held[-1][0]:
                start = len(held)
            held.append(row)
            size += len(row[1])
            if size > TOGETHER and start:
                yield done(held[:start])
                held, start = held[start:], 0
                size = sum(len(r[1]) for r in held)
    if held:
        yield done(held)


def joined(texts: pa.RecordBatch) -> tuple[bytes, np.ndarray]:
    """The texts as one, and where each of them ends."""
    parts = texts.column("text").to_pylist()
    return b"".join(parts), np.cumsum([len(t) for t in parts])


def per_chunk(function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Apply a function to about ``CHUNK`` bytes of texts at a time, whole texts always."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)) // CHUNK
            edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(chunk)]
            for start, stop in zip(edges[:-1], edges[1:]):
                if start < stop:
                    yield function(batch.slice(start, stop - start))

    return run


def stretches_of(key, first, text: bytes, wanted: list[int] | np.ndarray, ends: np.ndarray | None = None) -> tuple:
    """``key``, ``first``, place, mark and bytes of each stretch whose strings share one of the wanted marks.

    With ``ends``, ``text`` is several texts joined, and there is a ``key`` and a ``first`` for each.
    """
    ends = np.array([len(text)]) if ends is None else ends
    owner, begins, sizes, own = runs(text, ends)
    held = np.isin(own, np.array(wanted, np.int64))
    owner, begins, sizes, own = owner[held], begins[held], sizes[held], own[held]
    # a periodic text keeps its mark for long
    pieces = -(-sizes // STARTS)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = np.repeat(begins, pieces) + within * STARTS
    stops = np.minimum(at + STARTS, np.repeat(begins + sizes, pieces))
    owner = np.repeat(owner, pieces)
    stretches = [text[a : e + LENGTH - 1] for a, e in zip(at.tolist(), stops.tolist())]
    return np.atleast_1d(key)[owner], np.atleast_1d(first)[owner], at - np.append(0, ends)[owner], np.repeat(own, pieces), stretches


def cut_texts(texts: pa.RecordBatch) -> pa.RecordBatch:
    """The stretches of each text; a mark that one text shares with another is wanted in all texts that have it."""
    text, ends = joined(texts)
    key, first, at, own, stretches = stretches_of(texts.column("key").to_numpy(), texts.column("first").to_numpy(), text, texts.column("wanted").flatten().to_numpy(), ends)
    columns = [pa.array(key), pa.array(first), pa.array(at, pa.int32()), pa.array(own), pa.array(stretches, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["key", "first", "at", "mark", "stretch"])


def crowded_repeats(stretches: DataFrame) -> DataFrame:
    """``repeats`` for marks with so many stretches that no task could sort them: equal strings are grouped one by one."""
    places = F.sequence(F.lit(0), F.length("stretch") - LENGTH)
    string = lambda at: F.substring(F.col("stretch"), at + 1, F.lit(LENGTH))
    singles = stretches.select("stretch", "first", F.posexplode(F.transform(places, string)).alias("place", "string"))
    least = singles.groupBy("string").agg(F.min("first").alias("least"))
    bit = F.when(F.col("least") < F.col("first"), F.expr("shiftleft(1L, place)")).otherwise(0)
    return singles.join(least, "string").groupBy("stretch", "first").agg(F.sum(bit).alias("bits"))


def digest(text: Column) -> Column:
    """Half of the text's SHA-256."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def repeated_spans(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """``key`` and ``spans`` (start and end in bytes, in order, apart) of the repeats in each of the distinct texts that has any.

    ``rows`` have the ``order`` of each document, its ``text`` in bytes and the text's
    ``digest``; ``firsts`` has a ``key`` and the ``first`` document for each digest.
    """
    steps = StepTables(rows.sparkSession, "passages")
    # marks are read from all rows, since choosing the first of each text here would shuffle the texts once more
    code = F.xxhash64("digest").alias("code")
    marked = rows.where(F.length("text") >= LENGTH).select("text", code)
    # dealt by mark before they are counted, so that the join takes the same shuffled rows
    marked = marked.mapInArrow(per_chunk(marks_of), "mark long, code long").repartition("mark")
    shared = marked.groupBy("mark").agg(F.min("code").alias("one"), F.max("code").alias("other")).where("one != other").select("mark")
    wanted = steps.saved(marked.join(shared, "mark").groupBy("code").agg(F.collect_set("mark").alias("wanted")), "wanted")
    wanted = firsts.withColumn("code", code).join(wanted, "code").select("digest", "key", "first", "wanted")
    texts = rows.join(wanted, "digest").where("order = first").select("key", "first", "text", "wanted")
    cut = steps.saved(texts.mapInArrow(per_chunk(cut_texts), "key long, first long, at int, mark long, stretch binary"), "stretches")
    steps.drop("wanted")

    distinct = steps.saved(cut.groupBy("mark", "stretch").agg(F.min("first").alias("first"), F.max("first").alias("last")), "distinct")
    # two independent hashes stand for the stretch from here on, so that its bytes are kept and shuffled once only
    hashes = [F.xxhash64("stretch").alias("hash"), F.crc32("stretch").alias("check")]
    places = steps.saved(cut.select("key", "first", "at", *hashes), "places")
    steps.drop("stretches")

    crowded = distinct.groupBy("mark").count().where(F.col("count") > CROWD).select("mark")
    sortable = distinct.join(crowded, "mark", "left_anti").select("mark", "stretch", "first")
    found = sortable.repartition("mark").sortWithinPartitions("mark").mapInArrow(sorted_repeats, "stretch binary, first long, bits long")
    found = found.unionByName(crowded_repeats(distinct.join(crowded, "mark", "left_semi").drop("last")))

    found = steps.saved(found.where("bits != 0"), "repeats")
    # stretches that no other text has, in whole or in part, take nothing from any text
    found = found.unionByName(distinct.where("first < last").select("stretch", "first", F.lit(0).cast("long").alias("bits")))

    every = F.expr(f"shiftleft(1L, length(stretch) - {LENGTH - 1}) - 1")
    found = found.select(F.col("first").alias("least"), "bits", every.alias("every"), *hashes)
    # the first text with a stretch keeps what no earlier one has; the others lose all of it
    bits = F.when(F.col("first") > F.col("least"), F.col("every")).otherwise(F.col("bits"))
    lost = places.join(found, ["hash", "check"]).select("key", "at", bits.alias("bits")).where("bits != 0")
    lost = lost.groupBy("key").agg(F.collect_list("at").alias("at"), F.collect_list("bits").alias("bits"))
    spans = steps.saved(lost.mapInArrow(merged_spans, "key long, spans array<struct<start: int, end: int>>"), "spans")
    steps.drop("distinct", "places", "repeats")
    return spans


def merged_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One list of spans from the starting places of each document's repeats."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = []
        for at, bits in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            flags = (np.array(bits)[:, None] >> np.arange(STARTS)) & 1
            starts = np.unique((np.array(at)[:, None] + np.arange(STARTS))[flags > 0])
            gaps = np.flatnonzero(np.diff(starts) > LENGTH)
            begins, ends = starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)] + LENGTH
            spans.append([{"start": s, "end": e} for s, e in zip(begins.tolist(), ends.tolist())])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span)], ["key", "spans"])


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``spans`` and ``kept`` of every row: the repeats in its text (null if it has none), and the bytes that are left.

    Null counts as an empty text and a null id as the largest. Rows that repeat an
    id don't count as each other's repeats. Other columns are ignored. A repeat may
    begin or end within a character, so ``kept`` is binary.
    """
    order = F.coalesce(F.col("id").cast("long"), F.lit(LAST_ID))
    rows = docs.select(docs[id].alias("id"), F.coalesce(docs[text], F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("order", order).withColumn("digest", digest(F.col("text")))
    firsts = rows.where(F.length("text") >= LENGTH).groupBy("digest").agg(F.min("order").alias("first"))
    firsts = saved(firsts.withColumn("key", F.monotonically_increasing_id()), "passage-firsts", free=True)
    spans = repeated_spans(rows, firsts)
    rows = rows.join(firsts.join(spans, "key", "left"), "digest", "left")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.length("text").alias("end")))
    rows = rows.select("id", "text", F.when(F.col("order") > F.col("first"), whole).otherwise(F.col("spans")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                edges = [0, *(e for s in spans or [] for e in (s["start"], s["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(kept, pa.binary())], ["id", "spans", "kept"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(remove, f"id {kinds['id']}, spans {kinds['spans']}, kept binary")
