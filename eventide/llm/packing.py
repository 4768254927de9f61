"""Pack documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces. Pieces are dealt
at random into groups of bounded size, and each group is packed by best fit: the
longest piece first, each into the open bin that it fills best. A piece that fits
nowhere opens a bin of the length that costs least a word, by the work of
attention, which grows with the length, and by how far the pieces still waiting
can fill the bin. At the end each bin shrinks to the shortest length that holds
its contents. Groups are packed apart, so the work spreads over any number of
tasks; with thousands of pieces in a group, splitting costs next to no space.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import saved, word_count

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Pieces that are packed together, about; a task holds one group at a time.
GROUP = 20_000
#: Sequence length at which attention takes as much work as the rest of a model 4096 wide.
ATTENTION = 24_576


def pack_sizes(sizes: np.ndarray, lengths: tuple[int, ...], overhead: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number and offset of each piece, and the length of each bin.

    The cost of a bin is its length, its attention and ``overhead`` for opening it.
    """
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    falling = (-sizes[order]).tolist()
    waiting = [*np.cumsum(sizes[order][::-1])[::-1].tolist(), 0]  # words from each place in the order on
    free = 0  # in all open bins
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    room: list[tuple[int, int]] = []  # (space left, bin), sorted
    opened: list[int] = []
    for at, i in enumerate(order.tolist()):
        size = int(sizes[i])
        k = bisect_left(room, (size, -1))
        if k < len(room):
            left, bin = room.pop(k)
            free -= left
        else:
            # cost per word that the bin will hold, if waiting pieces that fit beside this one fill the open bins first
            costs = []
            for c in lengths[bisect_left(lengths, size) :]:
                later = waiting[max(at + 1, bisect_left(falling, size - c))] - free
                costs.append(((c + c * c / ATTENTION + overhead) / (size + min(c - size, max(0, later))), c))
            left = min(costs)[1]
            bin = len(used)
            used.append(0)
            opened.append(left)
        bins[i], offsets[i] = bin, used[bin]
        used[bin] += size
        if left > size:
            free += left - size
            insort(room, (left - size, bin))
    final = np.array([lengths[bisect_left(lengths, u)] for u in used], np.int64)
    return bins, offsets, final


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, id: str = "doc_id", text: str = "text", group: int = GROUP, overhead: int = 16) -> DataFrame:
    """One row per piece: ``id``, ``piece``, ``first_word``, ``words``, ``bin``, ``bin_length`` and ``offset``.

    ``first_word`` counts the document's words from 0, ``offset`` those of the
    bin. Every word of every document lies in exactly one piece. Documents
    without words (null, empty) get one piece of length 0, with null for the bin
    and offset. Repeated rows are packed each for itself. Other columns are
    ignored.
    """
    longest = max(lengths)
    rows = docs.select(docs[id].alias("id"), word_count(docs[text]).alias("total"))
    rows = rows.select("id", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.floor((F.col("total") - 1) / longest)))).alias("piece"))
    first = F.col("piece") * longest
    rows = rows.select("id", "piece", first.alias("first_word"), F.least(F.lit(longest), F.col("total") - first).alias("words"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "packing-pieces")
    full = rows.where("words > 0")
    groups = max(1, -(-full.count() // group))
    full = full.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def packed(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("row", ignore_index=True)
        bins, offsets, final = pack_sizes(pieces["words"].to_numpy(), lengths, overhead)
        out = pieces[["id", "piece", "first_word", "words"]].copy()
        out["bin"], out["bin_length"], out["offset"] = bins * groups + key[0], final[bins], offsets
        return out

    kind = dict(rows.dtypes)["id"]
    schema = f"id {kind}, piece long, first_word long, words long, bin long, bin_length long, offset long"
    empty = rows.where("words <= 0").selectExpr("id", "piece", "first_word", "words", "cast(null as long) bin", "cast(null as long) bin_length", "cast(null as long) offset")
    return full.groupBy("part").applyInPandas(packed, schema).unionByName(empty).withColumnRenamed("id", id)
