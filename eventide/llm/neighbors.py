"""Nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along a Hilbert
curve, several times with other projections and shifts. Spark partitions each
ordering by ranges of the curve. A query meets the vectors next to it on every
curve; these candidates are merged and reranked by the true distance.

Where vectors fill their space evenly, as random directions do, close vectors
often lie far apart on a curve, so there are many curves with a long reach. What
they still miss is found by a check: the distance of the worst candidate serves
as a bound, and the first curve's stretches are searched too, unless their centre
and radius show that they hold nothing closer. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import computed, saved

CURVES, DIMENSIONS, BITS = 12, 6, 8
#: Neighbours on either side of a query on each curve; vectors of a curve that a task orders, about.
REACH, ORDERED = 2000, 16_000
#: Vectors of a stretch; queries that search it together.
STRETCH, TOGETHER = 4000, 5000


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole coordinates below 2**bits (Skilling's transform)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            up = (x[i] & q) > 0
            swap = np.where(up, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(up, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Keys of each vector on all curves; the scale doesn't depend on the data."""
    rng = np.random.default_rng(5)
    size = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = []
    for _ in range(CURVES):
        flat = unit @ rng.normal(0, 1, (size, DIMENSIONS)) / 3 + rng.uniform(-0.5, 0.5, DIMENSIONS)
        out.append(hilbert_keys(((np.tanh(flat) + 1) * (2 ** (BITS - 1) - 0.01)).astype(np.int64)))
    return np.stack(out, axis=1)


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def closest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest of the given vectors for each query, without the query itself."""
    out = []
    for q, x in zip(query_ids, queries):
        distance = np.sqrt(((vectors - x) ** 2).sum(axis=1))
        other = ids != q
        found, distance = ids[other], distance[other]
        order = np.lexsort((found, distance))[:k]
        out.append(pd.DataFrame({"query_id": q, "vec_id": found[order], "score": distance[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


FOUND = "query_id long, vec_id long, score double"


def best(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", place).where(F.col("rank") <= k)


def with_keys(rows: DataFrame) -> DataFrame:
    """The rows with their vectors' ``keys`` on all curves."""
    keys = lambda batch: {"keys": list(curve_keys(np.array(batch))) if batch else []}
    return computed(rows.withColumn("copy", F.col("vector")), "copy", keys, keys="array<long>")


def along_curves(rows: DataFrame, total: int, k: int) -> DataFrame:
    """The k nearest of the vectors that lie next to each query on any curve."""

    def along(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        for _, part in pd.concat(parts).groupby("curve") if parts else ():
            part = part.sort_values(["key", "tie"], ignore_index=True)
            ids, x = part["id"].to_numpy(), np.stack(part["vector"])
            for i in np.flatnonzero(part["is_query"]):
                # at the edge of what the task holds, the reach goes further to the other side
                start = max(0, min(i - REACH, len(ids) - 2 * REACH - 1))
                near = slice(start, start + 2 * REACH + 1)
                yield closest(ids[i : i + 1], x[i : i + 1], ids[near], x[near], k)

    curves = rows.select("id", "vector", "is_query", F.posexplode("keys").alias("curve", "key"), F.xxhash64("id").alias("tie"))
    tasks = max(1, -(-total // ORDERED)) * CURVES
    return best(curves.repartitionByRange(tasks, "curve", "key", "tie").mapInPandas(along, FOUND), k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's k nearest.

    ``is_query`` may use ``id``. Ties go to the smaller id; rows with the query's
    id are no candidates. Unusable vectors, and those of another length than
    most, take no part. An empty table gives no rows. Other columns are ignored.
    """
    rows = vectors.select(vectors[id].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    size = rows.agg(F.mode(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == (size or 0)).withColumn("is_query", is_query)
    rows = saved(with_keys(rows), "neighbor-keys")
    total = rows.count()
    stretches = max(1, -(-total // STRETCH))

    windows = saved(along_curves(rows, total, k), "neighbor-windows")

    ordered = rows.select("id", "vector", F.element_at("keys", 1).alias("key"), F.xxhash64("id").alias("tie"))
    ordered = ordered.repartitionByRange(stretches, "key", "tie").withColumn("stretch", F.spark_partition_id())
    ordered = saved(ordered.select("id", "vector", "stretch"), "neighbor-stretches")

    def outline(part: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(part["vector"])
        centre = x.mean(axis=0)
        return pd.DataFrame({"stretch": part["stretch"].iloc[:1], "centre": [centre], "radius": np.linalg.norm(x - centre, axis=1).max()})

    outlines = ordered.groupBy("stretch").applyInPandas(outline, "stretch int, centre array<double>, radius double")
    # with fewer than k candidates there is no bound yet
    bounds = windows.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("score")).alias("bound"))
    queries = rows.where("is_query").select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
    queries = queries.join(bounds, "query_id", "left")
    squares = F.zip_with("query", "centre", lambda a, b: (a - b) * (a - b))
    away = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)) - F.col("radius")
    parts = max(1, -(-total // 100 // TOGETHER))
    last = ordered.agg(F.max("stretch")).first()[0] or 0
    visits = queries.withColumn("stretch", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(outlines, "stretch")
    visits = visits.where(F.col("bound").isNull() | (away <= F.col("bound") + 1e-9))
    visits = visits.select("query_id", "query", "stretch", F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part"))
    homes = ordered.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def search(visit: pd.DataFrame, home: pd.DataFrame) -> pd.DataFrame:
        if visit.empty or home.empty:
            return closest(np.zeros(0), np.zeros(0), np.zeros(0), np.zeros(0), k)
        return closest(visit["query_id"].to_numpy(), np.stack(visit["query"]), home["id"].to_numpy(), np.stack(home["vector"]), k)

    rest = visits.groupBy("stretch", "part").cogroup(homes.groupBy("stretch", "part")).applyInPandas(search, FOUND)
    return best(windows.select("query_id", "vec_id", "score").union(rest), k).select("query_id", "rank", "vec_id", "score")
