"""Mix sources to target weights.

Every source gets a share of a word budget by its weight, but at most a few
passes over its own words; what it cannot use goes to the others. A source that
should give a fraction of its documents gives those whose hash lies below a
threshold. The threshold comes from histograms: words summed by source and hash
bucket, then only the bucket in which the budget runs out is split further. No
documents are sorted, and each histogram is summed before it is shuffled, so a
source with most of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import saved, word_count

#: Bits of the 63-bit hash that one histogram resolves; seven of them resolve all.
LEVEL_BITS, HASH_BITS = 9, 63


def measured(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``id``, ``source``, ``size`` (words) and ``pick`` (a hash from 0 to 2**63 - 1) of every document."""
    return docs.select(
        F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), pick(docs, id, text)
    )


def pick(docs: DataFrame, id: str = "doc_id", text: str = "text") -> Column:
    return F.xxhash64(docs[id], docs[text]).bitwiseAND((1 << HASH_BITS) - 1).alias("pick")


def shares(rows: DataFrame, weight: Column, budget: float | None = None, max_passes: int = 3) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target`` words.

    ``weight`` may use ``rank``, the source's place by code point from 1 (null
    last). The budget defaults to the words of all sources. A target never
    exceeds ``max_passes`` times the source; the excess goes to the sources
    below that limit by weight, until none is above it.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    ranked = saved(ranked.select("source", "source_size", weight.cast("double").alias("weight")), "mixing-sources")
    limit = F.col("source_size") * F.lit(max_passes)
    if budget is None:
        budget = ranked.agg(F.sum("source_size")).first()[0] or 0
    full, rate = -1, 0.0
    while True:
        over = F.col("weight") * F.lit(rate) > limit
        now, used, open_weight = ranked.agg(
            F.count_if(over), F.sum(F.when(over, limit).otherwise(0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight")))
        ).first()
        if now == full or not open_weight:
            break
        full, rate = now, (budget - used) / open_weight
    if full >= 0 and not open_weight:
        rate = float("inf")
    target = F.when(F.col("weight") > 0, F.least(limit.cast("double"), F.col("weight") * F.lit(rate))).otherwise(0.0)
    return ranked.select("source", "source_size", target.alias("target"))


def thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``passes``, the times each document is taken, and ``cut``.

    Documents with ``pick <= cut`` are taken once more. The words so taken miss
    the target by at most half of the document at the threshold. Rows that agree
    in id and text share a hash and are taken alike.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    edges = targets.withColumn("passes", F.floor(ratio))
    edges = edges.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    edges = saved(edges.withColumns({"bucket": F.lit(0).cast("long"), "held": F.lit(None).cast("long")}), "mixing-edges")
    by_source = Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    shift = HASH_BITS
    while shift > 0:
        finer = shift - LEVEL_BITS
        inside = rows.join(edges.select(F.col("source").alias("s"), "bucket", "rest"), F.col("source").eqNullSafe(F.col("s")))
        if shift < HASH_BITS:
            inside = inside.where(F.shiftright("pick", shift) == F.col("bucket"))
        sums = inside.groupBy("s", "rest", F.shiftright("pick", finer).alias("b")).agg(
            F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias("n")
        )
        sums = sums.withColumn("upto", F.sum("words").over(by_source)).where(F.col("upto") >= F.col("rest"))
        edge = sums.groupBy("s").agg(F.min_by(F.struct("b", "words", "upto", "n"), "b").alias("e"))
        edges = edges.join(edge, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "passes",
            F.greatest(F.lit(0.0), F.col("rest") - (F.col("e.upto") - F.col("e.words"))).alias("rest"),
            F.col("e.b").alias("bucket"), F.col("e.words").alias("held"), F.col("e.n").alias("n"),
        )
        edges, shift = saved(edges, "mixing-edges"), finer
        if not edges.where("n > 1").take(1):
            break
    first = F.shiftleft("bucket", shift)
    last = first.bitwiseOR((1 << shift) - 1)
    cut = F.when(F.col("bucket").isNull(), -1).when(F.col("rest") * 2 >= F.col("held"), last).otherwise(first - 1)
    return edges.select("source", "source_size", "target", "passes", F.when(F.col("held") > 0, cut).otherwise(-1).alias("cut"))


def taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``source`` and ``pick``) plus the plan's columns and ``copies``, the times the mix takes each."""
    plan = plan.withColumnRenamed("source", "plan_source")
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left").drop("plan_source")
    return joined.withColumn("copies", F.col("passes") + F.when(F.col("pick") <= F.col("cut"), 1).otherwise(0))


def mix(docs: DataFrame, weight: Column, budget: float | None = None, max_passes: int = 3) -> DataFrame:
    """Every document with its ``size``, ``source_size``, ``target`` and ``copies`` in the mix.

    A null source is a source of its own; null and empty texts have no words and
    count as taken zero or more times without effect. An empty table gives an
    empty result. Other columns are ignored.
    """
    rows = saved(measured(docs), "mixing-rows")
    return taken(rows, thresholds(rows, shares(rows, weight, budget, max_passes)))


def mixed_documents(docs: DataFrame, weight: Column, budget: float | None = None, max_passes: int = 3) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as the mix takes it."""
    rows = saved(measured(docs), "mixing-rows")
    plan = thresholds(rows, shares(rows, weight, budget, max_passes)).select(F.col("source").alias("plan_source"), "passes", "cut")
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), pick(docs))
    joined = own.join(plan, F.col("doc.source").eqNullSafe(F.col("plan_source")))
    copies = F.col("passes") + F.when(F.col("pick") <= F.col("cut"), 1).otherwise(0)
    again = joined.withColumn("copies", copies.cast("int")).where("copies > 0")
    return again.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
