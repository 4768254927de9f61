"""Secret scans with a ledger of scanned contents.

A text is scanned once for each version of each rule, however many documents or
past versions hold it. The ledger keeps one row per content digest and rule
version with the findings; a scan takes only the pairs that the ledger lacks and
then joins the findings back to every document with that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.exact import first_per_key
from eventide.llm.shared import saved


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the shortest value (in characters) of ``group`` that counts.

    Matches are leftmost and do not overlap; a match with too short a value is
    dropped, but its characters are used up.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    shortest: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


ASSIGN = Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = Rule("access", 1, r"AKIA[A-Z0-9]{14,}")
HEX = Rule("hex", 1, r"[0-9a-f]{16,}")
PRIVATE_KEY = Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)

#: Matches whose places are summed in one list, at least.
BLOCK = 128

LEDGER = "blob BINARY, rules ARRAY<STRING>, found ARRAY<STRUCT<start: INT, end: INT, rule: STRING>>"


def blob(text: Column) -> Column:
    """Content address: SHA-256 of the text as it is; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def matches(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in code points) of each match, with the rule's name.

    Splitting at the pattern gives the text between the matches, so running
    lengths of both give the places. They are summed within blocks of matches and
    then over the blocks: a list grows by copying, and one long list would take
    time with the square of the matches.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,end:int,rule:string>>")
    span = lambda start, end: F.struct(start.alias("start"), end.alias("end"), F.lit(rule.name).alias("rule"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        found = F.when(x["value"] >= rule.shortest, F.concat(acc["found"], F.array(span(begin, end)))).otherwise(acc["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def join(acc: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda m: span(acc["at"] + m["start"], acc["at"] + m["end"]))
        return F.struct((acc["at"] + block["at"]).alias("at"), F.concat(acc["blocks"], F.array(moved)).alias("blocks"))

    def places(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), none.alias("found"))
        # cutting out a block copies the whole list, so longer lists are cut into longer blocks
        block = F.greatest(F.lit(BLOCK), F.ceil(F.sqrt(F.size(parts))).cast("int"))
        begins = F.sequence(F.lit(1), F.size(parts), block)
        blocks = F.transform(begins, lambda at: F.aggregate(F.slice(parts, at, block), start, step))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,rule:string>>>").alias("blocks"))
        return F.aggregate(blocks, empty, join, lambda acc: F.flatten(acc["blocks"]))

    # a list of one binds the parts to a name, so that each text is searched once and not once for each block
    return F.when(text.rlike(rule.pattern), F.transform(F.array(parts), places)[0]).otherwise(none)


class SecretLedger:
    """Findings by content and rule version, kept in ``path`` across runs."""

    def __init__(self, spark: SparkSession, path: str, rules: tuple[Rule, ...] = RULES):
        self.spark, self.path, self.rules = spark, path, rules
        empty = spark.range(0).select(F.lit(None).cast("binary").alias("blob"))
        empty = empty.select("blob", F.expr("cast(null as array<string>) rules"), F.expr("cast(null as array<struct<start:int,end:int,rule:string>>) found"))
        empty.write.mode("append").parquet(path)

    def entries(self) -> DataFrame:
        return self.spark.read.schema(LEDGER).parquet(self.path)

    def scan(self, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
        """Scan what is new; one row per document: ``id``, ``blob`` and ``found``.

        ``found`` lists (start, place, kind, end) by start, then by the rule's
        place among the rules. Null and empty texts have no findings. Repeated
        rows and ids each get their row; other columns are ignored.
        """
        names = F.array(*[F.lit(r.name) for r in self.rules])
        done = self.entries().groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
        fresh = first_per_key(docs.select(docs[id].alias("id"), docs[text].alias("text")), blob(F.col("text")), "id")
        fresh = fresh.select(F.col("key").alias("blob"), F.coalesce("doc.text", F.lit("")).alias("text")).join(done, "blob", "left")
        fresh = fresh.withColumn("rules", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))))
        none = F.array().cast("array<struct<start:int,end:int,rule:string>>")
        found = [F.when(F.array_contains("rules", r.name), matches(F.col("text"), r)).otherwise(none) for r in self.rules]
        fresh = fresh.where(F.size("rules") > 0).select("blob", "rules", F.concat(*found).alias("found"))
        fresh.write.mode("append").parquet(self.path)

        hits = self.entries().where(F.size("found") > 0).groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("found"))
        kinds = F.array(*[F.lit(r.kind) for r in self.rules])
        place = lambda x: F.array_position(names, x["rule"]).cast("int")
        current = F.filter("found", lambda x: F.array_contains(names, x["rule"]))
        ordered = F.transform(
            current, lambda x: F.struct(x["start"].alias("start"), place(x).alias("place"), F.element_at(kinds, place(x)).alias("kind"), x["end"].alias("end"))
        )
        hits = saved(hits.select("blob", F.sort_array(ordered).alias("found")), "secret-findings")
        paths = docs.select(docs[id].alias("id"), blob(docs[text]).alias("blob"))
        return paths.join(hits, "blob", "left")


def spans_text(found: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of each finding, joined by commas; of the given kinds only, if any are given."""
    if kinds is not None:
        found = F.filter(found, lambda x: x["kind"].isin(*kinds))
    parts = F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string")))
    return F.coalesce(F.array_join(parts, ","), F.lit(""))
