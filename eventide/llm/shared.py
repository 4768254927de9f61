"""What the corpus operators share: reading tables, word patterns, and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.session import run_dir

#: ASCII white space separates words; everything else belongs to one.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Makes Spark delete a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, job: str, free: bool = False, path: str | None = None) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps start from the written table, so a lost executor costs no more
    than the step it was working on. With ``free``, what the step shuffled is
    deleted once the table is written, so that only one step's data fill the disks.
    """
    path, conf = path or run_dir(df.sparkSession, job), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true" if free else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StepTables:
    """``saved`` tables of one run that only its own next steps read."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job, self.folder = spark, job, run_dir(spark, job)

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        return saved(df, self.job, free=True, path=f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables once the steps that read them have written theirs."""
        for name in names:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)


def spaced(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def word_count(text: Column) -> Column:
    """Number of words as a long; null has none."""
    edges = [F.when(F.substring(text, at, 1).rlike(SPACE), 1).otherwise(0) for at in (1, -1)]
    pieces = F.size(F.split(text, SPACE, -1)) - edges[0] - edges[1]
    return F.when(F.length(text) > 0, pieces).otherwise(0).cast("long")


def crc_remainder(key: Column, parts: int) -> Column:
    """crc32 of the key's text, modulo ``parts``: a split that never changes between runs."""
    return F.crc32(key.cast("string").cast("binary")) % parts


ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}


def computed(rows: DataFrame, column: str, function: Callable[[list], dict[str, Sequence]], **types: str) -> DataFrame:
    """Replace ``column`` by columns that a Python function makes of a batch of its values; the others pass untouched."""
    kept = [c for c in rows.columns if c != column]
    made_fields = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in types.items())).fields
    schema = StructType([*rows.select(*kept).schema.fields, *made_fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch.column(column).to_pylist())
            arrays = [batch.column(c) for c in kept] + [pa.array(made[name], ARROW[kind]) for name, kind in types.items()]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, *types])

    return rows.mapInArrow(run, schema)
