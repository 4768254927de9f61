"""Compare Spark results with DuckDB results, row for row.

Timestamps are compared as epoch microseconds and dates as ISO text, so time
zones never enter the comparison. Doubles are rounded to 9 decimals.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, TimestampType

FEEDS = ("user_behavior", "access_log", "login_attempts", "order_lines")


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, DateType):
            c = c.cast("string")
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.round(c, 9)
        cols.append(c.alias(field.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        epoch = dt.datetime(1970, 1, 1, tzinfo=v.tzinfo)
        delta = v - epoch
        return delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    return v


class DuckTables:
    """A DuckDB connection with a folder's feeds registered as views under their names."""

    def __init__(self):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        self.folder = None

    def use(self, folder: str) -> None:
        if folder == self.folder:
            return
        for feed in FEEDS:
            path = os.path.join(folder, f"{feed}.parquet")
            self.con.execute(f"CREATE OR REPLACE VIEW {feed} AS SELECT * FROM read_parquet('{path}')")
        self.folder = folder

    def rows(self, folder: str, sql: str) -> list[tuple]:
        self.use(folder)
        return [tuple(_norm(v) for v in r) for r in self.con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
