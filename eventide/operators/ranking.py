"""Top N per group.

Ranking is ``row_number`` over the group ordered by the measure descending and
the key ascending, so ties are broken by the key and reruns give the same
ranks. Spark plans it as a partial ``WindowGroupLimit`` before the shuffle and a
final one after it, so each task ships at most N rows per group. For N = 1 the
winner is a plain aggregate, the minimum of (-measure, key), combined map-side.

Over sliding windows, most keys can't win anywhere near a window. They are left
out before the rows per window are made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div
from eventide.operators.windows import BLOCK, FIRST, LAST, dealt, panes_per_window, per_window, steady_sums, steps_between

STRETCH = "_stretch"
#: The part of a group that a key belongs to, so that a large group is ranked in many tasks first.
SHARE = "_share"


def top_n(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    key: Sequence[str] | str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows per group by ``measure`` desc, then ``key`` asc.

    Returns the group columns, the key columns, ``measure`` and ``rank`` (from 1).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = [key] if isinstance(key, str) else list(key)
    if n == 1:
        return _top_one(df, group, measure, keys, rank_col)
    order: list[Column] = [F.col(measure).desc(), *[F.col(k).asc() for k in keys]]
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
    return ranked.select(*group, *keys, measure, rank_col)


def _top_one(df: DataFrame, group: Sequence[str], measure: str, keys: list[str], rank_col: str) -> DataFrame:
    best = F.min(F.struct((-F.col(measure)).alias("_neg"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]))
    won = df.where(F.col(measure).isNotNull()).groupBy(*group).agg(best.alias("_best"))
    return won.select(
        *group,
        *[F.col(f"_best._k{i}").alias(k) for i, k in enumerate(keys)],
        (-F.col("_best._neg")).alias(measure),
        F.lit(1).alias(rank_col),
    )


def in_shares(df: DataFrame, key: str) -> DataFrame:
    """Add the share of each key, one of as many as the session has shuffle partitions."""
    shares = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SHARE, F.pmod(F.hash(key), F.lit(shares)))


def front_runners(sums: DataFrame, group: Sequence[str], key: str, measure: str, n: int) -> DataFrame:
    """The steady sums that can be among the first ``n`` of their group, with each group and block of time in one task.

    A sum is left out if ``n`` others of its share hold for the same windows and
    rank before it. That needs no shuffle, and bounds what a large group sends on.
    """
    first = top_n(sums, [*group, SHARE, BLOCK, FIRST, LAST], measure, key, n)
    return dealt(first.select(*group, key, measure, BLOCK, FIRST, LAST), *group, BLOCK)


def top_of_windows(rows: DataFrame, key: str, measure: str, n: int, size_s: int, slide_s: int) -> DataFrame:
    """Per sliding window, the first ``n`` keys by the sum of ``measure`` desc, then ``key`` asc.

    Each row counts in the windows from ``FIRST`` to ``LAST``. Returns
    ``window_end``, ``rank``, the key and ``measure``.
    """
    sums = steady_sums(rows, [key], [measure], size_s, slide_s)
    stretch = panes_per_window(size_s, slide_s) // 2
    if stretch > 1:
        sums = contenders(sums, rows, key, measure, n, stretch)
    return top_n(per_window(sums, slide_s), ["window_end"], measure, key, n).select("window_end", "rank", key, measure)


def sure_sums(rows: DataFrame, key: str, measure: str, stretch: int) -> DataFrame:
    """Per stretch of ``stretch`` windows and key, the sum of the rows that count in all of its windows."""
    whole = steps_between(floor_div(F.col(FIRST) + (stretch - 1), stretch), floor_div(F.col(LAST) + 1, stretch) - 1)
    parts = dealt(rows.select(key, measure, F.explode(whole).alias(STRETCH)), STRETCH, key)
    return parts.groupBy(STRETCH, key).agg(F.sum(measure).alias(measure))


def contenders(sums: DataFrame, rows: DataFrame, key: str, measure: str, n: int, stretch: int) -> DataFrame:
    """The steady sums without those that ``n`` other keys are ahead of in every window.

    Time is cut into stretches of ``stretch`` windows. Rows that count in a whole
    stretch give each key a sum that it has in all its windows at least. What ranks
    behind the n-th of these can't be among the first ``n`` there.
    """
    nth = top_n(sure_sums(rows, key, measure, stretch), [STRETCH], measure, key, n).where(F.col("rank") == n)
    nth = nth.select(STRETCH, F.col(measure).alias("_least"), F.col(key).alias("_key"))
    begin = F.col(STRETCH) * stretch
    parts = sums.select(key, measure, FIRST, LAST, F.explode(F.sequence(floor_div(FIRST, stretch), floor_div(LAST, stretch))).alias(STRETCH))
    parts = parts.withColumns({FIRST: F.greatest(FIRST, begin), LAST: F.least(F.col(LAST), begin + (stretch - 1))})
    # one row per stretch of time, however many events there are
    behind = (F.col(measure) < F.col("_least")) | ((F.col(measure) == F.col("_least")) & (F.col(key) > F.col("_key")))
    ahead = parts.join(F.broadcast(nth), STRETCH, "left").where(~F.coalesce(behind, F.lit(False)))
    return ahead.select(key, measure, FIRST, LAST)
