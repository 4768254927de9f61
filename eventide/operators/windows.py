"""Sliding and tumbling event-time windows over epoch seconds.

Windows are half-open ``[end - size, end)`` with ends at every multiple of
``slide`` since the epoch; ``size`` is a multiple of ``slide``. An event at second
``t`` lies in the ``size / slide`` windows whose end is in ``(t, t + size]``.

Counting is pane based: events are first counted per slide-sized pane and key.
Most keys are rare, so counting before the shuffle would save little and need a
table of nearly all rows of a task; only counts without a key are combined there.
Events with a key are shuffled once, to where their sums are made, and counted there.
A pane enters a key's sum at
the first window that holds it and leaves after the last, so between two changes
the sum is steady. Only these changes are shuffled and sorted; the rows per window
are made from them as they are read, and no task holds a table of windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div

PANE = "_pane"
END = "_end"
#: The first and the last window end, in slides, between which a row counts or a sum holds.
FIRST, LAST = "_first", "_last"
#: The block of time whose window ends are summed in one task.
BLOCK = "_blk"
#: Partitions for each one that the session shuffles into: a task holds its rows in hash tables and sorts.
FINER = 8
#: Windows per routing block of single events: longer ones copy fewer events, shorter ones spread a hot key more.
EVENT_BLOCK = 8


def panes_per_window(size_s: int, slide_s: int) -> int:
    if size_s <= 0 or slide_s <= 0 or size_s % slide_s:
        raise ValueError(f"window size {size_s}s must be a positive multiple of slide {slide_s}s")
    return size_s // slide_s


def pane_of(time_s: str | Column, slide_s: int) -> Column:
    return floor_div(time_s, slide_s)


def window_end_ts(end_index: str | Column, slide_s: int) -> Column:
    idx = F.col(end_index) if isinstance(end_index, str) else end_index
    return F.timestamp_seconds(idx * F.lit(slide_s))


def window_ends(pane: Column, size_s: int, slide_s: int, first_end: Column | None = None) -> Column:
    """Array of the window-end indexes (in slides) of the windows holding ``pane``.

    ``first_end`` optionally drops the windows ending before that index, which is
    how windows already closed to a late event are skipped.
    """
    k = panes_per_window(size_s, slide_s)
    start = pane + F.lit(1)
    if first_end is not None:
        start = F.greatest(start, first_end)
    stop = pane + F.lit(k)
    return F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<bigint>"))


def assign_sliding_windows(
    df: DataFrame, time_s: str, size_s: int, slide_s: int, keep: Sequence[str]
) -> DataFrame:
    """One row per event and window containing it, with ``window_start`` and ``window_end``."""
    ends = F.explode(window_ends(pane_of(time_s, slide_s), size_s, slide_s)).alias(END)
    out = df.select(*keep, ends)
    return out.select(
        *keep,
        F.timestamp_seconds(F.col(END) * slide_s - size_s).alias("window_start"),
        window_end_ts(END, slide_s).alias("window_end"),
    )


def block_panes_for(size_s: int, slide_s: int) -> int:
    """Panes per routing block: 16 windows long, so few rows need a second copy."""
    return max(256, 16 * panes_per_window(size_s, slide_s))


def in_windows(panes: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """Add the ends of the first and the last window that hold each pane."""
    return panes.withColumns({FIRST: F.col(PANE) + 1, LAST: F.col(PANE) + panes_per_window(size_s, slide_s)})


def steps_between(first: Column, last: Column) -> Column:
    """Array of the whole numbers from ``first`` to ``last``, empty if there are none."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle rows on the keys into small partitions.

    Their number is pinned: adaptive execution would merge them, though each row
    becomes many once its windows are listed.
    """
    return rows.repartition(FINER * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def total(measures: Iterable[str]) -> list[Column]:
    return [F.sum(m).cast("bigint").alias(m) for m in measures]


def steady_sums(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    size_s: int,
    slide_s: int,
    events: bool = False,
    near: Sequence[str] = (),
) -> DataFrame:
    """Sums per key over the rows that count in a window, once for each run of windows in which they stay the same.

    Each row counts in the windows from ``FIRST`` to ``LAST``, and so does each
    returned sum. Rows are shuffled on the keys and the block of time, which
    spreads a hot key; a key has at most two changes per window and pane in a
    block, and all a task does is sort them. Sums that are all zero are left out.

    ``events`` says that the rows are single events, which a hot key has many of.
    They are added up per pane before the sort, and their blocks are shorter.
    ``near`` names those of the keys that are shuffled on, if not all: sums with the
    same values of these and the same ``BLOCK``, which is returned too, share a task.
    """
    block = EVENT_BLOCK * panes_per_window(size_s, slide_s) if events else block_panes_for(size_s, slide_s)
    blocks = F.sequence(floor_div(FIRST, block), floor_div(LAST, block))
    # a late row may come after all its windows
    routed = rows.where(F.col(FIRST) <= F.col(LAST)).select(*keys, *measures, FIRST, LAST, F.explode(blocks).alias(BLOCK))
    routed = dealt(routed, *(near or keys), BLOCK)
    if events:
        routed = routed.groupBy(*keys, BLOCK, FIRST, LAST).agg(*total(measures))
    stop = (F.col(BLOCK) + 1) * block
    enters = F.struct(F.greatest(F.col(FIRST), stop - block).alias("at"), *measures)
    leaves = F.struct(F.least(F.col(LAST) + 1, stop).alias("at"), *[(-F.col(m)).alias(m) for m in measures])
    changes = routed.select(*keys, BLOCK, F.explode(F.array(enters, leaves)).alias("_change"))
    changes = changes.select(*keys, BLOCK, F.col("_change.at").alias(FIRST), *[F.col(f"_change.{m}").alias(m) for m in measures])
    in_order = Window.partitionBy(*keys, BLOCK).orderBy(FIRST)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = changes.select(
        *keys,
        *([BLOCK] if near else []),
        FIRST,
        (F.coalesce(F.lead(FIRST).over(in_order), stop) - 1).alias(LAST),
        *[F.sum(m).over(so_far).alias(m) for m in measures],
    )
    return sums.where((F.col(FIRST) <= F.col(LAST)) & reduce(or_, [F.col(m) != 0 for m in measures]))


def per_window(sums: DataFrame, slide_s: int) -> DataFrame:
    """One row for each window of each steady sum: ``window_end`` and the other columns."""
    others = [c for c in sums.columns if c not in (FIRST, LAST)]
    ends = sums.select(F.explode(F.sequence(FIRST, LAST)).alias(END), *others)
    return ends.select(window_end_ts(END, slide_s).alias("window_end"), *others)


def sliding_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_s: str,
    size_s: int,
    slide_s: int,
    measures: Mapping[str, Column],
    first_end: Column | None = None,
    near: Sequence[str] = (),
    pick: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Summable measures per (window, keys) over sliding windows.

    ``measures`` maps output names to per-row numeric expressions (e.g. ``lit(1)``
    or a condition cast to int); each is summed per pane, then per window.
    Windows where every measure is zero are not output. ``pick`` may leave out steady
    sums, placed by ``near``, before they are listed per window. Returns ``window_end``
    (timestamp), the keys, and the measures as bigint.

    Plan: ``steady_sums`` of the events, which are shuffled once, listed per window.
    """
    rows = in_windows(df.withColumn(PANE, pane_of(time_s, slide_s)), size_s, slide_s)
    if first_end is not None:
        rows = rows.withColumn(FIRST, F.greatest(FIRST, first_end))
    rows = rows.select(*keys, FIRST, LAST, *[expr.alias(name) for name, expr in measures.items()])
    if not keys:
        rows = rows.groupBy(FIRST, LAST).agg(*total(measures))
    sums = steady_sums(rows, keys, list(measures), size_s, slide_s, events=bool(keys), near=near)
    return per_window(sums if pick is None else pick(sums), slide_s)


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_s: str,
    size_s: int,
    slide_s: int,
    count_col: str = "view_count",
    first_end: Column | None = None,
    near: Sequence[str] = (),
    pick: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Row counts per (window, keys): ``window_end``, keys, ``count_col``."""
    return sliding_sums(df, keys, time_s, size_s, slide_s, {count_col: F.lit(1)}, first_end, near, pick)


def tumbling_counts(
    df: DataFrame, keys: Sequence[str], time_s: str, size_s: int, count_col: str = "view_count"
) -> DataFrame:
    """Row counts per non-overlapping window and keys, stamped with the window end."""
    return sliding_counts(df, keys, time_s, size_s, size_s, count_col)


def sliding_distinct_counts(
    df: DataFrame,
    time_s: str,
    size_s: int,
    slide_s: int,
    distinct_cols: Sequence[str],
    count_name: str = "rows",
) -> DataFrame:
    """Per window: the row count and the number of distinct non-null values of each column.

    Rows are reduced to distinct (pane, value) pairs. A value is present in each
    run of windows with a steady sum, and the runs are counted like panes.
    """
    pane = pane_of(time_s, slide_s).alias(PANE)
    out = sliding_sums(df, [], time_s, size_s, slide_s, {count_name: F.lit(1)})
    for c in distinct_cols:
        pairs = df.where(F.col(c).isNotNull()).select(pane, F.col(c), F.lit(1).alias("_n")).distinct()
        present = steady_sums(in_windows(pairs, size_s, slide_s), [c], ["_n"], size_s, slide_s)
        runs = present.groupBy(FIRST, LAST).agg(F.count(F.lit(1)).alias(f"distinct_{c}"))
        distinct = per_window(steady_sums(runs, [], [f"distinct_{c}"], size_s, slide_s), slide_s)
        out = out.join(distinct, "window_end", "left")
    return out.fillna(0, subset=[f"distinct_{c}" for c in distinct_cols])
