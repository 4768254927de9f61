"""Approximate sliding-window counts with a bounded error per window.

Counts are kept per (key, pane), where a pane is one slide of time. In each
pane, keys whose pane count is at most ``epsilon`` times the pane's total are
dropped before the fan-out to windows, the costly step (12 or 120 windows per
pane). A key's count in a window is the sum of its kept pane counts, so it is
never above the true count and at most ``epsilon * T`` below it, where T is
the window's total: the dropped parts are each at most ``epsilon`` of their
pane's total, and the panes' totals add up to T. Any key with a true count
above ``epsilon * T`` keeps a positive estimate, and a window with fewer than
``1 / epsilon`` events drops nothing, so it is exact and complete. On a dense
feed, the long tail of rare keys in each pane never reaches the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ranking import top_of_windows
from eventide.operators.windows import PANE, in_windows, pane_of, per_window, steady_sums

EPSILON = 0.001


def pruned_panes(
    df: DataFrame, key: str, time_s: str, size_s: int, slide_s: int, count_col: str, epsilon: float
) -> DataFrame:
    """Counts per (key, pane) that are more than ``epsilon`` of their pane's total, with the windows they count in."""
    panes = df.groupBy(key, pane_of(time_s, slide_s).alias(PANE)).agg(F.count(F.lit(1)).alias(count_col))
    # One row per pane: as small as the time span divided by the slide.
    totals = panes.groupBy(PANE).agg(F.sum(count_col).alias("_total"))
    kept = panes.join(totals, PANE).where(F.col(count_col) > F.lit(epsilon) * F.col("_total"))
    return in_windows(kept, size_s, slide_s)


def pruned_sliding_counts(
    df: DataFrame,
    key: str,
    time_s: str,
    size_s: int,
    slide_s: int,
    count_col: str = "view_count",
    epsilon: float = EPSILON,
) -> DataFrame:
    """Approximate counts per (window, key): window_end, key, count_col (never over the truth)."""
    kept = pruned_panes(df, key, time_s, size_s, slide_s, count_col, epsilon)
    return per_window(steady_sums(kept, [key], [count_col], size_s, slide_s), slide_s)


def approx_leaderboard(
    df: DataFrame,
    key: str,
    time_s: str,
    size_s: int,
    slide_s: int,
    n: int,
    count_col: str = "view_count",
    epsilon: float = EPSILON,
) -> DataFrame:
    """Top ``n`` keys per window by approximate count (ties by key).

    Every estimate is within ``epsilon * T`` of the truth, so a listed key has a
    true count of at least c_N - epsilon * T, and a key above c_N + 2 epsilon T
    is always listed.
    """
    kept = pruned_panes(df, key, time_s, size_s, slide_s, count_col, epsilon)
    return top_of_windows(kept, key, count_col, n, size_s, slide_s)
