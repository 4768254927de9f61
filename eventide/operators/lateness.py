"""Arrival-order lateness: the largest event time seen before each row.

For every row, ``prior_max`` is the maximum of a value over all rows with a
smaller feed position. A global running maximum would put the whole feed in
one task, so positions are cut into blocks of fixed width, and blocks into
groups. Each block runs its own running maximum in its own task. The maxima of
earlier blocks are carried in the same way, first within a group of blocks and
then from group to group, so every step works on a bounded part of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div

BLOCK, GROUP = "_block", "_group"


def _earlier(order_col: str, *within: str):
    return Window.partitionBy(*within).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)


def prior_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    block_width: int = 1 << 16,
    blocks_per_group: int = 1 << 12,
) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with smaller ``order_col`` (null if none).

    ``order_col`` must be unique whole numbers, so a block holds at most
    ``block_width`` rows. Nulls in ``value_col`` are ignored.
    """
    blocked = df.withColumn(BLOCK, floor_div(order_col, block_width))
    local = blocked.withColumn("_local", F.max(value_col).over(_earlier(order_col, BLOCK)))

    blocks = blocked.groupBy(BLOCK).agg(F.max(value_col).alias("_max"))
    blocks = blocks.withColumn(GROUP, floor_div(BLOCK, blocks_per_group))
    groups = blocks.groupBy(GROUP).agg(F.max("_max").alias("_max"))
    # One row per group, each standing for up to 2^28 feed positions.
    groups = groups.select(GROUP, F.max("_max").over(_earlier(GROUP)).alias("_groups_before"))
    blocks = blocks.withColumn("_blocks_before", F.max("_max").over(_earlier(BLOCK, GROUP))).join(groups, GROUP)
    carried = blocks.select(BLOCK, F.greatest("_groups_before", "_blocks_before").alias("_carry"))

    out = local.join(carried, BLOCK, "left")
    return out.withColumn(out_col, F.greatest("_local", "_carry")).drop(BLOCK, "_local", "_carry")
