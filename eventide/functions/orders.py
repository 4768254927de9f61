"""Parsing of raw order status lines.

A line is ``order_id,status,time,price`` split at every comma, with no quoting
and no trimming; fields after the fourth are ignored. A line is usable when it
has at least four fields, its time is exactly ``yyyy-MM-dd HH:mm:ss`` (UTC) and
a real calendar time, and its price, without surrounding white space, is a
finite decimal number. Unusable lines get the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import utc_text_seconds

# Status codes of the order feed: 1 created, 2 paid. Others are ignored.
CREATED = "1"
PAID = "2"

# Reject reasons, in the order they are tested.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
BAD_PRICE = "bad_price"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


# Largest finite double: a decimal that overflows reads as infinity and is rejected.
MAX_DOUBLE = 1.7976931348623157e308


def price_value(text: Column) -> Column:
    """The price field read as a finite double, else null.

    The pattern admits no NaN or infinity spelling, so only overflow can make
    the value non-finite.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & (F.abs(number) <= F.lit(MAX_DOUBLE)), number)


def parse_order_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed order events, one row per line, with ``reject_reason`` null when usable.

    Adds ``order_id``, ``status``, ``time_text`` (fields 1-3 as written, null when
    missing), ``epoch_s`` and ``event_time`` (field 3 parsed strictly, null when it
    fails), ``price`` and ``reject_reason``. Input columns are kept.
    """
    fields = _fields(F.col(value))
    parsed = lines.select(
        "*",
        F.size(fields).alias("_n_fields"),
        F.get(fields, 0).alias("order_id"),
        F.get(fields, 1).alias("status"),
        F.get(fields, 2).alias("time_text"),
        F.get(fields, 3).alias("_price_text"),
    )
    parsed = parsed.withColumn("epoch_s", utc_text_seconds("time_text")).withColumn(
        "price", price_value(F.col("_price_text"))
    )
    reason = (
        F.when(F.col("_n_fields") < 4, F.lit(TOO_FEW_FIELDS))
        .when(F.col("epoch_s").isNull(), F.lit(BAD_TIME))
        .when(F.col("price").isNull(), F.lit(BAD_PRICE))
    )
    return (
        parsed.withColumn("reject_reason", reason)
        .withColumn("event_time", F.timestamp_seconds("epoch_s"))
        .drop("_n_fields", "_price_text")
    )


def usable(parsed: DataFrame) -> DataFrame:
    """The lines of ``parse_order_lines`` that the order monitor can use."""
    return parsed.where(F.col("reject_reason").isNull())


def order_events(parsed: DataFrame) -> DataFrame:
    """Usable creates and payments: status exactly '1' or '2'."""
    return usable(parsed).where(F.col("status").isin(CREATED, PAID))
