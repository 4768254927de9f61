"""Fixed schemas of the raw feeds.

Every feed starts with ``seq``, the row's position in the delivery feed. Times are
whole seconds since 1970-01-01 UTC (``epoch_s``), except in the raw order lines,
where the time is text inside a comma-separated line.
"""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

USER_BEHAVIOR = StructType([
    StructField("seq", LongType()),
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", IntegerType()),
    StructField("behavior", StringType()),
    StructField("epoch_s", LongType()),
])

ACCESS_LOG = StructType([
    StructField("seq", LongType()),
    StructField("ip", StringType()),
    StructField("user_id", StringType()),
    StructField("epoch_s", LongType()),
    StructField("method", StringType()),
    StructField("url", StringType()),
])

LOGIN_ATTEMPTS = StructType([
    StructField("seq", LongType()),
    StructField("ip", StringType()),
    StructField("user_id", StringType()),
    StructField("epoch_s", LongType()),
    StructField("result", StringType()),
])

ORDER_LINES = StructType([
    StructField("seq", LongType()),
    StructField("value", StringType()),
])

FEEDS = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "login_attempts": LOGIN_ATTEMPTS,
    "order_lines": ORDER_LINES,
}
