"""Message feeds: raw delivered rows to clean messages, and JSON Lines I/O."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweets", T.IntegerType()),
])

JSON_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweets", T.IntegerType()),
])


def share_count(raw: DataFrame):
    """The share count: ``retweet_count`` when set, else ``retweets``,
    truncated toward zero to an integer."""
    return F.coalesce(F.col("retweet_count"), F.col("retweets")).cast("int")


def one_per_delivery(raw: DataFrame) -> DataFrame:
    """Rows delivered twice share ``seq`` and are copies: keep one."""
    return raw.dropDuplicates(["seq"])


def clean_messages(raw: DataFrame) -> DataFrame:
    """``seq, user, text, retweets`` with the feed as user, for rows that
    carry a count.  Expects one row per delivery."""
    return raw.filter(F.col("retweet_count").isNotNull() | F.col("retweets").isNotNull()).select(
        "seq", F.col("feed").alias("user"), "text", share_count(raw).alias("retweets")
    )


def countless_rows(raw: DataFrame) -> DataFrame:
    """Rows with neither count: the quarantine of the loader."""
    return raw.filter(F.col("retweet_count").isNull() & F.col("retweets").isNull())


def write_jsonl(messages: DataFrame, path: str) -> None:
    """One JSON object per line (``user, text, retweets``); the writer
    escapes quotes, backslashes and control characters."""
    messages.select("user", "text", F.col("retweets").cast("int").alias("retweets")).write.json(path)


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JSON_SCHEMA).json(path)
