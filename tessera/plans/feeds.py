"""Message feeds: loading, per-feed dedup, upserts by text, keyword
selection, ranking by share count and length audits.

Scale notes: per-key choices (first delivery, latest delivery, most shared)
use ``min_by``/``max_by`` aggregates, which combine map-side, so a text or
feed holding a third of all rows never gathers in one task.  Rankings over
all rows use exact range-partitioned positions instead of a global window.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import code_point_length
from ..operators.positions import with_positions
from ..session import exists, folder_names, run_folder
from ..sources.messages import (clean_messages, countless_rows, one_per_delivery, read_jsonl,
                                write_jsonl)
from ..sources.tables import read_table, write_parquet

# Keyword lists matched as case-sensitive substrings.
GOOGLE_KEYWORDS = ["android", "Android", "galaxy", "Galaxy", "nexus", "Nexus"]
APPLE_KEYWORDS = ["ios", "iOS", "iphone", "iPhone", "ipad", "iPad"]

# Characters allowed per message, and the bands of what is left.
LENGTH_BUDGET = 140
GREEN_FROM = 15


def mentions_any(text: Column, words: list[str]) -> Column:
    """True when ``text`` contains any of ``words`` as a substring."""
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def loaded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean message rows: one per delivery, with a resolved count."""
    return clean_messages(one_per_delivery(read_table(spark, tables_dir, "messages")))


def load_message_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated deliveries, quarantine rows without a count and store
    the clean message table."""
    run = run_folder(spark, "load_message_feeds", out_dir)
    raw = one_per_delivery(read_table(spark, tables_dir, "messages"))
    write_parquet(countless_rows(raw), os.path.join(run, "quarantine"))
    return write_parquet(clean_messages(raw), os.path.join(run, "messages"))


def export_messages_jsonl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the loaded messages as JSON Lines and return them read back."""
    path = os.path.join(run_folder(spark, "export_messages_jsonl", out_dir), "jsonl")
    write_jsonl(loaded_messages(spark, tables_dir), path)
    return read_jsonl(spark, path)


def first_per_key(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``seq``."""
    others = [c for c in ["seq", "user", "text", "retweets"] if c not in keys]
    row = F.min_by(F.struct(*others), F.col("seq"))
    return messages.groupBy(*keys).agg(row.alias("r")).select(
        *[F.col(k) if k in keys else F.col(f"r.{k}") for k in ["seq", "user", "text", "retweets"]]
    )


def latest_per_key(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the largest ``seq``."""
    others = [c for c in ["seq", "user", "text", "retweets"] if c not in keys]
    row = F.max_by(F.struct(*others), F.col("seq"))
    return messages.groupBy(*keys).agg(row.alias("r")).select(
        *[F.col(k) if k in keys else F.col(f"r.{k}") for k in ["seq", "user", "text", "retweets"]]
    )


def upsert_by_text(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a table keyed by text; the larger ``seq`` wins.
    Re-applying a batch gives the same table."""
    return latest_per_key(target.unionByName(batch), ["text"])


def dedup_messages_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, one row per distinct text: the first delivered one."""
    return first_per_key(loaded_messages(spark, tables_dir), ["user", "text"])


def merge_into(batch: DataFrame, target: str) -> DataFrame:
    """Upsert ``batch`` into the table in folder ``target`` and return the result.

    Every merge reads the latest complete version and writes the next one, so
    readers never see half a merge, and one that broke off is left aside."""
    spark = batch.sparkSession
    versions = sorted(int(name.removeprefix("version=")) for name in folder_names(spark, target) if name.startswith("version="))
    complete = [v for v in versions if exists(spark, f"{target}/version={v}/_SUCCESS")]
    merged = latest_per_key(batch, ["text"])
    if complete:
        merged = upsert_by_text(spark.read.schema(merged.schema).parquet(f"{target}/version={complete[-1]}"), batch)
    path = f"{target}/version={versions[-1] + 1 if versions else 0}"
    merged.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def merge_feed_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None, target: str | None = None) -> DataFrame:
    """Upsert all feeds into one table keyed by text; the latest delivery wins.
    ``target`` names the table's folder; without it a new table is made."""
    target = target or os.path.join(run_folder(spark, "merge_feed_updates", out_dir), "messages_by_text")
    return merge_into(loaded_messages(spark, tables_dir), target)


def with_keyword_flags(messages: DataFrame) -> DataFrame:
    return messages.withColumn("google", mentions_any(F.col("text"), GOOGLE_KEYWORDS)).withColumn(
        "apple", mentions_any(F.col("text"), APPLE_KEYWORDS)
    )


def keyword_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages mentioning either keyword list, flagged by list."""
    flagged = with_keyword_flags(loaded_messages(spark, tables_dir))
    return flagged.filter(F.col("google") | F.col("apple")).select(
        "seq", "user", "text", "retweets", "google", "apple"
    )


def top_message_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's most shared message; ties go to the smallest seq."""
    msgs = loaded_messages(spark, tables_dir)
    best = F.max_by(F.struct("seq", "text", "retweets"), F.struct(F.col("retweets"), -F.col("seq")))
    return msgs.groupBy("user").agg(best.alias("r")).select("user", "r.seq", "r.text", "r.retweets")


def ranked(messages: DataFrame, order: list[Column]) -> DataFrame:
    """1-based ``rank`` in the given order, computed without a global window."""
    placed = with_positions(messages, order, name="rank")
    return placed.select((F.col("rank") + 1).alias("rank"), "seq", "user", "text", "retweets")


def messages_by_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All messages ranked by share count descending, then seq."""
    return ranked(loaded_messages(spark, tables_dir), [F.desc("retweets"), F.asc("seq")])


def trending_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trending job: load (quarantining countless rows), merge all feeds
    by text, keep keyword mentions, rank by share count, store."""
    run = run_folder(spark, "trending_messages", out_dir)
    raw = one_per_delivery(read_table(spark, tables_dir, "messages"))
    write_parquet(countless_rows(raw), os.path.join(run, "quarantine"))
    merged = latest_per_key(clean_messages(raw), ["text"])
    hits = merged.filter(mentions_any(F.col("text"), GOOGLE_KEYWORDS + APPLE_KEYWORDS))
    table = ranked(hits, [F.desc("retweets"), F.asc("text"), F.asc("seq")])
    return write_parquet(table, os.path.join(run, "trending"))


def remaining_chars(text: Column) -> Column:
    return (F.lit(LENGTH_BUDGET) - code_point_length(text)).cast("int")


def length_band(remaining: Column) -> Column:
    return F.when(remaining >= GREEN_FROM, "green").when(remaining >= 0, "orange").otherwise("red")


def message_length_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters left of the 140 budget per message, and its colour band."""
    msgs = loaded_messages(spark, tables_dir).select("seq", remaining_chars(F.col("text")).alias("remaining"))
    return msgs.select("seq", "remaining", length_band(F.col("remaining")).alias("band"))


def feed_quantifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: do all messages fit the budget, does any mention an apple
    keyword, and how many messages it has."""
    msgs = loaded_messages(spark, tables_dir)
    return msgs.groupBy("user").agg(
        F.coalesce(F.bool_and(remaining_chars(F.col("text")) >= 0), F.lit(True)).alias("all_fit"),
        F.coalesce(F.bool_or(mentions_any(F.col("text"), APPLE_KEYWORDS)), F.lit(False)).alias("any_apple"),
        F.count("*").alias("n_messages"),
    )


# Reference SQL (DuckDB) over the raw ``messages`` table.
def _contains_sql(words):
    return "(" + " OR ".join(f"contains(text, '{w}')" for w in words) + ")"


LOADED_MESSAGES_SQL = """
SELECT DISTINCT seq, feed AS user, text,
       CAST(trunc(coalesce(retweet_count, retweets)) AS INTEGER) AS retweets
FROM messages WHERE coalesce(retweet_count, retweets) IS NOT NULL
"""
LOAD_MESSAGE_FEEDS_SQL = LOADED_MESSAGES_SQL
EXPORT_MESSAGES_JSONL_SQL = f"SELECT user, text, retweets FROM ({LOADED_MESSAGES_SQL}) m"
DEDUP_MESSAGES_FIRST_SQL = f"""
SELECT min(seq) AS seq, user, text, arg_min(retweets, seq) AS retweets
FROM ({LOADED_MESSAGES_SQL}) m GROUP BY user, text
"""
MERGE_FEED_UPDATES_SQL = f"""
SELECT max(seq) AS seq, arg_max(user, seq) AS user, text, arg_max(retweets, seq) AS retweets
FROM ({LOADED_MESSAGES_SQL}) m GROUP BY text
"""
KEYWORD_MESSAGES_SQL = f"""
SELECT seq, user, text, retweets, {_contains_sql(GOOGLE_KEYWORDS)} AS google, {_contains_sql(APPLE_KEYWORDS)} AS apple
FROM ({LOADED_MESSAGES_SQL}) m
WHERE {_contains_sql(GOOGLE_KEYWORDS + APPLE_KEYWORDS)}
"""
TOP_MESSAGE_PER_FEED_SQL = f"""
SELECT user, seq, text, retweets FROM ({LOADED_MESSAGES_SQL}) m
QUALIFY row_number() OVER (PARTITION BY user ORDER BY retweets DESC, seq) = 1
"""
MESSAGES_BY_RETWEETS_SQL = f"""
SELECT row_number() OVER (ORDER BY retweets DESC, seq) AS rank, seq, user, text, retweets
FROM ({LOADED_MESSAGES_SQL}) m
"""
TRENDING_MESSAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY retweets DESC, text, seq) AS rank, seq, user, text, retweets
FROM ({MERGE_FEED_UPDATES_SQL}) m WHERE {_contains_sql(GOOGLE_KEYWORDS + APPLE_KEYWORDS)}
"""
MESSAGE_LENGTH_BUDGET_SQL = f"""
SELECT seq, CAST(140 - length(text) AS INTEGER) AS remaining,
       CASE WHEN 140 - length(text) >= 15 THEN 'green' WHEN 140 - length(text) >= 0 THEN 'orange' ELSE 'red' END AS band
FROM ({LOADED_MESSAGES_SQL}) m
"""
FEED_QUANTIFIERS_SQL = f"""
SELECT user, bool_and(140 - length(text) >= 0) AS all_fit, bool_or({_contains_sql(APPLE_KEYWORDS)}) AS any_apple,
       count(*) AS n_messages
FROM ({LOADED_MESSAGES_SQL}) m GROUP BY user
"""
