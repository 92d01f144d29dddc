"""Conversations from messages that quote each other.

Lines that begin with ``>`` repeat what an earlier message said, one sign for
each level.  Every quoted line is normalised and hashed and looked up among the
lines that messages wrote themselves; the message that a reply quotes most is
its parent.  Where several messages wrote the same, what they quote themselves
tells them apart.  Following parents to the top gives whole conversations, whose
messages are returned in reply order and without quotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

_MARK = r"^\s*(>\s*)+"


def quote_lines(messages: DataFrame) -> DataFrame:
    """``message_id``, ``sent`` and the distinct ``lines`` that say something:
    ``level`` (0 for a message's own lines), ``passage`` (hash of the line
    without quote signs, case and spacing) and ``size`` in characters."""
    marked = F.transform(F.split("text", r"\r?\n"), lambda x: F.struct(F.regexp_extract(x, _MARK, 0).alias("mark"), x.alias("line")))
    # Plain spaces go first: the expression then seldom has anything to replace.
    said = lambda x: F.lower(F.regexp_replace(F.replace(F.substr(x["line"], F.length(x["mark"]) + 1), F.lit(" "), F.lit("")), r"[\s\x{A0}]+", ""))
    worded = F.transform(marked, lambda x: F.struct(F.length(F.regexp_replace(x["mark"], r"\s", "")).alias("level"), said(x).alias("said")))
    lines = F.transform(worded, lambda x: F.struct(x["level"], F.xxhash64(x["said"]).alias("passage"), F.length(x["said"]).alias("size")))
    return messages.select("message_id", "sent", F.array_distinct(F.filter(lines, lambda x: x["size"] > 0)).alias("lines"))


def _keys(lines: Column, common: Column) -> Column:
    """What tells apart the messages that wrote a ``common`` line: the line
    alone, the line with each line quoted below it, and all lines down to each
    level.  In ``lines``, level 0 is what the message wrote itself."""
    below = F.filter(lines, lambda x: x["level"] > 0)
    pairs = F.flatten(F.transform(common, lambda c: F.transform(below, lambda x: F.xxhash64(c, x["level"], x["passage"]))))
    place = lambda x: F.struct(x["level"], x["passage"])
    whole = F.transform(F.array_distinct(F.transform(lines, lambda x: x["level"])), lambda k: F.xxhash64(
        k, F.array_sort(F.transform(F.filter(lines, lambda x: x["level"] <= k), place))))
    return F.array_distinct(F.concat(F.transform(common, lambda c: F.xxhash64(c)), pairs, whole))


def _latest_writers(writers: DataFrame, replies: DataFrame) -> DataFrame:
    """For each key of ``replies`` the latest earlier message of ``writers``
    with that key (both ``key``, ``sent``, ``message_id``).

    Rows are cut into slots in the order of key and time, so that a key of any
    size spreads over many tasks; a slot takes over the last writer before it."""
    slots = max(int(writers.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = writers.withColumn("writes", F.lit(True)).unionByName(replies.withColumn("writes", F.lit(False)))
    rows = stored(rows.repartitionByRange(slots, "key", "sent", "message_id").withColumn("slot", F.spark_partition_id()), "writers")
    writer = F.when(F.col("writes"), F.struct("sent", "message_id"))
    until = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(writer, ignorenulls=True).over(until(Window.partitionBy("slot", "key").orderBy("sent", "message_id", "writes")))
    ends = rows.groupBy("slot", "key").agg(F.max(writer).alias("end"))
    before = ends.select("slot", "key", F.last("end", ignorenulls=True).over(until(Window.partitionBy("key").orderBy("slot"))).alias("before"))
    # Only the first key of a slot can have begun before it: one row a slot at most.
    found = rows.withColumn("last", last).filter("NOT writes").join(F.broadcast(before.filter("before IS NOT NULL")), ["slot", "key"], "left")
    return found.select("message_id", F.coalesce("last", "before").alias("writer")).filter("writer IS NOT NULL")


def link_quotes(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of the messages that quote another.

    The lines of the first level that any earlier message wrote decide, by
    length; the more messages wrote a line, the less it counts.  Deeper levels
    decide between equals: they must be what the parent quotes itself.  Ties go
    to the later parent.  Only earlier messages can be parents."""
    lines = stored(quote_lines(messages), "quote-lines")
    own = lines.select("message_id", "sent", F.inline(F.filter("lines", lambda x: x["level"] == 0)))
    said = stored(own.groupBy("passage").agg(F.min(F.struct("sent", "message_id")).alias("first"), F.count("*").alias("times")), "said")
    quoted = lines.select("message_id", "sent", F.inline(F.filter("lines", lambda x: x["level"] > 0))).join(said, "passage", "left")
    known = F.coalesce(F.col("first") < F.struct("sent", "message_id"), F.lit(False))
    quoted = quoted.groupBy("message_id", "sent").agg(
        F.min(F.when(known, F.col("level"))).alias("base"),
        F.collect_list(F.struct("level", "passage", (F.col("size") / F.coalesce("times", F.lit(1))).alias("weight"), "times",
                                F.when(known, F.col("first")).alias("first"))).alias("lines")).filter("base IS NOT NULL")
    # From here on level 0 is what the parent wrote.
    quoted = stored(quoted.select("message_id", "sent", F.transform(
        F.filter("lines", lambda x: x["level"] >= F.col("base")), lambda x: x.withField("level", x["level"] - F.col("base"))).alias("lines")), "quoted")

    passages = lambda found: F.transform(F.filter("lines", found), lambda x: x["passage"])
    replies = quoted.withColumn("common", passages(lambda x: (x["level"] == 0) & x["first"].isNotNull() & (x["times"] > 1))).filter(F.size("common") > 0)
    common = own.join(said.filter("times > 1").select("passage"), "passage").groupBy("message_id").agg(F.collect_list("passage").alias("common"))
    keyed = lambda df: df.select(F.explode(_keys(F.col("lines"), F.col("common"))).alias("key"), "sent", "message_id")
    several = _latest_writers(keyed(lines.join(common, "message_id")), keyed(replies))
    single = quoted.select("message_id", F.explode(F.filter("lines", lambda x: (x["level"] == 0) & x["first"].isNotNull() & (x["times"] == 1))["first"]).alias("writer"))
    writers = single.unionByName(several).groupBy("message_id").agg(F.collect_set("writer").alias("writers"))
    writers = stored(writers, "parents")

    asked = writers.filter(F.size("writers") > 1).join(quoted.select("message_id", "lines"), "message_id")
    asked = asked.select("message_id", F.explode("writers").alias("writer"), "lines").select("message_id", "writer", F.inline("lines"))
    held = lines.select(F.col("message_id").alias("parent_id"), F.inline("lines")).select("parent_id", "level", "passage")
    votes = asked.withColumn("parent_id", F.col("writer.message_id")).join(held, ["parent_id", "level", "passage"]).groupBy("message_id", "writer").agg(
        F.sum(F.when(F.col("level") == 0, F.col("weight")).otherwise(0.0)).alias("near"),
        F.sum(F.when(F.col("level") > 0, F.col("weight")).otherwise(0.0)).alias("far"))
    best = F.max(F.struct(F.round("near", 6), F.round("far", 6), F.col("writer.sent"), F.col("writer.message_id").alias("parent_id")))
    only = writers.filter(F.size("writers") == 1).select("message_id", F.col("writers")[0]["message_id"].alias("parent_id"))
    return only.unionByName(votes.groupBy("message_id").agg(best["parent_id"].alias("parent_id")))


def conversations(messages: DataFrame) -> DataFrame:
    """One row per message (``message_id`` long, ``sent`` in any order type,
    ``text``): ``conversation_id`` (its first message), ``position`` from 0 in
    reply order, ``depth``, ``message_id``, ``parent_id`` and ``text`` without
    quoted lines.

    Messages that quote nothing known begin a conversation; null texts are
    empty messages.  Identifiers must be unique: of repeated ones the first
    sent row counts, and rows without one are left out.  Answers follow the
    message they reply to, level by level and in the order they were sent.
    """
    clean = messages.filter("message_id IS NOT NULL").groupBy("message_id").agg(F.min(F.struct("sent", F.coalesce("text", F.lit("")).alias("text"))).alias("m"))
    clean = stored(clean.select("message_id", "m.sent", "m.text"), "messages")
    links = link_quotes(clean)
    # Each round doubles how far up a message sees; ``top`` is the root once no message moves.
    tops = clean.select("message_id").join(links, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("int").alias("depth"))
    tops = stored(tops, "tops")
    while True:
        above = tops.filter("depth > 0").select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = stored(tops.join(above, "top", "left").select(
            "message_id", "parent_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved")), "tops")
        tops = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    own = F.trim(F.array_join(F.filter(F.split("text", r"\r?\n"), lambda line: ~line.rlike(_MARK)), "\n"), F.lit(" \n\t"))
    order = Window.partitionBy("top").orderBy("depth", "sent", "message_id")
    return tops.join(clean, "message_id").select(
        F.col("top").alias("conversation_id"), (F.row_number().over(order) - 1).alias("position"), "depth", "message_id", "parent_id", own.alias("text"))
