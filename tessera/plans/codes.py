"""Per-feed symbol statistics and prefix (Huffman) codes.

The corpus-sized work, counting characters per feed, is an ``explode``
followed by a partial aggregation, so each task ships at most one row per
(feed, symbol).  Fitting a code only ever sees one feed's alphabet, so the
grouped pandas step handles small groups whatever the corpus size.  Scoring
messages needs no shuffle of characters: each feed's code lengths travel as
one map per feed, joined to the messages by feed.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import code_point_length, code_points
from ..operators.joins import join_small
from ..sources.messages import one_per_delivery
from ..sources.tables import read_table

CODE_SCHEMA = "feed string, symbol string, weight bigint, code string"


def symbol_weights(texts: DataFrame, group: str = "feed", text: str = "text") -> DataFrame:
    """``group, symbol, n``: occurrences of each code point per group."""
    chars = texts.select(group, F.explode(code_points(F.col(text))).alias("symbol"))
    return chars.groupBy(group, "symbol").agg(F.count("*").alias("n"))


def huffman_codes(weights: dict[str, int]) -> dict[str, str]:
    """Optimal prefix code for symbol weights.

    The two trees smallest by (weight, smallest symbol in the tree) are
    joined repeatedly, the first one taken as the 0 branch.  That tie rule
    makes the code unique.  A single symbol gets the code ``0``."""
    if not weights:
        return {}
    if len(weights) == 1:
        return {next(iter(weights)): "0"}
    codes = {s: "" for s in weights}
    heap = [(w, s, [s]) for s, w in weights.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        w0, m0, members0 = heapq.heappop(heap)
        w1, m1, members1 = heapq.heappop(heap)
        for s in members0:
            codes[s] = "0" + codes[s]
        for s in members1:
            codes[s] = "1" + codes[s]
        heapq.heappush(heap, (w0 + w1, min(m0, m1), members0 + members1))
    return codes


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    weights = dict(zip(pdf["symbol"], pdf["n"].astype("int64")))
    codes = huffman_codes(weights)
    feed = pdf["feed"].iloc[0]
    return pd.DataFrame({
        "feed": [feed] * len(codes),
        "symbol": list(codes),
        "weight": [weights[s] for s in codes],
        "code": list(codes.values()),
    })


def fit_prefix_codes(weights: DataFrame) -> DataFrame:
    """One code table per feed from ``feed, symbol, n`` rows."""
    return weights.groupBy("feed").applyInPandas(_fit_group, CODE_SCHEMA)


def symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character counts per feed over messages, one row per delivery."""
    msgs = one_per_delivery(read_table(spark, tables_dir, "messages").select("seq", "feed", "text"))
    return symbol_weights(msgs)


def prefix_code_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Huffman code per feed fitted on that feed's character counts."""
    return fit_prefix_codes(symbol_counts(spark, tables_dir))


def coded_size(messages: DataFrame, codes: DataFrame) -> DataFrame:
    """Bits of each message under its feed's code, and bits per character."""
    lengths = codes.groupBy("feed").agg(
        F.map_from_entries(F.collect_list(F.struct("symbol", F.length("code").cast("long")))).alias("code_len")
    )
    joined = join_small(messages, lengths, ["feed"], how="left")
    bits = F.aggregate(
        F.transform(code_points(F.col("text")), lambda c: F.element_at(F.col("code_len"), c)),
        F.lit(0).cast("long"),
        lambda acc, n: acc + n,
    )
    return joined.select(
        "seq", "feed", code_point_length(F.col("text")).cast("int").alias("symbols"), bits.alias("bits")
    ).withColumn(
        "bits_per_symbol", F.when(F.col("symbols") > 0, F.col("bits") / F.col("symbols"))
    )


def coded_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every message by its coded size under its feed's prefix code."""
    msgs = one_per_delivery(read_table(spark, tables_dir, "messages").select("seq", "feed", "text"))
    codes = fit_prefix_codes(symbol_weights(msgs))
    return coded_size(msgs, codes)


# Reference SQL (DuckDB) over the raw ``messages`` table.
SYMBOL_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT seq, feed, text FROM messages),
c AS (SELECT feed, unnest(string_split(text, '')) AS symbol FROM m WHERE length(text) > 0)
SELECT feed, symbol, count(*) AS n FROM c GROUP BY feed, symbol
"""
