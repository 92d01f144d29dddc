"""Importance resampling towards a target corpus.

Words are hashed into buckets.  A bucket's gain is the logarithm of how much
more often the target corpus uses it than the documents do, and a document
weighs the mean gain of its words.  Adding Gumbel noise to the weights and
taking the highest scores draws documents without replacement, in proportion
to their importance.

The gains are one array, so scoring is a lookup per word.  The cut-off is found
by counting: each job counts the stored scores at several thresholds and keeps
the interval that holds the cut-off, so the whole table is never sorted.  Only
the drawn rows are, by range partitions, for their ranks.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import with_positions
from .storage import stored, table

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
THRESHOLDS = 16


def words(text: Column) -> Column:
    """Runs of ASCII digits, letters (lower-cased) and characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def buckets(found: Column, longest: int, n: int) -> Column:
    """The bucket of every run of 1 to ``longest`` consecutive words."""
    def runs(k: int) -> Column:
        starts = F.slice(found, 1, F.greatest(F.size(found) - k + 1, F.lit(0)))
        return F.transform(starts, lambda _, i: F.array_join(F.slice(found, i + 1, k), " "))

    return F.transform(F.concat(found, *[runs(k) for k in range(2, longest + 1)]), lambda f: (F.crc32(f.cast("binary")) % n).cast("int"))


def _counts(features: DataFrame, n: int) -> list[int]:
    """Features in each bucket: at most ``n`` rows reach the driver."""
    got = dict(features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect())
    return [got.get(i, 0) for i in range(n)]


def gains(own: list[int], target: list[int]) -> list[int]:
    """Thousandfold log ratios of the smoothed shares, rounded down."""
    n, s_all, t_all = len(own), sum(own), sum(target)
    return [math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in zip(own, target)]


def nth_smallest(rows: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The value at place ``n`` (from 1) among the whole numbers of ``column``,
    and how many rows are below it."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        step = -(-(high - low + 1) // THRESHOLDS)
        cuts = list(range(low + step - 1, high, step))
        counts = rows.agg(*[F.count(F.when(F.col(column) <= c, 1)) for c in cuts]).first()
        short = [i for i, c in enumerate(counts) if c < n]
        if short:
            below = counts[short[-1]]
            low = cuts[short[-1]] + 1
        if len(short) < len(cuts):
            high = cuts[len(short)]
    return low, below


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST, n_buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, in
    proportion to how much their words are those of ``target`` (column ``text``).

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from
    1, null when not drawn) for every row of ``docs``.  Null and empty texts
    weigh 0 and are not drawn.  Ties go to the smaller ``doc_id``; rows that
    repeat one are ranked in any order.  Rows without ``doc_id`` are not drawn.
    """
    found = words(F.col("text"))
    split = lambda df, *keep: df.select(*keep, found.alias("words")).select(
        *keep, F.size("words").alias("n_words"), buckets(F.col("words"), longest, n_buckets).alias("buckets"))
    own = stored(split(docs, "doc_id"), "features")
    gain = gains(_counts(own, n_buckets), _counts(split(target), n_buckets))
    # A constant that Spark evaluates once, not ten thousand literals.
    lookup = F.split(F.lit(",".join(map(str, gain))), ",").cast("array<long>")
    total, n = F.aggregate("buckets", F.lit(0).cast("long"), lambda a, b: a + F.get(lookup, b)), F.size("buckets").cast("long")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    scored = stored(
        own.select("doc_id", "n_words", n.alias("n_features"), total.alias("total"), noise.alias("h"))
        # The remainder is taken off first, so that the division is exact and rounds down.
        .withColumn("weight", F.when(F.col("n_features") == 0, F.lit(0).cast("long"))
                    .otherwise(F.expr("(total - pmod(total, greatest(n_features, 1L))) div greatest(n_features, 1L)")))
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log((F.col("h") + 0.5) / 4294967296.0))))
        .select("doc_id", "n_features", "weight", "score", ((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()).alias("able")), "scores")
    able = scored.filter("able").select((-F.col("score")).alias("place"), "doc_id")
    take = percent * able.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not take:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    place, above = nth_smallest(able, "place", take)
    last, _ = nth_smallest(able.filter(F.col("place") == place), "doc_id", take - above)
    drawn = F.col("able") & ((F.col("score") > -place) | ((F.col("score") == -place) & (F.col("doc_id") <= last)))
    ranked = with_positions(scored.filter(drawn).select(*columns), [F.desc("score"), "doc_id"], name="at")
    rank = F.when(F.col("at") < take, F.col("at") + 1).alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.filter(~drawn | ~F.col("able")).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of ``documents``, drawn towards the texts of ``benchmark``."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
