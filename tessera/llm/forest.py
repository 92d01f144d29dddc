"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

Each tree gives every vector a string of bits, one per random plane that halves
a sample, and keeps the vectors sorted by it; the vectors that share a prefix
are a range of this order.  A query starts at its longest prefix and ascends in
all trees together until the ranges hold enough candidates.  The order is cut
into buckets of the longest prefix, so a shorter prefix is a run of buckets and
only queries are copied, never vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored, table

TREES = 8
REACH = 1.2
SAMPLE = 20_000
BLOCK = 20_000


class Forest:
    """Planes of all trees, and the share of rows behind each prefix."""

    def __init__(self, sample: np.ndarray, longest: float, trees: int, reach: float, seed: int = 3) -> None:
        self.longest, self.trees, self.reach = longest, trees, reach
        self.depth = max(1, math.floor(math.log2(max(2.0, trees / reach))) + 2)
        width = sample.shape[1]
        self.planes = np.random.default_rng(seed).normal(size=(trees * self.depth, width + 1))
        self.middle = np.median(self._lifted(sample, False) @ self.planes.T, axis=0)
        keys = self.keys(sample, False)
        self.shares = [np.stack([np.bincount(k, minlength=1 << self.depth) for k in keys.T]) / len(sample)]
        while self.shares[0].shape[1] > 1:
            s = self.shares[0]
            self.shares.insert(0, s[:, ::2] + s[:, 1::2])

    def _lifted(self, x: np.ndarray, queries: bool) -> np.ndarray:
        """One more dimension makes all vectors equally long, so that the
        largest inner product is the smallest angle."""
        size = np.linalg.norm(x, axis=1, keepdims=True)
        if queries:
            return np.hstack([x * (self.longest / size), np.zeros_like(size)])
        return np.hstack([x, np.sqrt(np.maximum(self.longest ** 2 - size ** 2, 0))])

    def keys(self, x: np.ndarray, queries: bool) -> np.ndarray:
        """The bit strings as numbers: a row per vector, a column per tree."""
        bits = (self._lifted(x, queries) @ self.planes.T > self.middle).reshape(len(x), self.trees, self.depth)
        return bits @ (1 << np.arange(self.depth)[::-1])

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Length of the longest prefix behind which the trees together hold ``reach`` times all rows."""
        found = np.zeros(len(keys), dtype=int)
        for level in range(1, self.depth + 1):
            held = self.shares[level][np.arange(self.trees), keys >> (self.depth - level)].sum(axis=1)
            found[held >= self.reach] = level
        return found


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = TREES, reach: float = REACH,
            sample: int = SAMPLE, block: int = BLOCK) -> DataFrame:
    """The ``k`` found rows of ``vectors`` with the largest inner product for
    each row of ``queries`` (both ``vec_id``, ``embedding``): ``query_id``,
    ``rank``, ``vec_id``, ``score``.  Ties go to the smaller ``vec_id``.

    A row is no neighbour of a query with its own ``vec_id``.  Vectors that are
    null, zero, of another length than most, or hold null or non-finite
    components take no part.  Rows that repeat an identifier and its vector
    count once.  ``reach`` trades time for recall: how often the ranges of a
    query may hold all rows.  Planes are fitted to ``sample`` rows at most.
    """
    v = F.col("embedding")
    usable = v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    clean = lambda df: df.filter(F.col("vec_id").isNotNull() & usable).select("vec_id", v.cast("array<double>").alias("embedding")).distinct()
    rows = clean(vectors)
    width = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark, result = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    if width is None:
        return spark.createDataFrame([], result)
    rows, asked = rows.filter(F.size(v) == width.n), clean(queries).filter(F.size(v) == width.n)
    # Of equal vectors only the smallest identifiers can be among the nearest.
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = stored(rows.withColumn("copy", first).filter(F.col("copy") <= k + 1).drop("copy"), "vectors")
    longest, count = rows.agg(F.max(F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))), F.count("*")).first()
    # Every task sends its first ``sample`` rows to be compared, so identifiers are chosen first and only then are vectors fetched.
    chosen = rows.select("vec_id").distinct().orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
    fitted = rows.join(F.broadcast(chosen), "vec_id").groupBy("vec_id").agg(F.min("embedding").alias("embedding")).toArrow()
    forest = Forest(_vectors(fitted["embedding"]), longest, trees, reach)
    blocks = math.ceil(count / (block << max(0, forest.depth - 1)))

    def buckets(batches):
        for batch in batches:
            keys = forest.keys(_vectors(pa.chunked_array([batch["embedding"]])), False)
            at = np.repeat(np.arange(len(batch)), trees)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.tile(np.arange(trees), len(batch)), pa.int32()), pa.array(keys.ravel(), pa.int32()),
                pa.array(batch["vec_id"].to_numpy()[at] % blocks, pa.int32()), batch["vec_id"].take(at), batch["embedding"].take(at),
            ], ["tree", "bucket", "part", "vec_id", "embedding"])

    def asks(batches):
        for batch in batches:
            keys = forest.keys(_vectors(pa.chunked_array([batch["embedding"]])), True)
            spans = 1 << (forest.depth - forest.levels(keys))
            out = [(tree, bucket, part, i) for i, span in enumerate(spans.tolist()) for tree in range(trees)
                   for bucket in range(int(keys[i, tree]) // span * span, int(keys[i, tree]) // span * span + span) for part in range(blocks)]
            tree, bucket, part, at = np.array(out, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([pa.array(tree, pa.int32()), pa.array(bucket, pa.int32()), pa.array(part, pa.int32()),
                                              batch["vec_id"].take(at), batch["embedding"].take(at)], ["tree", "bucket", "part", "vec_id", "embedding"])

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            ids, x, query_ids, q = held["vec_id"].to_numpy(), _vectors(held["embedding"]), asked["vec_id"].to_numpy(), _vectors(asked["embedding"])
            for at in range(0, len(q), 256):
                scores = q[at: at + 256] @ x.T
                scores[query_ids[at: at + 256, None] == ids] = -np.inf
                level = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                for i, (row, least) in enumerate(zip(scores, level)):
                    near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
                    # Summed anew in one fixed order, so that equal vectors score the same everywhere.
                    exact = (x[near] * q[at + i]).sum(axis=1)
                    top = np.lexsort((ids[near], -exact))[:k]
                    found.append((np.full(len(top), query_ids[at + i]), ids[near][top], exact[top]))
        a, b, c = (np.concatenate([f[n] for f in found]) if found else np.zeros(0) for n in range(3))
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})

    place = "tree int, bucket int, part int, vec_id long, embedding array<double>"
    keys = ["tree", "bucket", "part"]
    met = asked.mapInArrow(asks, place).groupBy(*keys).cogroup(rows.mapInArrow(buckets, place).groupBy(*keys)).applyInArrow(
        best, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).cast("int")
    return met.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth identifier."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
