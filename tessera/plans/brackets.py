"""Round brackets over a text that is too long for one task.

A piece of text comes down to two numbers: closing brackets without a partner in
it, and opening ones.  Pieces are summed up within range partitions, and only
two numbers per partition are put in order on the driver, so it doesn't matter
where the text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import bracket_scan
from ..operators.joins import join_small
from ..session import checkpoint_dir
from ..sources.tables import read_table


def _places(text: str, closing: int, opening: int) -> list[tuple[int, str]]:
    """The last ``closing`` of the closing brackets without a partner in
    ``text``, and the first ``opening`` of the opening ones."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    at = np.flatnonzero((codes == ord("(")) | (codes == ord(")")))
    steps = np.where(codes[at] == ord("("), 1, -1)
    depth = np.cumsum(steps)
    # A new low from the left is a lone closing bracket, and from the right a lone opening one.
    low = np.minimum.accumulate(np.concatenate([[0], depth]))
    lone = at[depth < low[:-1]]
    from_right = np.cumsum(-steps[::-1])
    low = np.minimum.accumulate(np.concatenate([[0], from_right]))
    lone_open = at[::-1][from_right < low[:-1]][::-1]
    return [(int(i), ")") for i in lone[len(lone) - closing:]] + [(int(i), "(") for i in lone_open[:opening]]


def lone_brackets(pieces: DataFrame, order: list[str]) -> DataFrame:
    """``*order, position, bracket`` of every round bracket without a partner in
    the text that ``pieces`` (column ``text``) make up in ``order``, which has no
    ties.  Positions count code points from 0 within a piece; null texts are
    empty."""
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    # Only pieces with brackets left over are sorted, and without their text.
    left_over = pieces.filter(F.col("text").rlike("[()]")).select(*order, bracket_scan(text).alias("s")).select(
        *order, (-F.col("s.low")).cast("long").alias("__closing"), (F.col("s.depth") - F.col("s.low")).cast("long").alias("__opening")).filter("__closing + __opening > 0")
    part = Window.partitionBy("__part")
    before = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = part.orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda a, b, w: F.coalesce(F.sum(F.col(a) - F.col(b)).over(w), F.lit(0).cast("long"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = left_over.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    # Open brackets at the start of a piece, counted from the start of its part, and the lowest count after any earlier piece;
    # the same from the end backwards.
    placed = placed.withColumn("__depth", total("__opening", "__closing", before)).withColumn("__rise", total("__closing", "__opening", after))
    placed = (placed.withColumn("__low", F.min(F.col("__depth") - F.col("__closing")).over(before))
              .withColumn("__low_after", F.min(F.col("__rise") - F.col("__opening")).over(after)))
    parts = placed.groupBy("__part").agg(F.sum(F.col("__opening") - F.col("__closing")).alias("__depth"), F.min(F.col("__depth") - F.col("__closing")).alias("__low"),
                                       F.min(F.col("__rise") - F.col("__opening")).alias("__low_after")).orderBy("__part").collect()

    def carried(rows: list[tuple[int, int, int]]) -> dict[int, tuple[int, int]]:
        """Per part: brackets open where it starts, and the lowest count so far."""
        states = accumulate(rows, lambda s, r: (s[0] + r[1], min(s[1], s[0] + r[2])), initial=(0, 0))
        return dict(zip([r[0] for r in rows], states))

    starts, ends = carried([(r["__part"], r["__depth"], r["__low"]) for r in parts]), carried([(r["__part"], -r["__depth"], r["__low_after"]) for r in reversed(parts)])
    # One row for each part.
    edges = spark.createDataFrame([(p, *starts[p], *ends[p]) for p in starts], "__part int, __start long, __start_low long, __end long, __end_low long")
    unmatched = lambda lowest, own, count, depth, edge: F.greatest(F.lit(0), F.least(lowest, F.coalesce(edge + own, lowest)) - (edge + depth - count))
    c = F.col
    lone = join_small(placed, edges, ["__part"]).select(
        *order, unmatched(c("__start_low"), c("__low"), c("__closing"), c("__depth"), c("__start")).cast("int").alias("__closing"),
        unmatched(c("__end_low"), c("__low_after"), c("__opening"), c("__rise"), c("__end")).cast("int").alias("__opening")).filter("__closing + __opening > 0")

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(i, *place) for i, r in enumerate(zip(rows["text"], rows["__closing"], rows["__opening"])) for place in _places(*r)]
            at, position, bracket = zip(*found) if found else ((), (), ())
            yield rows[order].iloc[list(at)].assign(position=np.array(position, dtype=np.int32), bracket=list(bracket))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.select(*order).dtypes) + ", position int, bracket string"
    return join_small(pieces.select(*order, "text"), lone, order).mapInPandas(locate, schema)


def unmatched_brackets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brackets without a partner in the whole article dump, read as one text."""
    return lone_brackets(read_table(spark, tables_dir, "articles").select("doc_id", F.col("line").alias("text")), ["doc_id"])
