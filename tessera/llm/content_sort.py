"""Exact duplicates by sorting whole texts.

Normalised texts are range-partitioned at sampled splitters and sorted, so
equal texts lie next to each other and one comparison with the neighbour above
tells whether a row starts a new run.  The splitters are drawn from a short
key (the first characters, a hash of the whole text and a slice of the
identifier), because sampling whole texts would fill the driver.  The slice
spreads the copies of one text over many partitions; the runs of the slices
are then merged by the text's SHA-256, one row per run.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored, table

SLICES = 256
PREFIX_CHARS = 24


def normalised(text: Column) -> Column:
    """Lower-case A to Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def mark_copies(docs: DataFrame, keep: str = "smallest", with_rows: bool = False,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (identifier of the
    row that stays for this text), ``group_size``, ``kept`` and
    ``text_sha256``.  ``with_rows`` adds the input row as struct ``row``.

    ``keep`` is ``smallest`` or ``largest``.  Null texts equal empty ones.  A
    null identifier stays only where all copies have none.  Of rows that
    repeat both text and identifier, one is kept.  An empty table gives an
    empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    largest = keep == "largest"
    text = normalised(F.col("body"))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("body"),
        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest")] if with_rows else []),
    )
    ranged = rows.select(
        "*", F.substring(text, 1, PREFIX_CHARS).alias("head"), F.xxhash64(text).alias("mark"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"),
    ).repartitionByRange("head", "mark", "slice")
    first_id = F.col("doc_id").desc_nulls_last() if largest else F.col("doc_id").asc_nulls_last()
    order = Window.partitionBy("head", "mark", "slice").orderBy("norm", first_id)
    sorted_rows = ranged.withColumn("norm", text).withColumn("above", F.lag("norm").over(order))
    starts = F.col("above").isNull() | (F.col("above") != F.col("norm"))
    row = []
    if with_rows:
        row = [F.struct(*[(F.col("body") if c == text_col else F.col(f"rest.`{c}`")).alias(c) for c in docs.columns]).alias("row")]
    runs = stored(
        sorted_rows.withColumn("starts", starts)
        .withColumn("run", F.last(F.when(F.col("starts"), F.struct("doc_id")), ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select("doc_id", F.col("run.doc_id").alias("run_id"), "starts", F.unhex(F.sha2("norm", 256)).alias("digest"), *row),
        "content-sort",
    )
    per_run = runs.groupBy("digest", "run_id").agg(F.count("*").alias("n"))
    best = F.max("run_id") if largest else F.min("run_id")
    per_text = per_run.groupBy("digest").agg(best.alias("keep_id"), F.sum("n").alias("group_size"))
    # Back to the runs first: a text's many copies then meet one row per run, not all one row.
    answers = per_run.join(per_text, "digest").select(
        F.col("digest").alias("d"), F.col("run_id").alias("r"), "keep_id", "group_size")
    return runs.join(answers, (F.col("digest") == F.col("d")) & F.col("run_id").eqNullSafe(F.col("r"))).select(
        "doc_id", "keep_id", "group_size",
        (F.col("starts") & F.col("run_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), *(["row"] if with_rows else []),
    )


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` without the rows whose text repeats that of a row that stays."""
    return mark_copies(docs, keep, with_rows=True).filter("kept").select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies in ``documents``, keeping the row with the largest identifier."""
    return mark_copies(table(spark, tables_dir, "documents"), keep="largest")


EXACT_COPIES_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY norm) AS keep_id, count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY norm) AS kept, sha256(norm) AS text_sha256
FROM d
"""
