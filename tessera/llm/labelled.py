"""Labelled documents for classifiers: a bounded, repeatable sample and the held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for testing."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS)) == HELD_OUT_FOLD, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Rows (``doc_id``, ``label`` 0 or 1, ``text``) of at most ``most``
    labelled documents outside the held-out fold.

    The choice depends on a hash of ``doc_id`` alone.  Null and other labels
    are left out; of repeated labels the largest counts."""
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # At most ``most`` rows of two numbers, so the copy sent to the executors is bounded.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
