"""A corpus pipeline: from raw documents to token digests in five stages.

Every stage takes the session, the documents that its predecessor kept and the
folder of the input tables.  All but the last return the columns of
``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import bpe, content_sort, jaccard, mixing, quality
from tessera.llm.storage import stored, table


def reject_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents with equal texts."""
    return content_sort.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of documents that share most five-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights; a document
    may come twice."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token count and digests of each document."""
    return bpe.digest_tokens(docs)


STAGES = [
    ("quality", reject_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
