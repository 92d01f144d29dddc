"""Question/answer postings: validation and the question and answer sides.

A posting is a question (type 1, no parent) or an answer (type 2, with the
question's id as parent).  Rows equal in ``id`` are copies of one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTING_SCHEMA = T.StructType([
    T.StructField("posting_type", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("accepted_answer", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("tags", T.StringType()),
])

COLUMNS = [f.name for f in POSTING_SCHEMA.fields]


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless, unquoted CSV of 5 or 6 fields; empty fields are missing.
    PERMISSIVE mode, because a five-field row lacks the optional tags."""
    return spark.read.schema(POSTING_SCHEMA).option("quote", "").option("mode", "PERMISSIVE").csv(path)


def problem(p: DataFrame) -> Column:
    """Why a row breaks the posting rules; null for a valid row."""
    t, parent = F.col("posting_type"), F.col("parent_id")
    return (F.when(~t.isin(1, 2) | t.isNull(), F.lit("unknown posting type"))
            .when((t == 1) & parent.isNotNull(), F.lit("question with a parent"))
            .when((t == 2) & parent.isNull(), F.lit("answer without a parent")))


def distinct_postings(raw: DataFrame) -> DataFrame:
    """One row per id.  Rows equal in id are copies, so whole rows are compared:
    filters on any column then reach the scan."""
    return raw.select(*COLUMNS).distinct()


def valid_postings(raw: DataFrame) -> DataFrame:
    d = distinct_postings(raw)
    return d.filter(problem(d).isNull())


def rejected_postings(raw: DataFrame) -> DataFrame:
    d = distinct_postings(raw)
    return d.withColumn("reason", problem(d)).filter(F.col("reason").isNotNull())


def questions(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("posting_type") == 1)


def answers(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("posting_type") == 2)
