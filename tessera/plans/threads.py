"""Question/answer threads: pairs, best scores, vectors and samples.

Scale notes: answers are aggregated by parent before they meet the
questions (best score, answer lists, score extremes), so the join sees at
most one row per question from the answer side.  Samples avoid global
sorts: the uniform sample is a top-k by a seeded hash (each task keeps k
rows), and the per-language sample keeps k per group before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources import postings as P
from ..sources.tables import read_table, write_parquet

# Language names indexed 0 to 14; a question's tags must equal one exactly.
LANGUAGES = [
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
]
# Distance between the x coordinates of neighbouring languages.
LANGUAGE_SPREAD = 50000


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.valid_postings(read_table(spark, tables_dir, "postings"))


def load_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated rows, quarantine rows breaking the type and parent
    rules (with a reason) and store the valid postings."""
    run = run_folder(spark, "load_postings", out_dir)
    raw = read_table(spark, tables_dir, "postings")
    write_parquet(P.rejected_postings(raw), os.path.join(run, "quarantine"))
    return write_parquet(P.valid_postings(raw), os.path.join(run, "postings"))


def pairs(valid_rows: DataFrame) -> DataFrame:
    q = P.questions(valid_rows).select(F.col("id").alias("question_id"), "tags")
    a = P.answers(valid_rows).select(F.col("id").alias("answer_id"), F.col("parent_id").alias("question_id"),
                                     F.col("score").alias("answer_score"))
    return q.join(a, "question_id").select("question_id", "answer_id", "tags", "answer_score")


def question_answer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid question paired with each of its valid answers."""
    return pairs(valid(spark, tables_dir))


def high_scores(valid_rows: DataFrame, floor: int = 0) -> DataFrame:
    """Best answer score per answered question, never below ``floor``."""
    best = (P.answers(valid_rows).groupBy(F.col("parent_id").alias("question_id"))
            .agg(F.max("score").alias("best")))
    q = P.questions(valid_rows).select(F.col("id").alias("question_id"), "tags")
    return q.join(best, "question_id").select(
        "question_id", "tags", F.greatest(F.col("best"), F.lit(floor)).cast("int").alias("high_score")
    )


def question_high_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_scores(valid(spark, tables_dir))


def question_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answered question with its answers sorted by answer id."""
    v = valid(spark, tables_dir)
    lists = (P.answers(v).groupBy(F.col("parent_id").alias("question_id"))
             .agg(F.sort_array(F.collect_list(F.struct(F.col("id").alias("answer_id"), "score"))).alias("answers")))
    q = P.questions(v).select(F.col("id").alias("question_id"), "tags")
    return q.join(lists, "question_id").select(
        "question_id", "tags", F.size("answers").cast("int").alias("n_answers"), "answers"
    )


def vectors(scored: DataFrame, languages: list[str] = LANGUAGES, spread: int = LANGUAGE_SPREAD) -> DataFrame:
    """``question_id, lang_index, x, y`` for questions tagged with a listed
    language; other tags give no row."""
    idx = F.array_position(F.array(*[F.lit(l) for l in languages]), F.col("tags")) - 1
    return scored.select("question_id", idx.cast("int").alias("lang_index"), "high_score").filter(
        F.col("lang_index") >= 0
    ).select(
        "question_id", "lang_index", (F.col("lang_index") * spread).cast("int").alias("x"),
        F.col("high_score").alias("y"),
    )


def posting_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors(question_high_scores(spark, tables_dir))


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid questions that no valid answer points to."""
    v = valid(spark, tables_dir)
    a = P.answers(v).select(F.col("parent_id").alias("id"))
    return P.questions(v).join(a, "id", "left_anti").select(
        F.col("id").alias("question_id"), "tags", "score"
    )


def accepted_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid answers named as accepted by some valid question."""
    v = valid(spark, tables_dir)
    named = P.questions(v).select(F.col("accepted_answer").alias("id")).filter(F.col("id").isNotNull())
    return P.answers(v).join(named, "id", "left_semi").select(
        F.col("id").alias("answer_id"), "parent_id", "score"
    )


def score_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question tag: questions, answers, and the sum, max and min of the
    answer scores (null tags form their own group)."""
    v = valid(spark, tables_dir)
    per_q = (P.answers(v).groupBy(F.col("parent_id").alias("id"))
             .agg(F.count("*").alias("n"), F.sum("score").alias("s"), F.max("score").alias("hi"),
                  F.min("score").alias("lo")))
    q = P.questions(v).select("id", "tags").join(per_q, "id", "left")
    return q.groupBy("tags").agg(
        F.count("*").alias("n_questions"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_answers"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("total_score"),
        F.max("hi").cast("int").alias("max_score"),
        F.min("lo").cast("int").alias("min_score"),
    )


def _draw(key: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(key))


def sample_uniform(df: DataFrame, k: int, seed: int, key: str) -> DataFrame:
    """Exactly min(k, n) rows without replacement; each row's rank is a
    seeded hash of its key, so the draw ignores partitioning and order."""
    return df.orderBy(_draw(key, seed), F.col(key)).limit(k)


def sample_stratified(df: DataFrame, per_group: int, group: str, seed: int, key: str,
                      groups: list | None = None) -> DataFrame:
    """Exactly ``per_group`` rows from each group; fails when a group has
    fewer.  ``groups`` lists groups that must be present."""
    counts = dict(df.groupBy(group).count().collect())
    short = {g: counts.get(g, 0) for g in (groups if groups is not None else counts) if counts.get(g, 0) < per_group}
    if short:
        raise ValueError(f"groups with fewer than {per_group} rows: {short}")
    w = Window.partitionBy(group).orderBy(_draw(key, seed), F.col(key))
    return df.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") <= per_group).drop("__n")


def posting_vectors_spread(spark: SparkSession, tables_dir: str, least: int = 500) -> DataFrame:
    """One row that tells how far apart neighbouring languages lie in the
    posting vectors.  From ``least`` on, clusters stay within a language, and
    starting points should be sampled per language (``stratified``)."""
    lang, x = F.col("lang_index"), F.col("x")
    apart = F.when(F.max(lang) > F.min(lang), F.expr("(max(x) - min(x)) DIV (max(lang_index) - min(lang_index))"))
    return posting_vectors(spark, tables_dir).agg(
        F.count(x).alias("vectors"), F.count_distinct(lang).cast("int").alias("languages"), apart.cast("int").alias("spread"),
    ).withColumn("sampling", F.when(F.col("spread") < least, "uniform").when(F.col("spread") >= least, "stratified"))


def sample_vectors_uniform(spark: SparkSession, tables_dir: str, k: int = 45, seed: int = 42) -> DataFrame:
    return sample_uniform(posting_vectors(spark, tables_dir), k, seed, "question_id")


def sample_vectors_stratified(spark: SparkSession, tables_dir: str, k: int = 45, seed: int = 42) -> DataFrame:
    """Three vectors per language (k / 15), reproducible from the seed."""
    if k % len(LANGUAGES):
        raise ValueError("k must be a multiple of the number of languages")
    return sample_stratified(posting_vectors(spark, tables_dir), k // len(LANGUAGES), "lang_index", seed,
                             "question_id", groups=list(range(len(LANGUAGES))))


# Reference SQL (DuckDB) over the raw ``postings`` table.
VALID_POSTINGS_SQL = """
SELECT DISTINCT posting_type, id, accepted_answer, parent_id, score, tags FROM postings
WHERE (posting_type = 1 AND parent_id IS NULL) OR (posting_type = 2 AND parent_id IS NOT NULL)
"""
LOAD_POSTINGS_SQL = VALID_POSTINGS_SQL
QUESTION_ANSWER_PAIRS_SQL = f"""
WITH v AS ({VALID_POSTINGS_SQL})
SELECT q.id AS question_id, a.id AS answer_id, q.tags, a.score AS answer_score
FROM v q JOIN v a ON a.parent_id = q.id WHERE q.posting_type = 1 AND a.posting_type = 2
"""
QUESTION_HIGH_SCORES_SQL = f"""
SELECT question_id, tags, CAST(greatest(max(answer_score), 0) AS INTEGER) AS high_score
FROM ({QUESTION_ANSWER_PAIRS_SQL}) p GROUP BY question_id, tags
"""
QUESTION_THREADS_SQL = f"""
SELECT question_id, tags, CAST(count(*) AS INTEGER) AS n_answers,
       list({{'answer_id': answer_id, 'score': answer_score}} ORDER BY answer_id) AS answers
FROM ({QUESTION_ANSWER_PAIRS_SQL}) p GROUP BY question_id, tags
"""
_LANG_LIST = "[" + ", ".join(f"'{l}'" for l in LANGUAGES) + "]"
POSTING_VECTORS_SQL = f"""
SELECT question_id, CAST(list_position({_LANG_LIST}, tags) - 1 AS INTEGER) AS lang_index,
       CAST((list_position({_LANG_LIST}, tags) - 1) * 50000 AS INTEGER) AS x, high_score AS y
FROM ({QUESTION_HIGH_SCORES_SQL}) h WHERE list_position({_LANG_LIST}, tags) IS NOT NULL
"""
UNANSWERED_QUESTIONS_SQL = f"""
WITH v AS ({VALID_POSTINGS_SQL})
SELECT id AS question_id, tags, score FROM v q WHERE posting_type = 1
AND NOT EXISTS (SELECT 1 FROM v a WHERE a.posting_type = 2 AND a.parent_id = q.id)
"""
ACCEPTED_ANSWERS_SQL = f"""
WITH v AS ({VALID_POSTINGS_SQL})
SELECT id AS answer_id, parent_id, score FROM v a WHERE posting_type = 2
AND EXISTS (SELECT 1 FROM v q WHERE q.posting_type = 1 AND q.accepted_answer = a.id)
"""
SCORE_EXTREMES_SQL = f"""
WITH v AS ({VALID_POSTINGS_SQL}),
q AS (SELECT id, tags FROM v WHERE posting_type = 1),
a AS (SELECT parent_id, score FROM v WHERE posting_type = 2)
SELECT q.tags, count(DISTINCT q.id) AS n_questions, count(a.score) AS n_answers,
       CAST(coalesce(sum(a.score), 0) AS BIGINT) AS total_score, max(a.score) AS max_score, min(a.score) AS min_score
FROM q LEFT JOIN a ON a.parent_id = q.id GROUP BY q.tags
"""
