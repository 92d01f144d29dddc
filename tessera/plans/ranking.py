"""Term ranking over the article dump.

The dump is parsed once into ``doc_id, title, text``; invalid lines go to a
quarantine table.  Terms are matched as whole tokens of the text split on
the single space character, case-sensitively, so ``Java,`` ``java`` and
``JavaScript`` do not match ``Java``.

Scale notes: each article is tokenized once and intersected with the term
array, so one scan serves every term.  Only ``(term, doc_id)`` pairs reach
the shuffle (never article bodies), and counting them is a partial
aggregation with at most one row per term per task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import bracket_scan, space_tokens
from ..session import run_folder
from ..sources.articles import invalid_lines, valid_articles
from ..sources.tables import read_table, write_parquet

# The 15 language names ranked by the job, in list order.
LANGUAGES = [
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
]


def _check_terms(terms: list[str]) -> list[str]:
    if any(t == "" for t in terms):
        raise ValueError("the empty string is not a term")
    return list(terms)


def parse_article_dump(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every line of the dump; write the parsed articles and a
    quarantine of invalid lines (``doc_id, line``); return the parsed table."""
    run = run_folder(spark, "parse_article_dump", out_dir)
    raw = read_table(spark, tables_dir, "articles").select("doc_id", "line")
    write_parquet(invalid_lines(raw), os.path.join(run, "quarantine"))
    return write_parquet(valid_articles(raw), os.path.join(run, "articles"))


def term_postings(articles: DataFrame, terms: list[str]) -> DataFrame:
    """Flat inverted index: one ``(term, doc_id)`` row per article mentioning
    the term, however often."""
    terms = _check_terms(terms)
    hits = F.array_intersect(space_tokens(F.col("text")), F.array(*[F.lit(t) for t in terms]))
    return articles.select(F.explode(hits).alias("term"), "doc_id")


def _ranked(counts: DataFrame) -> DataFrame:
    # One row per term: the global window sees at most len(terms) rows.
    order = Window.orderBy(F.desc("doc_count"), F.asc("term"))
    return counts.select("term", "doc_count", F.row_number().over(order).cast("int").alias("rank"))


def rank_terms(articles: DataFrame, terms: list[str]) -> DataFrame:
    """Every term with its article count, zero counts included, ranked by
    count descending, then term."""
    spark = articles.sparkSession
    terms = _check_terms(terms)
    counts = term_postings(articles, terms).groupBy("term").agg(F.count("*").alias("doc_count"))
    listed = spark.createDataFrame([(t,) for t in terms], "term string")
    full = F.broadcast(listed).join(counts, "term", "left").select(
        "term", F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count")
    )
    return _ranked(full)


def rank_terms_present(articles: DataFrame, terms: list[str]) -> DataFrame:
    """Terms with at least one article, ranked among themselves."""
    counts = term_postings(articles, terms).groupBy("term").agg(F.count("*").alias("doc_count"))
    return _ranked(counts)


def rank_languages(spark: SparkSession, tables_dir: str, terms: list[str] = LANGUAGES,
                   out_dir: str | None = None) -> DataFrame:
    """The term-ranking job: parse the dump (quarantining bad lines), count
    articles per language name, keep zero counts, rank, and store the table."""
    run = run_folder(spark, "rank_languages", out_dir)
    raw = read_table(spark, tables_dir, "articles").select("doc_id", "line")
    write_parquet(invalid_lines(raw), os.path.join(run, "quarantine"))
    return write_parquet(rank_terms(valid_articles(raw), terms).coalesce(1), os.path.join(run, "ranked"))


def rank_languages_present(spark: SparkSession, tables_dir: str,
                           terms: list[str] = LANGUAGES) -> DataFrame:
    """Language names mentioned by at least one valid article, ranked."""
    articles = valid_articles(read_table(spark, tables_dir, "articles"))
    return rank_terms_present(articles, terms)


def articles_with_term(spark: SparkSession, tables_dir: str, term: str = "Scala") -> DataFrame:
    """Valid articles whose text has ``term`` as a whole space-separated token."""
    _check_terms([term])
    articles = valid_articles(read_table(spark, tables_dir, "articles"))
    return articles.filter(F.array_contains(space_tokens(F.col("text")), term)).select("doc_id", "title")


def language_inverted_index(spark: SparkSession, tables_dir: str, terms: list[str] = LANGUAGES,
                            out_dir: str | None = None) -> DataFrame:
    """Flat postings from each language name to the articles mentioning it,
    stored partitioned by term."""
    run = run_folder(spark, "language_inverted_index", out_dir)
    articles = valid_articles(read_table(spark, tables_dir, "articles"))
    postings = term_postings(articles, terms).hint("rebalance", "term")
    return write_parquet(postings, os.path.join(run, "index"), partition_by=["term"])


def rank_terms_from_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language names ranked by their postings in a stored inverted index; the
    ranking itself reads no article."""
    index = language_inverted_index(spark, tables_dir)
    return _ranked(index.groupBy("term").agg(F.count("*").alias("doc_count")))


def bracket_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the round brackets of each valid article nest properly, with
    the final and the lowest depth."""
    articles = valid_articles(read_table(spark, tables_dir, "articles"))
    scan = bracket_scan(F.col("text"))
    return articles.select("doc_id", scan.alias("s")).select(
        "doc_id",
        ((F.col("s.low") >= 0) & (F.col("s.depth") == 0)).alias("balanced"),
        F.col("s.depth").cast("int").alias("final_depth"),
        F.col("s.low").cast("int").alias("min_depth"),
    )


# Reference SQL (DuckDB) for the results above, over the raw ``articles`` table.
VALID_ARTICLES_SQL = """
WITH p AS (
  SELECT doc_id, line,
         CASE WHEN strpos(substr(line, 15), '</title><text>') > 0
              THEN strpos(substr(line, 15), '</title><text>') + 14 ELSE 0 END AS pos
  FROM articles
)
SELECT doc_id, substr(line, 15, pos - 15) AS title,
       substr(line, pos + 14, length(line) - 16 - (pos + 14) + 1) AS text
FROM p
WHERE starts_with(line, '<page> <title>') AND suffix(line, '</text>  </page>')
  AND pos > 0 AND pos <= length(line) - 29
"""

_TERMS_SQL = "SELECT unnest([" + ", ".join(f"'{t}'" for t in LANGUAGES) + "]) AS term"

RANK_LANGUAGES_SQL = f"""
WITH v AS ({VALID_ARTICLES_SQL}),
terms AS ({_TERMS_SQL}),
c AS (
  SELECT t.term, count(v.doc_id) AS doc_count
  FROM terms t LEFT JOIN v ON list_contains(string_split(v.text, ' '), t.term)
  GROUP BY t.term
)
SELECT term, CAST(doc_count AS BIGINT) AS doc_count,
       CAST(row_number() OVER (ORDER BY doc_count DESC, term) AS INTEGER) AS rank
FROM c
"""

RANK_LANGUAGES_PRESENT_SQL = f"""
WITH r AS ({RANK_LANGUAGES_SQL})
SELECT term, doc_count, CAST(row_number() OVER (ORDER BY doc_count DESC, term) AS INTEGER) AS rank
FROM r WHERE doc_count > 0
"""

ARTICLES_WITH_TERM_SQL = f"""
WITH v AS ({VALID_ARTICLES_SQL})
SELECT doc_id, title FROM v WHERE list_contains(string_split(text, ' '), 'Scala')
"""

LANGUAGE_INVERTED_INDEX_SQL = f"""
WITH v AS ({VALID_ARTICLES_SQL}), terms AS ({_TERMS_SQL})
SELECT t.term, v.doc_id FROM v JOIN terms t ON list_contains(string_split(v.text, ' '), t.term)
"""

PARSE_ARTICLE_DUMP_SQL = VALID_ARTICLES_SQL
