import pytest
from pyspark.sql import functions as F

from tessera.plans import ranking

from .oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_rank_languages_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(ranking.rank_languages(spark, d), d, ranking.RANK_LANGUAGES_SQL)
    assert_same_rows(ranking.rank_languages_present(spark, d), d, ranking.RANK_LANGUAGES_PRESENT_SQL)


def test_parse_and_index_match_sql(spark, odd_dir):
    assert_same_rows(ranking.parse_article_dump(spark, odd_dir), odd_dir, ranking.PARSE_ARTICLE_DUMP_SQL)
    assert_same_rows(ranking.language_inverted_index(spark, odd_dir), odd_dir,
                     ranking.LANGUAGE_INVERTED_INDEX_SQL)
    assert_same_rows(ranking.rank_terms_from_index(spark, odd_dir), odd_dir, ranking.RANK_LANGUAGES_PRESENT_SQL)
    assert_same_rows(ranking.articles_with_term(spark, odd_dir), odd_dir, ranking.ARTICLES_WITH_TERM_SQL)


def test_rank_terms_hand_case(spark):
    arts = spark.createDataFrame(
        [(1, "t", "Go Go"), (2, "t", "Go, Rust"), (3, "t", "Golang")], "doc_id long, title string, text string"
    )
    full = {r.term: (r.doc_count, r.rank) for r in ranking.rank_terms(arts, ["Go", "Rust", "Zig"]).collect()}
    assert full == {"Go": (1, 1), "Rust": (1, 2), "Zig": (0, 3)}
    present = {r.term for r in ranking.rank_terms_present(arts, ["Go", "Rust", "Zig"]).collect()}
    assert present == {"Go", "Rust"}
    with pytest.raises(ValueError):
        ranking.rank_terms(arts, ["", "Go"])


def test_bracket_balance(spark):
    texts = ["", "()", ".", "(", ")(", "())(", ":-)", "(a[b)c]"]
    arts = spark.createDataFrame([(i, "t", s) for i, s in enumerate(texts)], "doc_id long, title string, text string")
    from tessera.functions.text import bracket_scan

    got = arts.select("doc_id", bracket_scan(F.col("text")).alias("s")).orderBy("doc_id").collect()
    flags = [(r.s.low >= 0 and r.s.depth == 0) for r in got]
    assert flags == [True, True, True, False, False, False, False, True]
    assert (got[5].s.depth, got[5].s.low) == (0, -1)
