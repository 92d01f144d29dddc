import pytest
from pyspark.sql import functions as F

from tessera.plans import feeds, survey

from .oracle import assert_same_rows

CASES = [
    (feeds.load_message_feeds, feeds.LOAD_MESSAGE_FEEDS_SQL),
    (feeds.export_messages_jsonl, feeds.EXPORT_MESSAGES_JSONL_SQL),
    (feeds.dedup_messages_first, feeds.DEDUP_MESSAGES_FIRST_SQL),
    (feeds.merge_feed_updates, feeds.MERGE_FEED_UPDATES_SQL),
    (feeds.keyword_messages, feeds.KEYWORD_MESSAGES_SQL),
    (feeds.top_message_per_feed, feeds.TOP_MESSAGE_PER_FEED_SQL),
    (feeds.messages_by_retweets, feeds.MESSAGES_BY_RETWEETS_SQL),
    (feeds.trending_messages, feeds.TRENDING_MESSAGES_SQL),
    (feeds.message_length_budget, feeds.MESSAGE_LENGTH_BUDGET_SQL),
    (feeds.feed_quantifiers, feeds.FEED_QUANTIFIERS_SQL),
    (survey.survey_summary, survey.SURVEY_SUMMARY_SQL),
    (survey.cohort_time_use, survey.COHORT_TIME_USE_SQL),
    (survey.cohort_time_use_sql, survey.COHORT_TIME_USE_SQL),
    (survey.cohort_time_use_typed, survey.COHORT_TIME_USE_TYPED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)


def test_length_budget_counts_code_points(spark):
    # Made-up messages for the test: an emoji above U+FFFF counts once.
    df = spark.createDataFrame([("a" * 88,), ("😀" * 125,), ("x" * 128,), ("y" * 140,), ("z" * 141,)], "text string")
    rem = F.col("r")
    got = df.select(feeds.remaining_chars(F.col("text")).alias("r")).select("r", feeds.length_band(rem).alias("b"))
    assert [(r.r, r.b) for r in got.collect()] == [(52, "green"), (15, "green"), (12, "orange"), (0, "orange"),
                                                     (-1, "red")]


def test_upsert_is_idempotent(spark):
    schema = "seq long, user string, text string, retweets int"
    target = spark.createDataFrame([(1, "a", "x", 1), (2, "a", "y", 2)], schema)
    batch = spark.createDataFrame([(3, "b", "x", 9), (0, "b", "y", 0)], schema)
    once = feeds.upsert_by_text(target, batch)
    twice = feeds.upsert_by_text(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.text: r.seq for r in once.collect()} == {"x": 3, "y": 2}


def test_family_classification():
    names = ["telfs", "t010101", "t180101", "t180501", "t181201", "t050101", "t500101", "t030101"]
    p, w, o = survey.classify_columns(names)
    assert p == ["t010101", "t180101", "t030101"] and w == ["t180501", "t050101"] and o == ["t181201"]


def test_hand_survey_rows(spark):
    rows = [("1", 1.0, 1.0, a, 60.0, 30.0, 120.0) for a in (14.0, 15.0, 22.0, 23.0, 55.0, 56.0)]
    df = spark.createDataFrame(rows, "tucaseid string, telfs double, tesex double, teage double, "
                                     "t180101 double, t180501 double, t181201 double")
    got = survey.summarize(df).collect()
    assert [r.age for r in got] == ["elder", "young", "young", "active", "active", "elder"]
    assert (got[0].primary_needs, got[0].work, got[0].other) == (1.0, 0.5, 2.0)


def test_merges_give_the_same_table_in_any_order(spark, scratch):
    schema = "seq long, user string, text string, retweets int"
    one = spark.createDataFrame([(1, "a", "x", 1), (4, "a", "y", 2)], schema)
    two = spark.createDataFrame([(3, "b", "x", 9), (2, "b", "y", 0), (5, "b", "z", 0)], schema)
    tables = []
    for name, batches in (("forward", [one, two, two]), ("backward", [two, one])):
        for batch in batches:
            merged = feeds.merge_into(batch, f"{scratch}/merged-{name}")
        tables.append(sorted(tuple(r) for r in merged.collect()))
    assert tables[0] == tables[1] == [(3, "b", "x", 9), (4, "a", "y", 2), (5, "b", "z", 0)]
