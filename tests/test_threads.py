import pandas as pd
import pytest

from tessera.plans import threads

from .oracle import assert_same_rows

CASES = [
    (threads.load_postings, threads.LOAD_POSTINGS_SQL),
    (threads.question_answer_pairs, threads.QUESTION_ANSWER_PAIRS_SQL),
    (threads.question_high_scores, threads.QUESTION_HIGH_SCORES_SQL),
    (threads.question_threads, threads.QUESTION_THREADS_SQL),
    (threads.posting_vectors, threads.POSTING_VECTORS_SQL),
    (threads.unanswered_questions, threads.UNANSWERED_QUESTIONS_SQL),
    (threads.accepted_answers, threads.ACCEPTED_ANSWERS_SQL),
    (threads.score_extremes, threads.SCORE_EXTREMES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)


def test_high_score_floor(spark):
    rows = [(1, 1, None, None, 5, "Java"), (2, 2, None, 1, -3, None), (2, 3, None, 1, -1, None),
            (1, 4, None, None, 1, "Java")]
    df = spark.createDataFrame(rows, "posting_type int, id long, accepted_answer long, parent_id long, "
                                     "score int, tags string")
    got = [tuple(r) for r in threads.high_scores(df).collect()]
    assert got == [(1, "Java", 0)]


def test_samples(spark, odd_dir, sf_mid):
    vecs = threads.posting_vectors(spark, sf_mid)
    u = threads.sample_vectors_uniform(spark, sf_mid)
    assert u.count() == min(45, vecs.count()) and u.select("question_id").distinct().count() == u.count()
    again = threads.sample_vectors_uniform(spark, sf_mid)
    assert sorted(u.collect()) == sorted(again.collect())
    assert u.join(vecs, ["question_id", "lang_index", "x", "y"]).count() == u.count()


def _brute_kmeans(v: pd.DataFrame):
    starts = {}
    for lang, g in v.sort_values(["y", "question_id"]).groupby("lang_index"):
        m = len(g)
        for i in range(3):
            if i < m:
                r = g.iloc[(i * m) // 3]
                starts[3 * lang + i] = (int(r.x), int(r.y))
    cent = dict(sorted(starts.items()))
    idx = list(cent)

    def assign(c):
        best = None
        for j in idx:
            d = (v.x - c[j][0]) ** 2 + (v.y - c[j][1]) ** 2
            best = (d, pd.Series(j, index=v.index)) if best is None else (
                d.where(d < best[0], best[0]), pd.Series(j, index=v.index).where(d < best[0], best[1]))
        return best[1]

    rounds = 0
    while True:
        rounds += 1
        a = assign(cent)
        new = {}
        for j in idx:
            m = v[a == j]
            new[j] = (int(m.x.sum()) // len(m), int(m.y.sum()) // len(m)) if len(m) else cent[j]
        shift = sum((new[j][0] - cent[j][0]) ** 2 + (new[j][1] - cent[j][1]) ** 2 for j in idx)
        cent = new
        if shift < 20 or rounds >= 120:
            return cent, rounds, assign(cent)


def test_spread(spark, sf_small):
    vecs = threads.posting_vectors(spark, sf_small).toPandas()
    (r,) = threads.posting_vectors_spread(spark, sf_small).collect()
    assert (r.vectors, r.languages, r.spread, r.sampling) == (len(vecs), vecs.lang_index.nunique(), 50000, "stratified")


def test_stratified_sample_has_three_per_language(spark, data_root):
    got = threads.sample_vectors_stratified(spark, f"{data_root}/sf0.1").groupBy("lang_index").count().collect()
    assert len(got) == 15 and all(r["count"] == 3 for r in got)


def test_stratified_sample_fails_when_a_group_is_too_small(spark):
    rows = spark.createDataFrame([(i, i % 3) for i in range(8)], "question_id long, lang_index int")
    assert threads.sample_stratified(rows, 2, "lang_index", 1, "question_id").count() == 6
    with pytest.raises(ValueError):
        threads.sample_stratified(rows, 3, "lang_index", 1, "question_id")
    with pytest.raises(ValueError):  # a group without any row
        threads.sample_stratified(rows, 2, "lang_index", 1, "question_id", groups=[0, 1, 2, 3])
