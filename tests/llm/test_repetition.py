import random

import pytest

from tessera.llm import repetition


def runs_by_hand(words, least):
    """For each period, the stretches whose words equal those one period later."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(seed):
    rng = random.Random(seed)
    n, kinds = rng.randint(0, 70), rng.choice([1, 2, 2, 3, 5, 30])
    words = [rng.randrange(kinds) for _ in range(n)]
    if n and rng.random() < 0.5:
        a = rng.randrange(n)
        p = rng.randint(1, n - a)
        words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
    return words


@pytest.mark.parametrize("least", [2, 7, 12])
def test_all_runs(least):
    for seed in range(1500):
        words = made_up_words(seed)
        expect = runs_by_hand(words, least)
        assert sorted(repetition.all_runs(words, least), key=lambda r: (r[0], r[2])) == expect
        if least > 2:
            assert repetition.runs_of_words([b"%d" % w for w in words], least) == expect


def test_texts(spark):
    song = "la la la la la la la la la la la la"
    texts = [None, "", " \n", "short", song, f"once  {song}\tand then", f"A {song} B {song} C", " ".join(["x"] * 30), "é è " * 6,
             "w " * 200_000, " ".join(map(str, range(50_000)))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, song, None), (4, song, "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `runs` string")
    got = [r for r in repetition.periodic_runs(docs).collect()]
    assert len(got) == len(rows)
    by_id = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in got}
    assert by_id[0] == by_id[1] == by_id[2] == ([], "") and by_id[3] == ([], "short")
    assert by_id[4] == by_id[None] == ([(0, 12, 1)], "la")
    assert by_id[5] == ([(1, 12, 1)], "once la and then")
    # The song with its neighbours doesn't come twice in a row, so only the songs are runs.
    assert by_id[6] == ([(1, 12, 1), (14, 12, 1)], "A la B la C")
    assert by_id[7][0] == [] and by_id[8] == ([(0, 12, 2)], "é è")
    assert by_id[9] == ([(0, 200_000, 1)], "w") and by_id[10][0] == []
    digest = {r.doc_id: r for r in repetition.run_digests(docs).collect()}
    assert tuple(digest[6])[:6] == (6, 2, 1, 12, 1, 12_000) and tuple(digest[0])[:6] == (0, 0, None, None, None, None)
    assert repetition.periodic_runs(docs.limit(0)).count() == 0
