import hashlib
import math
import re
import string
import zlib

import pytest

from tessera.llm import resampling

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def features(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i: i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def by_hand(docs, target, percent, least, longest, n):
    bucket = lambda f: zlib.crc32(f.encode()) % n
    own, other = [0] * n, [0] * n
    for counts, texts in ((own, [t for _, t in docs]), (other, target)):
        for text in texts:
            for f in features(text, longest)[1]:
                counts[bucket(f)] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(own) + n) / ((s + 1) * (sum(other) + n)))) for s, t in zip(own, other)]
    rows, able = {}, []
    for doc_id, text in docs:
        words, found = features(text, longest)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if words >= least:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return rows


@pytest.mark.parametrize("percent,longest,n", [(30, 1, 50), (100, 2, 7), (10, 3, 1000)])
def test_equals_plain_python(spark, percent, longest, n):
    texts = [None, "", "--- \t", "É Ünï 漢字 a1", "Test the PRIME number " * 3, "stock markets fell", "x" * 3000, "a b c"]
    docs = [(i * (-1) ** i, " ".join([texts[i % 8] or ""] * (i % 5 + 1)) if i % 8 else None) for i in range(400)]
    target = ["the prime number test", None, "É a1", "number number"]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, `buckets` string")
    got = resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent, 3, longest, n)
    assert {r[0]: list(r[1:]) for r in got.collect()} == by_hand(docs, target, percent, 3, longest, n)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    target = spark.createDataFrame([("a b",)], "text string")
    assert resampling.resample(spark.createDataFrame([], schema), target).count() == 0
    # Rows that repeat an identifier, or have none, and extreme identifiers.
    rows = [(1, "a b c")] * 6 + [(None, "a b c")] * 3 + [(-(1 << 63), "a b d"), ((1 << 63) - 1, "a b e")]
    got = resampling.resample(spark.createDataFrame(rows, schema), target.limit(0), percent=50, least_words=1).collect()
    assert len(got) == len(rows) and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert all(r["rank"] is None for r in got if r.doc_id is None)


def test_place_of_values(spark):
    values = [5, -3, 5, 900, -3]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for n, v in enumerate(sorted(values), 1):
        assert resampling.nth_smallest(rows, "v", n) == (v, sum(x < v for x in values))
