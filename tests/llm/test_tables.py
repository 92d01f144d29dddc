"""Exact copies, mixing, shards and nearest neighbours on small tables."""

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from tessera.llm import content_sort, forest, hilbert, mixing

DOCS = "doc_id long, text string, source string, lang string, kept string, slice int, row string"


def documents(spark, n=300):
    """Made-up documents with a large group of copies, nulls and a repeated row."""
    texts = ["Same Text", "same text", None, "", "É a", "é a", "one two three"] + ["Hot copy"] * 5
    rows = [(i, texts[i % len(texts)] if i % 3 else f"text {i} " * (i % 7), f"s{i % 4}" if i % 5 else None, ["en", "fr", None][i % 3], "x", i, None)
            for i in range(n)]
    return spark.createDataFrame(rows + [rows[0], rows[1], (None, "Hot copy", None, None, None, None, None)], DOCS), rows


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies(spark, keep):
    docs, _ = documents(spark)
    groups = {}
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    for r in docs.collect():
        groups.setdefault(lower(r.text), []).append(r.doc_id)
    found = content_sort.mark_copies(docs, keep).collect()
    assert len(found) == docs.count()
    pick = min if keep == "smallest" else max
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): (pick(i for i in ids if i is not None), len(ids)) for t, ids in groups.items()}
    assert all((r.keep_id, r.group_size) == by_digest[r.text_sha256] for r in found)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(list(by_digest))
    left = content_sort.drop_copies(docs, keep)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert content_sort.drop_copies(docs.limit(0)).count() == 0


def test_copies_match_sql(spark, sf_small):
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS FROM '{sf_small}/documents.parquet'")
    expect = {tuple(r) for r in duck.execute(content_sort.EXACT_COPIES_SQL).fetchall()}
    assert {tuple(r) for r in content_sort.exact_copies(spark, sf_small).collect()} == expect


def test_mixing(spark):
    docs, _ = documents(spark, 900)
    found = mixing.mix(docs).collect()
    assert len(found) == docs.count()
    again = mixing.mix(docs.repartition(7)).collect()
    assert Counter((r.doc_id, r.size, r.taken) for r in found) == Counter((r.doc_id, r.size, r.taken) for r in again)
    # Other slices send the documents in another order.
    again = mixing.mix(docs.repartition(7), slices=3).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((r.doc_id, r.size) for r in again)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    sizes, targets, taken = Counter(), {}, Counter()
    for r, source in [(r, {d.doc_id: d.source for d in docs.collect()}[r.doc_id]) for r in found]:
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = (r.target, r.source_size)
    assert all(s == sizes[k] for k, (_, s) in targets.items())
    # The same water filling, step by step.
    names = sorted((k for k in sizes if k is not None)) + [None]
    weight = {k: (5, 2, 1)[i % 3] for i, k in enumerate(names)}
    budget, expect, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        level = (budget - sum(expect.values())) / sum(weight[k] for k in free)
        full = {k for k in free if level * weight[k] > 2 * sizes[k]}
        expect |= {k: 2.0 * sizes[k] for k in full} if full else {k: level * weight[k] for k in free}
        free = free - full if full else set()
    largest = max(r.size for r in found)
    for k in names:
        assert targets[k][0] == pytest.approx(expect[k]) and abs(taken[k] - expect[k]) <= 2 * largest
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.taken // r.size for r in found if r.size)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_curve_visits_neighbours(spark):
    cube = spark.createDataFrame([(x, y, z) for x in range(8) for y in range(8) for z in range(8)], "x int, y int, z int")
    cells = hilbert.with_curve(cube, ["x", "y", "z"], 3).orderBy("curve").collect()
    assert [c.curve for c in cells] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(cells, cells[1:]))


def test_shards(spark):
    docs, _ = documents(spark)
    found = hilbert.shard(docs).collect()
    counts = Counter(r.shard for r in found)
    assert len(found) == docs.count() and set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == k) == list(range(n)) for k, n in counts.items())
    assert {r.size for r in found if r.doc_id == 2} == {1}
    assert hilbert.shard(docs.limit(0)).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 12)) * rng.uniform(0.2, 3, (600, 1))
    x[100:160] = x[100]  # repeated vectors
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    odd = [(601, None, "b"), (602, [0.0] * 12, "b"), (603, [float("nan")] * 12, "b"), (604, [None] * 12, "b"), (605, [1.0], "b"), rows[5]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, tree string")
    found = forest.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for i in range(0, 600, 20):
        scores = (x * x[i]).sum(axis=1)
        best = [j for j in np.lexsort((np.arange(600), -scores)) if j != i][:10]
        assert len(got[i]) == 10 and [v for v, _ in got[i]] == sorted((v for v, _ in got[i]), key=lambda j: (-scores[j], j))
        assert np.allclose([s for _, s in got[i]], scores[[v for v, _ in got[i]]], rtol=1e-12)
        hits += len(set(best) & {v for v, _ in got[i]})
    assert set(got) == set(range(0, 600, 20)) and hits >= 0.9 * 300
    assert forest.nearest(vectors.limit(0), vectors).count() == 0
    assert forest.nearest(vectors.limit(3), vectors.filter("vec_id = 1")).count() == 2
